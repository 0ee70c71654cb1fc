WITH bonds AS (
    SELECT *
    FROM ${unambiguous_bonds} LEFT JOIN ${latest_closes} USING (cusip_key)
    WHERE peril IS NOT NULL AND expected_loss_pct IS NOT NULL AND annual_spread_pct IS NOT NULL
), peers AS (
    SELECT bond.instrument_id, peer.instrument_id AS peer_id, peer.close_price,
           row_number() OVER (
               PARTITION BY bond.instrument_id
               ORDER BY abs(bond.expected_loss_pct - peer.expected_loss_pct)
                      + abs(bond.annual_spread_pct - peer.annual_spread_pct), peer.instrument_id
           ) AS place
    FROM bonds bond LEFT JOIN bonds peer ON peer.peril = bond.peril AND peer.close_price IS NOT NULL
    WHERE bond.close_price IS NULL
    QUALIFY place <= 5
)
SELECT instrument_id, count(peer_id)::INT AS peer_count,
       min(peer_id) FILTER (place = 1) AS nearest_instrument_id, avg(close_price) AS estimated_price
FROM peers
GROUP BY ALL
