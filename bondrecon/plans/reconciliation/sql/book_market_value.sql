WITH bonds AS (
    SELECT instrument_id, cusip_key, max(principal_amount) AS principal_amount
    FROM ${book_rows}
    GROUP BY ALL
), prices AS (
    SELECT DISTINCT ON (cusip_key) *
    FROM ${keyed_quotes}
    WHERE mid_price > 0 AND indication_date BETWEEN DATE '2024-03-21' AND DATE '2024-06-28'
    ORDER BY feed = 'quotes_swissre' DESC, indication_date DESC, received_at DESC, mid_price DESC
)
SELECT instrument_id, principal_amount, feed, indication_date, mid_price,
       principal_amount::DOUBLE * mid_price / 100 AS market_value
FROM bonds LEFT JOIN prices USING (cusip_key)
