WITH dates AS (
    SELECT max(indication_date) FILTER (indication_date <= DATE '2024-06-21') AS prev_date,
           max(indication_date) FILTER (indication_date <= DATE '2024-06-28') AS curr_date
    FROM quotes_swissre
), marks AS (
    SELECT DISTINCT ON (cusip_key, indication_date)
           cusip_key, indication_date = prev_date AS is_prev, indication_date = curr_date AS is_curr,
           notional_outstanding::DOUBLE AS notional, mid_price::DOUBLE AS price
    FROM ${keyed_quotes}, dates
    WHERE mid_price > 0 AND notional_outstanding IS NOT NULL
      AND indication_date BETWEEN coalesce(prev_date, curr_date) - 28 AND curr_date
    ORDER BY received_at DESC, mid_price DESC, notional_outstanding DESC
), levels AS (
    SELECT cusip_key, peril, greatest(max(notional), amount::DOUBLE) AS full_size,
           list_median(if(count(*) % 2 = 0, list(price) || [100.0::DOUBLE], list(price))) AS usual,
           count(*) FILTER (is_prev) * count(*) FILTER (is_curr) > 0
               AND log10(max(price) FILTER (is_prev OR is_curr)
                         / min(price) FILTER (is_prev OR is_curr)) < 0.5 AS agreed
    FROM marks JOIN ${securities} USING (cusip_key)
    GROUP BY cusip_key, peril, amount
), repaired AS (
    SELECT *, log10(price / usual) AS decades,
           price / if(NOT agreed AND abs(decades - round(decades)) < 0.1, 10 ** round(decades), 1)
               AS moved,
           moved / 10 ** greatest(ceil(log10(moved / 200)), 0) AS true_price,
           notional * CASE WHEN full_size * notional > 0
               THEN 1000 ** greatest(floor(log10(2 * full_size / notional) / 3), 0) ELSE 1
           END AS true_notional,
           notional * price AS quoted, true_notional * true_price AS worth
    FROM marks JOIN levels USING (cusip_key)
)
SELECT if(p.price IS NULL, c.peril, p.peril) AS peril,
       coalesce(sum(p.quoted), 0) / 100 AS opening_value,
       coalesce(sum(p.true_notional * c.true_price - p.worth), 0) / 100 AS price_effect,
       coalesce(sum(c.worth - p.true_notional * c.true_price), 0) / 100 AS notional_effect,
       coalesce(sum(c.worth) FILTER (p.price IS NULL), 0) / 100 AS joined,
       coalesce(sum(-p.worth) FILTER (c.price IS NULL), 0) / 100 AS dropped,
       sum(coalesce(c.quoted - c.worth, 0) - coalesce(p.quoted - p.worth, 0)) / 100 AS data_errors,
       coalesce(sum(c.quoted), 0) / 100 AS closing_value
FROM (FROM repaired WHERE is_prev) p
FULL JOIN (FROM repaired WHERE is_curr) c USING (cusip_key)
GROUP BY 1
