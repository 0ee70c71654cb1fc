-- The changes of every Friday on which a new sheet applied.
WITH fridays AS (
    SELECT DISTINCT indication_date + ((12 - isodow(indication_date)) % 7)::INT AS run_date
    FROM quotes_swissre
    WHERE indication_date <= DATE '2024-06-28'
), sheets AS (
    SELECT DISTINCT ON (cusip_key, indication_date) *
    FROM ${sheet_rows}
    WHERE cusip_key IS NOT NULL
    ORDER BY received_at DESC, mid_price DESC NULLS LAST, coupon DESC NULLS LAST,
             bond_name DESC NULLS LAST
), dates AS (
    SELECT DISTINCT indication_date AS sheet_date FROM quotes_swissre
), runs AS (
    SELECT run_date,
           (SELECT max(sheet_date) FROM dates WHERE sheet_date <= run_date) AS curr_date,
           (SELECT max(sheet_date) FROM dates WHERE sheet_date <= run_date - 7) AS prev_date
    FROM fridays
)
SELECT run_date, cusip_key,
       CASE WHEN curr.received_at IS NULL THEN prev.bond_name ELSE curr.bond_name END AS bond_name,
       CASE
           WHEN prev.received_at IS NULL THEN 'New'
           WHEN curr.received_at IS NULL THEN 'Expired'
           WHEN curr.coupon <> prev.coupon THEN 'Coupon Changed'
           WHEN abs(curr.mid_price::DECIMAL(24, 6) - prev.mid_price)
               > 0.03 * abs(prev.mid_price::DECIMAL(24, 6)) THEN 'Price Changed'
       END AS status,
       prev.mid_price AS prev_mid_price, curr.mid_price AS curr_mid_price,
       prev.coupon AS prev_coupon, curr.coupon AS curr_coupon
FROM (FROM runs JOIN sheets ON indication_date = curr_date) curr
FULL JOIN (FROM runs JOIN sheets ON indication_date = prev_date) prev USING (run_date, cusip_key)
WHERE status IS NOT NULL
