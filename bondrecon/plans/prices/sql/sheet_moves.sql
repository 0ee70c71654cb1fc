-- Every close beside the bond's close on the sheet just before, if it has one.
WITH closes AS ${sheet_closes}, sheets AS (
    SELECT indication_date, lag(indication_date) OVER (ORDER BY indication_date) AS prev_date
    FROM (SELECT DISTINCT indication_date FROM closes)
)
SELECT curr.indication_date, curr.cusip_key,
       prev.close_price AS prev_mid_price, curr.close_price AS curr_mid_price
FROM closes curr
JOIN sheets USING (indication_date)
LEFT JOIN closes prev ON prev.cusip_key = curr.cusip_key AND prev.indication_date = sheets.prev_date
