SELECT cusip_key, count(DISTINCT feed)::INT AS broker_count, count(*) AS row_count,
       max(indication_date) AS last_date
FROM ${keyed_quotes}
WHERE feed <> 'quotes_bloomberg'
  AND indication_date >= DATE '2024-03-21'
  AND NOT EXISTS (
      FROM instruments i WHERE NOT i.instrument_deleted AND upper(rtrim(i.cusip, ' ')) = cusip_key
  )
GROUP BY ALL
