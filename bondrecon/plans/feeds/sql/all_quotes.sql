-- The rows of all four feeds, with the feed's name and the key form of the CUSIP.
SELECT *, upper(rtrim(cusip, ' ')) AS cusip_key
FROM (
    SELECT 'quotes_swissre' AS feed, * FROM quotes_swissre
    UNION ALL BY NAME SELECT 'quotes_ak' AS feed, * FROM quotes_ak
    UNION ALL BY NAME SELECT 'quotes_rbc' AS feed, * FROM quotes_rbc
    UNION ALL BY NAME SELECT 'quotes_bloomberg' AS feed, * FROM quotes_bloomberg
)
