-- The main broker's rows with the key form of the CUSIP.
SELECT upper(rtrim(cusip, ' ')) AS cusip_key, * FROM quotes_swissre
