WITH identities AS ${bond_identity_groups}, quoted AS (
    SELECT DISTINCT cusip_key FROM ${latest_sheet} WHERE cusip_key IS NOT NULL
)
SELECT instrument_id, book.cusip_key, min(successor.cusip_key) AS current_cusip,
       count(DISTINCT successor.cusip_key) AS current_keys
FROM ${book_rows} book
JOIN identities own ON own.cusip_key = book.cusip_key
JOIN identities successor ON successor.group_key = own.group_key
WHERE book.cusip_key NOT IN (FROM quoted) AND successor.cusip_key IN (FROM quoted)
GROUP BY ALL
