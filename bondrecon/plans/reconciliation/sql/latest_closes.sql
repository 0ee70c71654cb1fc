-- The closes on the main broker's latest sheet.
SELECT *
FROM ${sheet_closes}
WHERE indication_date = (SELECT max(indication_date) FROM quotes_swissre)
