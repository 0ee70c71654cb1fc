-- The main broker's rows at its greatest date.
SELECT * FROM ${sheet_rows} QUALIFY indication_date = max(indication_date) OVER ()
