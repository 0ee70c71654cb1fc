-- The active bonds with exactly one book row.
SELECT * FROM ${book_rows} QUALIFY count(*) OVER (PARTITION BY instrument_id) = 1
