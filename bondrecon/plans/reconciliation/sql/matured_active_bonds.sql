SELECT instrument_id, max(book.expiration_date) AS expiration_date,
       (DATE '2024-06-28' - max(book.expiration_date))::INT AS days_past,
       max(sheet.indication_date) AS last_quoted,
       (max(sheet.indication_date) = (SELECT max(indication_date) FROM quotes_swissre)) IS TRUE
           AS still_quoted
FROM ${book_rows} book
LEFT JOIN ${sheet_rows} sheet ON sheet.cusip_key = book.cusip_key AND sheet.cusip_key <> ''
GROUP BY instrument_id
HAVING max(book.expiration_date) < DATE '2024-06-28'
