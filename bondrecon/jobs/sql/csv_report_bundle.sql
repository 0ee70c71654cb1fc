SELECT DATE '2024-06-28' AS run_date,
       CASE instrument_deleted WHEN false THEN 'Live' WHEN true THEN 'Deleted' ELSE 'Unflagged' END
           AS report,
       *
FROM instruments
