-- The quotes that say which bond and which day they are for.
SELECT * FROM ${all_quotes} WHERE cusip_key <> '' AND indication_date IS NOT NULL
