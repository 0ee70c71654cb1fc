-- The main broker's closes.
SELECT cusip_key, indication_date, close_price FROM ${daily_closes} WHERE feed = 'quotes_swissre'
