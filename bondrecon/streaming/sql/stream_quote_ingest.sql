SELECT DISTINCT
       if(rtrim(cusip, ' ') <> '' AND indication_date IS NOT NULL, 'history', 'quarantine')
           AS destination,
       *
FROM quotes_swissre
