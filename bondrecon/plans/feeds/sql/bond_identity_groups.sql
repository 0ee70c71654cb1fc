WITH RECURSIVE named AS (
    SELECT DISTINCT cusip_key, upper(regexp_replace(bond_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM ${all_quotes}
    WHERE feed IN ('quotes_swissre', 'quotes_ak') AND length(cusip_key) = 9
), links AS (
    SELECT DISTINCT a.cusip_key AS here, b.cusip_key AS there
    FROM named a JOIN named b ON a.name = b.name AND a.name <> ''
), reachable AS (
    SELECT cusip_key, cusip_key AS other FROM named
    UNION
    SELECT cusip_key, there FROM reachable JOIN links ON other = here
)
SELECT cusip_key, min(other) AS group_key, count(*) AS group_size FROM reachable GROUP BY ALL
