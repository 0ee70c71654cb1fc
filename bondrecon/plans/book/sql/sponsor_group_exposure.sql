WITH RECURSIVE tree AS (
    SELECT sponsor_id, sponsor_id AS root_sponsor_id, 0 AS hops
    FROM sponsors
    WHERE parent_sponsor_id IS NULL OR parent_sponsor_id NOT IN (SELECT sponsor_id FROM sponsors)
    UNION ALL
    SELECT s.sponsor_id, tree.root_sponsor_id, tree.hops + 1
    FROM sponsors s JOIN tree ON s.parent_sponsor_id = tree.sponsor_id
), bonds AS (
    SELECT sponsor_id, instrument_id, max(principal_amount) AS amount FROM ${book_rows} GROUP BY ALL
), own AS (
    SELECT sponsor_id, coalesce(sum(amount), 0) AS own_principal
    FROM sponsors LEFT JOIN bonds USING (sponsor_id) GROUP BY ALL
)
SELECT sponsor_id, root_sponsor_id, hops, own_principal,
       CASE WHEN hops IS NOT NULL THEN sum(own_principal) OVER (PARTITION BY root_sponsor_id) END
           AS group_principal
FROM own LEFT JOIN tree USING (sponsor_id)
