WITH RECURSIVE parents AS (
    SELECT b.id AS id, a.id AS parent_id
    FROM pairs
    WHERE lag BETWEEN 1 AND 168 * 3600000 AND km <= 20 AND a.mag >= b.mag
    QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY lag, a.id) = 1
), lineage AS (
    SELECT id, NULL::VARCHAR AS parent_id, id AS root_id, 0 AS generation
    FROM located ANTI JOIN parents USING (id)
    UNION ALL
    SELECT parents.id, parents.parent_id, root_id, generation + 1
    FROM parents JOIN lineage ON parents.parent_id = lineage.id
)
SELECT * FROM lineage
