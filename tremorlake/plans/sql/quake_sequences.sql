WITH RECURSIVE links AS (
    SELECT unnest([a.id, b.id]) AS id, unnest([b.id, a.id]) AS other
    FROM pairs
    WHERE lag <= 86400000 AND km <= 10
), reached AS (
    SELECT id, id AS other FROM located
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)
SELECT reached.id, min(other) AS sequence_id, count(*) AS sequence_size, max(mag) AS max_mag
FROM reached JOIN located ON other = located.id
GROUP BY reached.id
