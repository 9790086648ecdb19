WITH RECURSIVE links AS (
    SELECT unnest([a.id, b.id]) AS id, unnest([b.id, a.id]) AS other
    FROM pairs
    WHERE lag <= 16000 AND km <= 100 AND a.net <> '' AND b.net <> '' AND a.net <> b.net
), reached AS (
    SELECT id, id AS other FROM located
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
), entries AS (
    SELECT id, min(other) AS earthquake, count(*) AS num_entries FROM reached GROUP BY id
)
SELECT id, net, event_time, place, mag_number AS mag, num_entries
FROM entries JOIN earthquakes USING (id)
QUALIFY row_number() OVER (
    PARTITION BY earthquake
    ORDER BY coalesce(status = 'reviewed', false) DESC, updated DESC NULLS LAST, id
) = 1
