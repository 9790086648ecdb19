SELECT id, mainshock_id IS NULL AS is_independent, mainshock_id
FROM located
LEFT JOIN (
    SELECT b.id AS id, a.id AS mainshock_id
    FROM pairs
    WHERE lag > 0 AND b.mag <= a.mag AND km <= 10 ^ (0.1238 * a.mag + 0.983)
        AND lag / 86400000 <= 10 ^ if(a.mag < 6.5, 0.5409 * a.mag - 0.547, 0.032 * a.mag + 2.7389)
    QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.mag DESC, a.millis, a.id) = 1
) USING (id)
