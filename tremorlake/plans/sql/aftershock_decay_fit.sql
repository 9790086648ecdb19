-- Bisects on the sign of the log-likelihood's slope, with the normalizing integral in closed form.
WITH RECURSIVE search AS (
    SELECT a.id AS id, count(*) AS num_followers, avg(ln(lag / 86400000 + 0.05)) AS mean_log,
        0.2::DOUBLE AS low, 3::DOUBLE AS high, 0 AS step
    FROM pairs
    WHERE a.mag >= 5 AND lag BETWEEN 1 AND 30 * 86400000::BIGINT AND km <= 50
    GROUP BY a.id
    HAVING count(*) >= 5
    UNION ALL
    SELECT id, num_followers, mean_log, if(rises, p, low), if(rises, high, p), step + 1
    FROM (
        SELECT *, (low + high) / 2 AS p, 1 - p AS q,
            (30.05 ^ q * ln(30.05) - 0.05 ^ q * ln(0.05)) / (30.05 ^ q - 0.05 ^ q) - 1 / q
                > mean_log
                AS rises
        FROM search
        WHERE step < 45
    )
)
SELECT id, num_followers, (low + high) / 2 AS decay_p FROM search WHERE step = 45
