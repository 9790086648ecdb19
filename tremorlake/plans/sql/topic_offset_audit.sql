WITH runs AS (
    SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) - count(DISTINCT msg_offset) AS num_redelivered
    FROM (
        SELECT *,
            msg_offset - dense_rank() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS run
        FROM quake_messages
    )
    GROUP BY partition_id, run
)
SELECT *,
    first_offset - lag(last_offset) OVER (PARTITION BY partition_id ORDER BY first_offset) - 1
        AS missing_before
FROM runs
