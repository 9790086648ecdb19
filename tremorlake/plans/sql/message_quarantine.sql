SELECT partition_id, msg_offset, value,
    CASE WHEN coalesce(value, '') = '' THEN 'empty message'
        WHEN NOT json_valid(value) OR NOT regexp_matches(value, '^\s*\{')
            OR regexp_matches(value, ':\s*-?(NaN|Infinity)\s*[,}]') THEN 'not a JSON object'
        WHEN region IS NULL THEN 'region is missing'
        WHEN year IS NULL THEN 'year is missing or not a 32-bit integer'
        ELSE 'magnitude is missing or not finite'
    END AS reason
FROM checked_messages
WHERE NOT is_valid
