SELECT DISTINCT least(a.id, b.id) AS id_a, greatest(a.id, b.id) AS id_b, lag AS millis_apart,
    if(a.id < b.id, a.mag, b.mag) AS mag_a, if(a.id < b.id, b.mag, a.mag) AS mag_b
FROM pairs
WHERE lag <= 16000 AND km <= 100 AND a.net <> '' AND b.net <> '' AND a.net <> b.net
