SELECT located.id, located.mag, count(lag) AS num_followers,
    count(*) FILTER (lag <= 86400000) AS num_first_day, max(b.mag) AS max_follower_mag
FROM located
LEFT JOIN (SELECT * FROM pairs WHERE a.mag >= 5 AND lag BETWEEN 1 AND 168 * 3600000 AND km <= 50)
    ON located.id = a.id
WHERE located.mag >= 5
GROUP BY ALL
