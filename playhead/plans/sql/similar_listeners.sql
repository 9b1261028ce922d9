WITH tastes AS (
    SELECT user_name, artist, count(*) OVER (PARTITION BY user_name) AS size
    FROM (SELECT DISTINCT user_name, artist FROM plays WHERE state IN ('Playing', 'Paused') AND artist IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS shared_artists,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM tastes a JOIN tastes b ON a.artist = b.artist AND a.user_name < b.user_name
GROUP BY a.user_name, b.user_name, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
