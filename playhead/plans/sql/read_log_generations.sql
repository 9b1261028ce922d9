SELECT 3 AS generation, * FROM plays
UNION ALL BY NAME SELECT 2 AS generation, * FROM plays_v2
UNION ALL BY NAME SELECT 1 AS generation, * FROM plays_v1
