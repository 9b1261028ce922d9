WITH unqualified AS (SELECT * FROM plays)
SELECT * FROM {{generic_names_qualified}}
