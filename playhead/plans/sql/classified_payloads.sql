SELECT *,
       CASE WHEN json_type(reply, '$.item') = 'OBJECT' AND len(json_keys(reply, '$.item')) > 0 THEN 'usable'
            WHEN json_type(reply) IN ('OBJECT', 'NULL') OR regexp_full_match(coalesce(payload, ''), '\s*') THEN 'idle'
            ELSE 'malformed' END AS payload_class
FROM (SELECT DISTINCT ON (seq) *, if(json_valid(payload), payload, NULL) AS reply FROM account_polls)
