WITH RECURSIVE sightings AS MATERIALIZED (SELECT DISTINCT name, address FROM {{known_devices}} WHERE name <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.name, b.name AS other FROM sightings a JOIN sightings b USING (address)),
reachable AS (
    SELECT name, name AS other FROM sightings
    UNION
    SELECT reachable.name, links.other FROM reachable JOIN links ON reachable.other = links.name
)
SELECT r.name, min(r.other) AS group_name, count(DISTINCT r.other) AS group_size,
       count(DISTINCT s.address) AS num_addresses
FROM reachable r JOIN sightings s ON r.other = s.name
GROUP BY r.name
