SELECT collision_id, count(*) AS copies, count(DISTINCT to_json(c)) = 1 AS identical
FROM crashes AS c
GROUP BY collision_id
HAVING count(*) > 1
