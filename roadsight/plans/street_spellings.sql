WITH names AS (
    SELECT name, count(DISTINCT collision_id) AS reports
    FROM (
        SELECT collision_id, upper(regexp_replace(street, '^\s+|\s+$', '', 'g')) AS name
        FROM (SELECT collision_id, unnest([on_street_name, cross_street_name]) AS street FROM crashes)
    )
    WHERE name <> ''
    GROUP BY name
), places AS (
    SELECT name, reports, place, name[place] AS letter, name[:place - 1] || name[place + 1:] AS rest
    FROM names, generate_series(1, length(name)) AS steps(place)
    WHERE NOT name[place] BETWEEN '0' AND '9'
), pairs AS (
    SELECT a.name AS a, a.reports AS m, b.name AS b, b.reports AS n FROM places AS a JOIN places AS b USING (place, rest) WHERE a.name < b.name
    UNION
    SELECT a.name, a.reports, b.name, b.reports FROM places AS a JOIN names AS b ON b.name = a.rest
)
SELECT CASE WHEN rarer THEN a ELSE b END AS name, CASE WHEN rarer THEN b ELSE a END AS similar_name,
    CASE WHEN rarer THEN m ELSE n END AS reports, CASE WHEN rarer THEN n ELSE m END AS similar_reports
FROM (SELECT *, m < n OR (m = n AND a > b) AS rarer FROM pairs)
