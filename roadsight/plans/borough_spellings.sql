SELECT borough, count(*) AS reports,
    CASE upper(regexp_replace(borough, '^\s+|\s+$', '', 'g'))
        WHEN 'BRONX' THEN 'BRONX' WHEN 'BROOKLYN' THEN 'BROOKLYN' WHEN 'MANHATTAN' THEN 'MANHATTAN'
        WHEN 'QUEENS' THEN 'QUEENS' WHEN 'STATEN ISLAND' THEN 'STATEN ISLAND' END AS stands_for
FROM (SELECT DISTINCT collision_id, borough FROM crashes) AS r
WHERE borough IS NOT NULL AND borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
GROUP BY borough
ORDER BY reports DESC, borough
