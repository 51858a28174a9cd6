-- uses: scoped_incidents
SELECT factor, count(*) AS count
FROM scoped_incidents
GROUP BY factor
ORDER BY count DESC, factor NULLS LAST
