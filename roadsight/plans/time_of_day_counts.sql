-- uses: scoped_incidents, binned_incidents
SELECT time_of_day, count(*) AS count
FROM binned_incidents
GROUP BY time_of_day
ORDER BY count DESC, time_of_day NULLS LAST
