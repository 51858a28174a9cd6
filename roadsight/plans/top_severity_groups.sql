-- uses: scoped_incidents, binned_incidents, clean_incidents, borough_time_severity
SELECT CAST(row_number() OVER (ORDER BY count DESC, borough, time_of_day, severity_level) AS INTEGER) AS rank,
    borough, time_of_day, severity_level, count
FROM borough_time_severity
ORDER BY rank
LIMIT 20
