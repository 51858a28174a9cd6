-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT CAST(isodow(crash_date) AS INTEGER) AS weekday, crash_hour, severity_level, count(*) AS count
FROM clean_incidents
GROUP BY ALL
