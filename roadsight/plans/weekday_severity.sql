-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT CAST(isodow(crash_date) AS INTEGER) AS weekday_number,
    CASE isodow(crash_date) WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
        WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' ELSE 'Sunday' END AS weekday,
    severity_level, count(*) AS count
FROM clean_incidents
GROUP BY 1, 2, 3
ORDER BY 1, 3
