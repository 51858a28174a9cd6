-- uses: clean_incidents_all_years
SELECT year, month, severity_level, count, month_total, count / month_total AS share
FROM (
    SELECT year, month, severity_level, count(*) AS count,
        sum(count(*)) OVER (PARTITION BY year, month) AS month_total
    FROM clean_incidents_all_years
    GROUP BY year, month, severity_level
) AS c
ORDER BY year, month, severity_level
