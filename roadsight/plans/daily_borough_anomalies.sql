-- uses: clean_incidents_all_years
WITH counts AS (
    SELECT borough, crash_date AS day, count(*) AS n FROM clean_incidents_all_years WHERE borough <> 'other' GROUP BY ALL
),
days AS (
    SELECT borough, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT borough FROM counts WHERE year(day) = 2022),
        range(DATE '2021-12-04', DATE '2023-01-01', INTERVAL 1 DAY) AS r(d)
),
daily AS (SELECT borough, day, coalesce(n, 0) AS collisions FROM days LEFT JOIN counts USING (borough, day)),
past AS (
    SELECT *, avg(collisions) OVER w AS expected, stddev_pop(collisions) OVER w AS deviation
    FROM daily WINDOW w AS (PARTITION BY borough ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN deviation > 1e-9 THEN (collisions - expected) / deviation END AS score
FROM past WHERE day >= DATE '2022-01-01'
