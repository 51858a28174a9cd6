-- uses: clean_incidents_all_years
WITH injuries AS (
    SELECT i.borough, upper(regexp_replace(r.on_street_name, '^\s+|\s+$', '', 'g')) AS street, i.crash_date AS day
    FROM clean_incidents_all_years i
    JOIN (SELECT DISTINCT collision_id, on_street_name FROM crashes) r USING (collision_id)
    WHERE i.severity_level <> 'no injury crash'
), named AS (
    SELECT * FROM injuries WHERE street <> ''
), streets AS (
    SELECT borough, street, min(day) AS first, max(day) AS last FROM named GROUP BY ALL HAVING count(*) >= 3
), days AS (
    SELECT borough, street, unnest(generate_series(first, last + 6, INTERVAL 1 DAY))::DATE AS day FROM streets
), on_alert AS (
    SELECT d.borough, d.street, d.day
    FROM days d JOIN named n ON n.borough = d.borough AND n.street = d.street AND n.day BETWEEN d.day - 6 AND d.day
    GROUP BY ALL HAVING count(*) >= 3
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY borough, street ORDER BY day))::INT AS run FROM on_alert
), alerts AS (
    SELECT borough, street, min(day) AS first_day, max(day) AS last_day FROM runs GROUP BY borough, street, run
)
SELECT a.borough, a.street, a.first_day, a.last_day, count(*) AS collisions
FROM alerts a JOIN named n ON n.borough = a.borough AND n.street = a.street AND n.day BETWEEN a.first_day - 6 AND a.last_day
GROUP BY ALL
