-- uses: clean_incidents_all_years
WITH placed AS (
    SELECT DISTINCT collision_id, radians(latitude) AS north, radians(longitude) AS east
    FROM crashes
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND latitude <> 0 AND longitude <> 0
), moments AS (
    SELECT collision_id, north, east,
        (crash_date - DATE '1970-01-01') * 1440 + crash_hour * 60 + CAST(split_part(crash_time, ':', 2) AS INTEGER) AS moment
    FROM clean_incidents_all_years JOIN placed USING (collision_id)
), pairs AS (
    SELECT b.collision_id, a.collision_id AS primary_id, b.moment - a.moment AS minutes,
        2 * 6371000 * asin(sqrt(sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2)) AS metres
    FROM moments AS a JOIN moments AS b ON b.moment > a.moment AND b.moment <= a.moment + 60
)
SELECT collision_id, arg_min(primary_id, (minutes, primary_id)) AS primary_id, min(minutes)::INTEGER AS minutes,
    arg_min(metres, (minutes, primary_id)) AS metres, count(*) AS earlier
FROM pairs
WHERE metres <= 500
GROUP BY collision_id
