-- uses: scoped_incidents, binned_incidents, clean_incidents
WITH placed AS (
    SELECT DISTINCT collision_id,
        round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 2)::DECIMAL(5, 2) AS latitude,
        round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 2)::DECIMAL(5, 2) AS longitude
    FROM crashes
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND latitude <> 0 AND longitude <> 0
), cells AS (
    SELECT latitude, longitude, count(*) AS collisions, sum(injured) AS injured, sum(killed) AS killed
    FROM clean_incidents JOIN placed USING (collision_id)
    WHERE severity_level <> 'no injury crash'
    GROUP BY ALL
), hot AS (
    SELECT * FROM cells WHERE collisions >= 2 * (SELECT avg(collisions) FROM cells)
), reached AS (
    WITH RECURSIVE steps AS (
        SELECT latitude, longitude, latitude AS zone_latitude, longitude AS zone_longitude FROM hot
        UNION
        SELECT hot.latitude, hot.longitude, steps.zone_latitude, steps.zone_longitude
        FROM steps JOIN hot ON abs(hot.latitude - steps.latitude) <= 0.01 AND abs(hot.longitude - steps.longitude) <= 0.01
    )
    SELECT latitude, longitude, min((zone_latitude, zone_longitude)) AS zone FROM steps GROUP BY ALL
)
SELECT zone[1] AS latitude, zone[2] AS longitude, count(*) AS cells, sum(collisions)::BIGINT AS collisions,
    sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
FROM reached JOIN hot USING (latitude, longitude)
GROUP BY zone
