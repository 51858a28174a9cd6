-- uses: scoped_incidents, binned_incidents, clean_incidents
WITH placed AS (
    SELECT DISTINCT collision_id, latitude, longitude,
        CASE
            WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
                OR abs(latitude) > 90 OR abs(longitude) > 180 THEN 'missing'
            WHEN latitude = 0 OR longitude = 0 THEN 'zero'
            ELSE 'cell'
        END AS position
    FROM crashes
)
SELECT position,
    CASE WHEN position = 'cell' THEN round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 3)::DECIMAL(6, 3) END AS cell_latitude,
    CASE WHEN position = 'cell' THEN round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 3)::DECIMAL(6, 3) END AS cell_longitude,
    count(*) AS collisions
FROM clean_incidents JOIN placed USING (collision_id)
GROUP BY ALL
