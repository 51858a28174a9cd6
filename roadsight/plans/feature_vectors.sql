-- uses: scoped_incidents, binned_incidents, clean_incidents, weighted_incidents, category_index
WITH k AS (SELECT column_name, count(*) - 1 AS width FROM category_index GROUP BY column_name),
off AS (
    SELECT
        0 AS borough_first,
        (SELECT width FROM k WHERE column_name = 'borough') AS time_slot,
        (SELECT width FROM k WHERE column_name = 'borough') + 1 AS hour_slot,
        (SELECT width FROM k WHERE column_name = 'borough') + 2 AS month_first,
        (SELECT width FROM k WHERE column_name = 'borough') + 2 + (SELECT width FROM k WHERE column_name = 'month') AS factor_first,
        (SELECT width FROM k WHERE column_name = 'borough') + 2 + (SELECT width FROM k WHERE column_name = 'month')
            + (SELECT width FROM k WHERE column_name = 'contributing_factor_binned') AS vehicle_first
),
coded AS (
    SELECT w.collision_id, w.time_continuous, w.crash_hour,
        cb.code AS b, cm.code AS m, cf.code AS f, cv.code AS v
    FROM weighted_incidents AS w
    JOIN category_index AS cb ON cb.column_name = 'borough' AND cb.level = w.borough
    JOIN category_index AS cm ON cm.column_name = 'month' AND cm.level = CAST(w.month AS VARCHAR)
    JOIN category_index AS cf ON cf.column_name = 'contributing_factor_binned' AND cf.level = w.contributing_factor_binned
    JOIN category_index AS cv ON cv.column_name = 'vehicle_type' AND cv.level = w.vehicle_type
)
SELECT collision_id, slot, value FROM (
    SELECT c.collision_id, off.borough_first + c.b AS slot, 1.0 AS value FROM coded AS c, off
        WHERE c.b < (SELECT width FROM k WHERE column_name = 'borough')
    UNION ALL SELECT c.collision_id, off.time_slot, c.time_continuous FROM coded AS c, off WHERE c.time_continuous <> 0
    UNION ALL SELECT c.collision_id, off.hour_slot, CAST(c.crash_hour AS DOUBLE) FROM coded AS c, off WHERE c.crash_hour <> 0
    UNION ALL SELECT c.collision_id, off.month_first + c.m, 1.0 FROM coded AS c, off
        WHERE c.m < (SELECT width FROM k WHERE column_name = 'month')
    UNION ALL SELECT c.collision_id, off.factor_first + c.f, 1.0 FROM coded AS c, off
        WHERE c.f < (SELECT width FROM k WHERE column_name = 'contributing_factor_binned')
    UNION ALL SELECT c.collision_id, off.vehicle_first + c.v, 1.0 FROM coded AS c, off
        WHERE c.v < (SELECT width FROM k WHERE column_name = 'vehicle_type')
) AS e
