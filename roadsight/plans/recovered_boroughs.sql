WITH reports AS (
    SELECT DISTINCT collision_id,
        CASE WHEN upper(regexp_replace(borough, '^\s+|\s+$', '', 'g')) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
             THEN upper(regexp_replace(borough, '^\s+|\s+$', '', 'g')) END AS own,
        CASE WHEN regexp_matches(zip_code, '\S') THEN zip_code END AS zip,
        CASE WHEN latitude <> 0 AND longitude <> 0 AND isfinite(latitude) AND isfinite(longitude)
             THEN concat(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 2), ' ',
                         round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 2)) END AS cell
    FROM crashes
),
by_zip AS (
    SELECT zip, own AS of_zip FROM reports WHERE own IS NOT NULL AND zip IS NOT NULL GROUP BY zip, own
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, own) = 1
),
by_cell AS (
    SELECT cell, own AS of_cell FROM reports WHERE own IS NOT NULL AND cell IS NOT NULL GROUP BY cell, own
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY count(*) DESC, own) = 1
)
SELECT collision_id, coalesce(own, of_zip, of_cell, 'other') AS borough,
    CASE WHEN own IS NOT NULL THEN 'report' WHEN of_zip IS NOT NULL THEN 'zip' WHEN of_cell IS NOT NULL THEN 'cell' ELSE 'none' END AS source
FROM reports LEFT JOIN by_zip USING (zip) LEFT JOIN by_cell USING (cell)
