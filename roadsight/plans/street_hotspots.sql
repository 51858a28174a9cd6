-- uses: scoped_incidents, binned_incidents, clean_incidents
WITH streets AS (
    SELECT DISTINCT collision_id, upper(regexp_replace(on_street_name, '^\s+|\s+$', '', 'g')) AS street FROM crashes
),
counted AS (
    SELECT borough, street, count(*) AS collisions, sum(injured) AS injured, sum(killed) AS killed
    FROM clean_incidents JOIN streets USING (collision_id)
    WHERE street <> ''
    GROUP BY borough, street
)
SELECT borough, street, row_number() OVER (PARTITION BY borough ORDER BY collisions DESC, street) AS rank,
    collisions, injured, killed
FROM counted
