-- uses: scoped_incidents, binned_incidents, clean_incidents
WITH parts AS (
    SELECT DISTINCT collision_id,
        coalesce(number_of_pedestrians_injured, 0) AS pi, coalesce(number_of_pedestrians_killed, 0) AS pk,
        coalesce(number_of_cyclist_injured, 0) AS ci, coalesce(number_of_cyclist_killed, 0) AS ck,
        coalesce(number_of_motorist_injured, 0) AS mi, coalesce(number_of_motorist_killed, 0) AS mk
    FROM crashes
)
SELECT borough, vehicle_type, count(*) AS collisions,
    sum(pi) AS pedestrians_injured, sum(pk) AS pedestrians_killed,
    sum(ci) AS cyclists_injured, sum(ck) AS cyclists_killed,
    sum(mi) AS motorists_injured, sum(mk) AS motorists_killed,
    sum(injured) AS persons_injured, sum(killed) AS persons_killed,
    count(*) FILTER (WHERE pi + ci + mi <> injured OR pk + ck + mk <> killed) AS mismatches
FROM clean_incidents JOIN parts USING (collision_id)
GROUP BY borough, vehicle_type
