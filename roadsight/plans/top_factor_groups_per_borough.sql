-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT borough, CAST(rank AS INTEGER) AS rank, contributing_factor_binned, count FROM (
    SELECT borough, contributing_factor_binned, count(*) AS count,
        row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, contributing_factor_binned) AS rank
    FROM clean_incidents
    GROUP BY borough, contributing_factor_binned
) AS r
WHERE rank <= 3
ORDER BY borough, rank
