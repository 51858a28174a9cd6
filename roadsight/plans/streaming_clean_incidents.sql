-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT * FROM clean_incidents
