-- uses: current_crashes
SELECT * FROM current_crashes
