-- uses: stored_trips
SELECT * FROM stored_trips
