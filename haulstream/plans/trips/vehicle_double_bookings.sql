-- uses: vehicle_runs
SELECT vehicle_no, this.bookingid, this.start_time, this.end_time, count(*) AS overlap_count
FROM vehicle_runs AS this JOIN vehicle_runs AS other USING (vehicle_no)
WHERE this.bookingid <> other.bookingid AND this.start_time < other.end_time AND other.start_time < this.end_time
GROUP BY ALL
