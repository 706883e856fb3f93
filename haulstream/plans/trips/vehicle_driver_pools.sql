-- uses: stored_trips
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT vehicle_no, driver_mobileno, supplierid FROM stored_trips WHERE vehicle_no NOT ILIKE 'HIRED%'
), reached AS (
    SELECT vehicle_no, vehicle_no AS member FROM uses
    UNION
    SELECT reached.vehicle_no, other.vehicle_no
    FROM reached JOIN uses AS own ON own.vehicle_no = member JOIN uses AS other USING (driver_mobileno)
)
SELECT reached.vehicle_no, min(member) AS pool_name, count(DISTINCT member) AS pool_vehicles,
       count(DISTINCT supplierid) AS pool_suppliers
FROM reached JOIN uses ON uses.vehicle_no = member
GROUP BY ALL
