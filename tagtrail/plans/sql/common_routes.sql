WITH routes AS (
    SELECT a.facility, a.zone_name AS zone_1, b.zone_name AS zone_2, c.zone_name AS zone_3,
        count(*) AS trips, count(DISTINCT a.epc_nbr) AS tags
    FROM zone_visits a
    JOIN zone_visits b ON b.epc_nbr = a.epc_nbr AND b.facility = a.facility AND b.visit_no = a.visit_no + 1
    JOIN zone_visits c ON c.epc_nbr = a.epc_nbr AND c.facility = a.facility AND c.visit_no = a.visit_no + 2
    GROUP BY ALL
)
SELECT facility,
    row_number() OVER (PARTITION BY facility ORDER BY tags DESC, zone_1, zone_2, zone_3)::INT AS route_rank,
    zone_1, zone_2, zone_3, trips, tags
FROM routes
QUALIFY route_rank <= 10
