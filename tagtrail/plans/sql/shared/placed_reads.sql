-- The item events that name a place, numbered by the visit that they belong to.
SELECT epc_nbr, obsv_time, to_fac AS facility, to_zone AS zone_name,
    sum(moved::INT) OVER (PARTITION BY epc_nbr ORDER BY obsv_time)::BIGINT AS visit_no
FROM (
    SELECT *, [to_fac, to_zone] IS DISTINCT FROM lag([to_fac, to_zone]) OVER by_tag AS moved
    FROM item_event_hist
    WHERE to_fac NOT IN ('', 'ABSENT') AND to_zone NOT IN ('', 'ABSENT')
    WINDOW by_tag AS (PARTITION BY epc_nbr ORDER BY obsv_time)
)
