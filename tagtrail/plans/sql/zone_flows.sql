WITH named AS (
    SELECT epc_nbr, coalesce(nullif(COLUMNS('_(fac|zone)$'), ''), 'ABSENT') FROM item_event_hist
)
SELECT from_fac, from_zone, to_fac, to_zone, count(*) AS moves, count(DISTINCT epc_nbr) AS tags,
    moves / sum(moves) OVER (PARTITION BY from_fac, from_zone) AS share
FROM named
WHERE from_fac <> to_fac OR from_zone <> to_zone
GROUP BY from_fac, from_zone, to_fac, to_zone
