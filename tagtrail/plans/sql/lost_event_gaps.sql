SELECT job_id, count(*) AS event_count, count(ended_in) AS linked,
    count(ended_in) FILTER (ended_in IS DISTINCT FROM [from_fac, from_floor, from_zone]) AS gaps,
    gaps / nullif(linked, 0) AS gap_rate
FROM (
    SELECT *, lag([to_fac, to_floor, to_zone]) OVER (PARTITION BY epc_nbr ORDER BY obsv_time) AS ended_in
    FROM item_event_hist
)
GROUP BY job_id
