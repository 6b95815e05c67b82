SELECT to_timestamp((floor(epoch(obsv_time) / 60) - minutes_back) * 60) AS window_start,
    coalesce(nullif(to_fac, ''), 'ABSENT') AS facility, coalesce(nullif(to_zone, ''), 'ABSENT') AS zone_name,
    count(DISTINCT (epc_nbr, obsv_time)) AS event_count, count(DISTINCT epc_nbr) AS tags
FROM (SELECT *, unnest([0, 1]) AS minutes_back FROM parse_item_events)
GROUP BY ALL
