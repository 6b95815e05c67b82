WITH visible_entries AS (
    SELECT own.epc_nbr, own.batch_id, seen.from_x, seen.from_y, seen.to_x, seen.to_y,
        ceil((epoch_us(own.obsv_time) - epoch_us(seen.obsv_time)) / 2000000)::INT AS two_second_steps,
        [0.5, 0.5, 0.25, 0.18, 0.07, 0.07][two_second_steps + 1]::DOUBLE AS weight
    FROM ingest_item_feed own JOIN (
        SELECT epc_nbr, obsv_time, batch_id, coalesce(COLUMNS('_[xy]$'), 0) FROM ingest_item_feed
    ) seen ON seen.epc_nbr = own.epc_nbr AND epoch_us(own.obsv_time) - epoch_us(seen.obsv_time) BETWEEN 0 AND 10000000
    WHERE own.batch_id IS NOT NULL AND (seen.batch_id IS NULL OR seen.batch_id <= own.batch_id)
)
SELECT epc_nbr, avg(from_x) AS fromx_ma, avg(from_y) AS fromy_ma, avg(to_x) AS tox_ma, avg(to_y) AS toy_ma,
    weighted_avg(from_x, weight) AS fromx_wma, weighted_avg(from_y, weight) AS fromy_wma,
    weighted_avg(to_x, weight) AS tox_wma, weighted_avg(to_y, weight) AS toy_wma,
    to_timestamp((batch_id + 1) * 25) AS calc_time
FROM visible_entries
GROUP BY epc_nbr, batch_id
