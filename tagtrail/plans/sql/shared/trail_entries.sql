-- One row for every stored item event and every read in its trail, with that read's age band and coordinates.
SELECT own.epc_nbr, own.obsv_time, seen.from_x, seen.from_y, seen.to_x, seen.to_y,
    ceil((epoch_us(own.obsv_time) - epoch_us(seen.obsv_time)) / 2000000)::INT AS two_second_steps,
    [0.5, 0.5, 0.25, 0.18, 0.07, 0.07][two_second_steps + 1]::DOUBLE AS weight
FROM item_event_hist own JOIN (
    SELECT epc_nbr, obsv_time, coalesce(COLUMNS('_[xy]$'), 0) FROM item_event_hist
) seen ON seen.epc_nbr = own.epc_nbr AND epoch_us(own.obsv_time) - epoch_us(seen.obsv_time) BETWEEN 0 AND 10000000
