-- Item events with the square of the distance moved, which is null where it is not a number.
SELECT *, coalesce(to_x, 0) - coalesce(from_x, 0) AS dx, coalesce(to_y, 0) - coalesce(from_y, 0) AS dy,
    nullif(dx * dx + dy * dy, 'NaN'::DOUBLE) AS squared
FROM item_event_hist
