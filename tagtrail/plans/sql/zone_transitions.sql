SELECT * FROM item_event_hist WHERE from_zone IS DISTINCT FROM to_zone
