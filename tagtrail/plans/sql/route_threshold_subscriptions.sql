SELECT f.filter_id, c.*
FROM queue_filters f JOIN threshold_hist c
    ON (coalesce(f.threshold, '') = '' OR f.threshold = c.threshold)
    AND (coalesce(f.job_id, '') = '' OR f.job_id = c.job_id)
WHERE f.feed = 'threshold'
