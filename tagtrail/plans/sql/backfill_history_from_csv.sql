WITH split_files AS (
    SELECT file_id, feed, regexp_split_to_array(file_text, '\r?\n') AS all_lines
    FROM export_files
    WHERE file_format = 'csv' AND feed IN ('item', 'threshold')
), csv_lines AS (
    SELECT file_id, feed, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no FROM split_files
), parsed AS (
    SELECT file_id, line_no, feed, string_split(line, ',') AS f,
        try_strptime(f[if(feed = 'item', 14, 2)], '%m/%d/%Y %I:%M:%S %p') AT TIME ZONE 'UTC' AS line_time,
        len(f) = if(feed = 'item', 14, 8) AND f[1] <> '' AND line_time IS NOT NULL AND list_bool_and([
            regexp_full_match(n, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
            FOR n IN if(feed = 'item', f[10:13], f[6:6])
        ]) AS good,
        if(good, f[1], NULL) AS epc_nbr,
        if(good, line_time, NULL) AS event_time,
        if(good, nullif(f[if(feed = 'item', 6, 4)], ''), NULL) AS to_zone
    FROM csv_lines
    WHERE line_no > 1 AND line <> ''
), stored_seconds AS (
    SELECT DISTINCT source AS feed, epc_nbr, to_timestamp(floor(epoch(last_obsv_time))) AS event_time, true AS is_stored
    FROM stored_sightings
)
SELECT file_id, line_no, feed,
    CASE
        WHEN epc_nbr IS NULL THEN 'bad'
        WHEN is_stored THEN 'stored'
        WHEN row_number() OVER (PARTITION BY feed, epc_nbr, event_time ORDER BY file_id, line_no) > 1 THEN 'repeat'
        ELSE 'added'
    END AS status,
    epc_nbr, event_time, to_zone
FROM parsed LEFT JOIN stored_seconds USING (feed, epc_nbr, event_time)
