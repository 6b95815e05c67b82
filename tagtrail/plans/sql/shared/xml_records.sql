-- The complete records of the XML exports, as maps from child to text. Covers flat records and named entities.
WITH records AS (
    SELECT file_id, feed,
        unnest(regexp_extract_all(
            file_text, '(?s)<is_(?:item_event|thresh)>(.*?)</is_(?:item_event|thresh)>', 1
        )) AS xml
    FROM export_files
    WHERE file_format = 'xml'
)
SELECT file_id, feed, map(
    regexp_extract_all(xml, '<(\w+)(?: ?/>|>([^<]*)</)', 1),
    [
        replace(replace(replace(replace(replace(
            coalesce(content, ''), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')
        FOR content IN regexp_extract_all(xml, '<(\w+)(?: ?/>|>([^<]*)</)', 2)
    ]
) AS child
FROM records
