WITH p AS (
    SELECT source_file,
           regexp_extract(source_file, 'flightlist_(\d{8}_\d{8})', 1) AS tag,
           CAST(CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
                     THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS day
    FROM opensky_flights
)
SELECT source_file, tag AS filename, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS unparsed_rows,
       CASE WHEN tag <> '' THEN count(*) FILTER (
           WHERE day < CAST(try_strptime(substr(tag, 1, 8), '%Y%m%d') AS DATE)
              OR day > CAST(try_strptime(substr(tag, 10, 8), '%Y%m%d') AS DATE)) END AS out_of_range_rows
FROM p GROUP BY source_file, tag
