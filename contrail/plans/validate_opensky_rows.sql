WITH g AS (
    SELECT *, count(*) AS copies FROM opensky_flights GROUP BY ALL
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(firstseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
                THEN try_strptime(substr(trim(firstseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS fs,
           CASE WHEN regexp_full_match(trim(lastseen), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?')
                THEN try_strptime(substr(trim(lastseen), 1, 19), '%Y-%m-%d %H:%M:%S') END AS ls
    FROM g
), c AS (
    SELECT copies,
           origin IS NULL AS missing_origin,
           destination IS NULL AS missing_destination,
           typecode IS NULL AS missing_typecode,
           fs IS NULL AS bad_firstseen,
           ls IS NULL AS bad_lastseen,
           coalesce(epoch(ls) - epoch(fs) < 0, false) AS negative_duration,
           coalesce(epoch(ls) - epoch(fs) >= 64800, false) AS over_18h,
           coalesce(origin IS NOT NULL AND NOT regexp_full_match(origin, '[A-Z]{4}'), false)
             OR coalesce(destination IS NOT NULL AND NOT regexp_full_match(destination, '[A-Z]{4}'), false)
             OR coalesce(typecode IS NOT NULL AND NOT regexp_full_match(typecode, '[A-Z0-9]{2,4}'), false) AS code_format
    FROM p
)
SELECT 'missing_origin' AS "check", coalesce(sum(copies) FILTER (WHERE missing_origin), 0) AS failed_rows FROM c
UNION ALL SELECT 'missing_destination', coalesce(sum(copies) FILTER (WHERE missing_destination), 0) FROM c
UNION ALL SELECT 'missing_typecode', coalesce(sum(copies) FILTER (WHERE missing_typecode), 0) FROM c
UNION ALL SELECT 'bad_firstseen', coalesce(sum(copies) FILTER (WHERE bad_firstseen), 0) FROM c
UNION ALL SELECT 'bad_lastseen', coalesce(sum(copies) FILTER (WHERE bad_lastseen), 0) FROM c
UNION ALL SELECT 'negative_duration', coalesce(sum(copies) FILTER (WHERE negative_duration), 0) FROM c
UNION ALL SELECT 'over_18h', coalesce(sum(copies) FILTER (WHERE over_18h), 0) FROM c
UNION ALL SELECT 'code_format', coalesce(sum(copies) FILTER (WHERE code_format), 0) FROM c
UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM c
