WITH g AS (
    SELECT *, count(*) AS copies FROM ectrl_flights GROUP BY ALL
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(filed_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(filed_off_block_time, '%d-%m-%Y %H:%M:%S') END AS fob,
           CASE WHEN regexp_full_match(filed_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(filed_arrival_time, '%d-%m-%Y %H:%M:%S') END AS fa,
           CASE WHEN regexp_full_match(actual_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actual_off_block_time, '%d-%m-%Y %H:%M:%S') END AS aob,
           CASE WHEN regexp_full_match(actual_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(actual_arrival_time, '%d-%m-%Y %H:%M:%S') END AS aa
    FROM g
), c AS (
    SELECT copies,
           adep IS NULL OR adep = 'ZZZZ' AS unknown_adep,
           ades IS NULL OR ades = 'ZZZZ' AS unknown_ades,
           ac_type IS NULL AS missing_type,
           fob IS NULL AS bad_filed_off_block,
           fa IS NULL AS bad_filed_arrival,
           aob IS NULL AS bad_actual_off_block,
           aa IS NULL AS bad_actual_arrival,
           coalesce(fa <= fob, false) AS filed_arrival_not_after_off_block
    FROM p
)
SELECT 'unknown_adep' AS "check", coalesce(sum(copies) FILTER (WHERE unknown_adep), 0) AS failed_rows FROM c
UNION ALL SELECT 'unknown_ades', coalesce(sum(copies) FILTER (WHERE unknown_ades), 0) FROM c
UNION ALL SELECT 'missing_type', coalesce(sum(copies) FILTER (WHERE missing_type), 0) FROM c
UNION ALL SELECT 'bad_filed_off_block', coalesce(sum(copies) FILTER (WHERE bad_filed_off_block), 0) FROM c
UNION ALL SELECT 'bad_filed_arrival', coalesce(sum(copies) FILTER (WHERE bad_filed_arrival), 0) FROM c
UNION ALL SELECT 'bad_actual_off_block', coalesce(sum(copies) FILTER (WHERE bad_actual_off_block), 0) FROM c
UNION ALL SELECT 'bad_actual_arrival', coalesce(sum(copies) FILTER (WHERE bad_actual_arrival), 0) FROM c
UNION ALL SELECT 'filed_arrival_not_after_off_block', coalesce(sum(copies) FILTER (WHERE filed_arrival_not_after_off_block), 0) FROM c
UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM c
UNION ALL SELECT 'repeated_id', (SELECT count(*) FROM g) - (SELECT count(DISTINCT ectrl_id) FROM g)
