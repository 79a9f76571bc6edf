WITH RECURSIVE current_filings AS (
    SELECT DISTINCT * FROM fleet_filings QUALIFY rank() OVER (PARTITION BY ectrl_id ORDER BY source_file DESC) = 1
), times AS (
    SELECT ectrl_id, adep, ades, lower(ac_address) AS address,
        CASE WHEN regexp_full_match(filed_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN epoch(try_strptime(filed_off_block_time, '%d-%m-%Y %H:%M:%S')) END AS filed_start,
        CASE WHEN regexp_full_match(filed_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN epoch(try_strptime(filed_arrival_time, '%d-%m-%Y %H:%M:%S')) END AS filed_end,
        CASE WHEN regexp_full_match(actual_off_block_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN epoch(try_strptime(actual_off_block_time, '%d-%m-%Y %H:%M:%S')) END AS started,
        CASE WHEN regexp_full_match(actual_arrival_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
         THEN epoch(try_strptime(actual_arrival_time, '%d-%m-%Y %H:%M:%S')) END AS ended
    FROM current_filings
), flights AS (
    SELECT *, CAST(greatest(started - filed_start, 0) AS BIGINT) AS delay, row_number() OVER w AS place,
        lag(ades) OVER w AS landed, lag(ended) OVER w AS landed_at
    FROM times
    WHERE address IS NOT NULL AND filed_start IS NOT NULL AND filed_end IS NOT NULL AND started IS NOT NULL AND ended IS NOT NULL
    WINDOW w AS (PARTITION BY address ORDER BY started, ectrl_id)
), inherited AS (
    SELECT *, CASE WHEN landed = adep AND adep <> 'ZZZZ'
        THEN CAST(least(greatest(landed_at + 1800 - filed_start, 0), delay) AS BIGINT) ELSE 0 END AS inherited_delay
    FROM flights
), chains AS (
    SELECT address, place, ectrl_id, delay, inherited_delay, 0 AS chain_length, ectrl_id AS root_id
    FROM inherited WHERE inherited_delay = 0
    UNION ALL
    SELECT i.address, i.place, i.ectrl_id, i.delay, i.inherited_delay, c.chain_length + 1, c.root_id
    FROM chains c JOIN inherited i ON i.address = c.address AND i.place = c.place + 1 AND i.inherited_delay > 0
)
SELECT ectrl_id, delay, inherited_delay, CAST(chain_length AS INTEGER) AS chain_length, root_id FROM chains
