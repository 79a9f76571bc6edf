SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ectrl_id ORDER BY source_file DESC) AS rn
    FROM (SELECT DISTINCT * FROM ectrl_flights)
) WHERE rn = 1
