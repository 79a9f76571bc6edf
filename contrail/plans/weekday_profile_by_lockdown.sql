WITH d AS (
    SELECT origin, destination, lockdown_name <> '' AS in_lockdown,
           CAST(isodow(CAST(firstseen AS DATE)) AS INTEGER) AS weekday, count(*) AS flights
    FROM clean_opensky_latest_overlap WHERE firstseen IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(flights AS DOUBLE) / sum(flights) OVER (PARTITION BY origin, destination, in_lockdown) AS share FROM d
