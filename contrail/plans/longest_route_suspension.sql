WITH days AS (
    SELECT DISTINCT origin, destination, CAST(firstseen AS DATE) AS last_flight_day FROM opensky_with_times
    WHERE firstseen >= TIMESTAMP '2019-01-01' AND firstseen < TIMESTAMP '2022-12-01'
), breaks AS (
    SELECT *, lead(last_flight_day) OVER (PARTITION BY origin, destination ORDER BY last_flight_day) AS resumed_day FROM days
), sized AS (
    SELECT *, CAST(coalesce(resumed_day, DATE '2022-12-01') - last_flight_day - 1 AS INTEGER) AS days_without_flights FROM breaks
)
SELECT * FROM sized WHERE days_without_flights > 0
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY days_without_flights DESC, last_flight_day) = 1
