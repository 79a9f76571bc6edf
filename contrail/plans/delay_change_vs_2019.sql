WITH y AS (
    SELECT origin, destination, CAST(year(actual_departure) AS INTEGER) AS year,
           avg(delay_departure) AS dep, avg(delay_arrival) AS arr
    FROM clean_eurocontrol_flights GROUP BY ALL
)
SELECT a.origin, a.destination, a.year, a.dep AS avg_delay_departure, a.arr AS avg_delay_arrival,
       a.dep - b.dep AS change_departure, a.arr - b.arr AS change_arrival
FROM y a JOIN y b ON a.origin = b.origin AND a.destination = b.destination AND b.year = 2019
WHERE a.year >= 2020
