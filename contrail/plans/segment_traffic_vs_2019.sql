WITH m AS (
    SELECT statfor_market_segment AS segment, CAST(year(actual_departure) AS INTEGER) AS year,
           CAST(month(actual_departure) AS INTEGER) AS month, count(*) AS flights
    FROM eurocontrol_with_delays WHERE actual_departure IS NOT NULL GROUP BY ALL
)
SELECT a.segment, a.year, a.month, a.flights, coalesce(b.flights, 0) AS flights_2019,
       CASE WHEN coalesce(b.flights, 0) <> 0 THEN CAST(a.flights AS DOUBLE) / b.flights END AS ratio
FROM m a
LEFT JOIN m b ON b.segment IS NOT DISTINCT FROM a.segment AND b.month = a.month AND b.year = 2019
WHERE a.year >= 2020
