WITH f AS (
    SELECT origin, CAST(year(firstseen) AS INTEGER) AS year, destination, count(*) AS flights
    FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
)
SELECT origin, year, destination, flights, rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY origin, year ORDER BY flights DESC) AS INTEGER) AS rank FROM f
) WHERE rank <= 10
