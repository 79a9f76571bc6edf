WITH m AS (
    SELECT origin, destination, CAST(year(firstseen) AS INTEGER) AS y, CAST(month(firstseen) AS INTEGER) AS mo,
           count(*) AS n
    FROM clean_opensky_flights WHERE firstseen IS NOT NULL GROUP BY ALL
), r AS (
    SELECT origin, destination, min(n) AS lo, max(n) AS hi FROM m GROUP BY origin, destination
)
SELECT m.origin, m.destination,
       r.lo AS min_flights, min(CASE WHEN m.n = r.lo THEN printf('%04d-%02d', m.y, m.mo) END) AS min_month,
       r.hi AS max_flights, min(CASE WHEN m.n = r.hi THEN printf('%04d-%02d', m.y, m.mo) END) AS max_month
FROM m JOIN r ON m.origin = r.origin AND m.destination = r.destination
GROUP BY m.origin, m.destination, r.lo, r.hi
