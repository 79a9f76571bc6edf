WITH n AS (
    SELECT f.origin, f.destination, c.Body_class AS body_class,
           count(*) FILTER (f.lockdown_name <> '') AS flights_lockdown,
           count(*) FILTER (f.lockdown_name = '') AS flights_other
    FROM clean_opensky_latest_overlap f LEFT JOIN aircraft_body_classes c ON c.Code = f.typecode GROUP BY ALL
), r AS (
    SELECT origin, destination, sum(flights_lockdown) AS inside, sum(flights_other) AS outside FROM n GROUP BY ALL
)
SELECT n.*, flights_lockdown / inside AS share_lockdown, flights_other / outside AS share_other
FROM n JOIN r USING (origin, destination) WHERE inside > 0 AND outside > 0
