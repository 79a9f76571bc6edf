SELECT statfor_market_segment AS segment, CAST(year(actual_departure) AS INTEGER) AS year, is_during_covid,
       count(*) AS flights,
       avg(delay_departure) AS avg_delay_departure, avg(delay_arrival) AS avg_delay_destination,
       avg(delay_departure + delay_arrival) AS avg_total_delay
FROM eurocontrol_with_delays GROUP BY ALL
