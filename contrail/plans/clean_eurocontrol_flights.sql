SELECT origin, destination, filed_time_difference, typecode, actual_departure, filename, is_during_covid,
       delay_departure, delay_arrival
FROM eurocontrol_with_delays
