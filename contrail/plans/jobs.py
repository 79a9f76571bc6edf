"""One job per report of the study.

Each job takes a session and the folder holding the study's Parquet tables
(``opensky_flights``, ``ectrl_flights``, ``region_prefixes``,
``aircraft_types``, ``lockdown_periods``), builds its plan from the operators
and returns the result without running it; where rows are needed several times, they
are written to the shared checkpoint folder first. Jobs set the session time zone to
UTC, because every calendar field of the study is a UTC one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.config import DEFAULT_CONFIG, StudyConfig
from contrail.operators import cleaning, delays, fleet, geography, network, quality, series, traffic
from contrail.session import scratch_path, use_utc
from contrail.sources.tables import StudyTables, load_study_tables, read_table


def tables(spark: SparkSession, data_dir: str) -> StudyTables:
    use_utc(spark)
    return load_study_tables(spark, data_dir)


def cleaned_flights(t: StudyTables, cfg: StudyConfig = DEFAULT_CONFIG, **variant) -> DataFrame:
    return cleaning.clean_opensky_flights(t.opensky, t.region_prefixes, t.aircraft_types,
                                          t.lockdown_periods, cfg, **variant)


def cleaned_delays(t: StudyTables, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.clean_eurocontrol_flights(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg)


# Cleaning -------------------------------------------------------------------------------------

def clean_opensky_flights(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible observed flights with file tag, duration, COVID flag and lockdown name."""
    return cleaned_flights(tables(spark, data_dir), cfg)


def clean_eurocontrol_flights(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible filed/flown flights with file month, COVID flag, delays and filed duration."""
    return cleaned_delays(tables(spark, data_dir), cfg)


def clean_opensky_whole_end_day(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaning in which the COVID window and every period include their whole last day."""
    return cleaned_flights(tables(spark, data_dir), cfg, whole_end_day=True)


def clean_opensky_latest_overlap(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaning with exactly one row per kept raw flight; overlapping periods go to the later one."""
    return cleaned_flights(tables(spark, data_dir), cfg, overlap="latest")


def flag_lockdown_flights(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned flights with an explicit ``lockdown_period`` boolean."""
    return traffic.flag_lockdown_flights(cleaned_flights(tables(spark, data_dir), cfg))


def preview_cleaned_flights(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first ten cleaned flights in a defined order."""
    return traffic.preview(cleaned_flights(tables(spark, data_dir), cfg), 10)


def dedupe_eurocontrol_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per filed/flown flight id, preferring the latest delivered version."""
    return quality.dedupe_eurocontrol_flights(tables(spark, data_dir).eurocontrol)


# Traffic --------------------------------------------------------------------------------------

def route_flight_counts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned flights per route over the whole study span."""
    return traffic.route_flight_counts(cleaned_flights(tables(spark, data_dir), cfg))


def monthly_flight_counts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights per route and month for the reported origins."""
    return traffic.monthly_flight_counts(cleaned_flights(tables(spark, data_dir), cfg), cfg)


def monthly_departures_all_origins(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights per route and month for every origin."""
    return traffic.monthly_departures_all_origins(cleaned_flights(tables(spark, data_dir), cfg))


def monthly_avg_duration(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean flight time below the cap per reported hub route and month."""
    return traffic.monthly_avg_duration(cleaned_flights(tables(spark, data_dir), cfg), cfg)


def monthly_duration_series(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly mean flight time in minutes per reported hub route, as an ordered dated series."""
    return traffic.monthly_duration_series(monthly_avg_duration(spark, data_dir, cfg))


def monthly_duration_range(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Shortest and longest flight time per route and month."""
    return traffic.monthly_duration_range(cleaned_flights(tables(spark, data_dir), cfg))


def daily_flight_count_range(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quietest and busiest day per route and month."""
    return traffic.daily_flight_count_range(cleaned_flights(tables(spark, data_dir), cfg))


def lockdown_duration_comparison(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean flight time per route inside versus outside lockdowns."""
    return traffic.lockdown_duration_comparison(cleaned_flights(tables(spark, data_dir), cfg))


def lockdown_traffic_comparison(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights per route and month inside versus outside lockdowns, for months holding both."""
    return traffic.lockdown_traffic_comparison(cleaned_flights(tables(spark, data_dir), cfg))


def lockdown_traffic_by_route(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Average monthly flights per route inside versus outside lockdowns."""
    return traffic.lockdown_traffic_by_route(cleaned_flights(tables(spark, data_dir), cfg))


def busiest_quietest_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quietest and busiest month per route."""
    return traffic.busiest_quietest_month(cleaned_flights(tables(spark, data_dir), cfg))


def daily_flight_counts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights and distinct destinations per origin and day."""
    return traffic.daily_flight_counts(cleaned_flights(tables(spark, data_dir), cfg))


def covid_cohort_traffic_by_origin(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly flights and destinations per origin, inside and outside the COVID window."""
    return traffic.covid_cohort_traffic_by_origin(cleaned_flights(tables(spark, data_dir), cfg))


def top_destinations_per_origin_year(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The busiest destinations of each origin and year, ties kept."""
    return traffic.top_destinations_per_origin_year(cleaned_flights(tables(spark, data_dir), cfg), cfg)


def monthly_traffic_vs_2019(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly flights per route against the same month of the baseline year."""
    return traffic.monthly_traffic_vs_2019(cleaned_flights(tables(spark, data_dir), cfg), cfg)


def route_recovery_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per route, the first month after the COVID window back at 90 % of the same month of 2019."""
    return traffic.route_recovery_month(cleaned_flights(tables(spark, data_dir), cfg), cfg)


def weekday_profile_by_lockdown(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights per route and weekday inside versus outside lockdowns, with each weekday's share."""
    return traffic.weekday_profile_by_lockdown(cleaned_flights(tables(spark, data_dir), cfg, overlap="latest"))


def lockdown_period_summary(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per lockdown period: flights, flights per day and mean flight time."""
    t = tables(spark, data_dir)
    return traffic.lockdown_period_summary(cleaned_flights(t, cfg), t.lockdown_periods, cfg)


def route_traffic_drop_ranking(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Routes ranked by the fall of their daily traffic during COVID."""
    return traffic.route_traffic_drop_ranking(cleaned_flights(tables(spark, data_dir), cfg), cfg)


def hub_share_by_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly share of cleaned departures leaving from the hub."""
    return traffic.hub_share_by_month(cleaned_flights(tables(spark, data_dir), cfg), cfg)


def monthly_seat_capacity(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights and offered seats per route and month."""
    t = tables(spark, data_dir)
    return traffic.monthly_seat_capacity(cleaned_flights(t, cfg), t.aircraft_types, cfg)


def monthly_seat_capacity_vs_2019(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Offered seats per route and month against the same month of the baseline year."""
    t = tables(spark, data_dir)
    return traffic.monthly_seat_capacity_vs_2019(cleaned_flights(t, cfg), t.aircraft_types, cfg)


def distinct_aircraft_by_route_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate distinct airframes per route and month."""
    t = tables(spark, data_dir)
    kept = cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types, cfg)
    return traffic.distinct_aircraft_by_route_month(kept)


def airframe_utilisation_by_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights, distinct airframes and flights per airframe per origin and month."""
    t = tables(spark, data_dir)
    return traffic.airframe_utilisation_by_month(
        cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types, cfg))


def route_direction_balance(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights out of and back into each Dutch airport per partner airport and month."""
    t = tables(spark, data_dir)
    return traffic.route_direction_balance(t.opensky, t.region_prefixes, t.aircraft_types, cfg)


def duration_quantiles_by_route_year(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 90th percentile of flight time per route and year."""
    return traffic.duration_quantiles_by_route_year(cleaned_flights(tables(spark, data_dir), cfg), cfg)


# Delays ---------------------------------------------------------------------------------------

def delays_by_departure(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly mean delays per departure airport and cohort."""
    return delays.delays_by_departure(cleaned_delays(tables(spark, data_dir), cfg))


def delays_by_destination(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly mean delays per destination airport and cohort."""
    return delays.delays_by_destination(cleaned_delays(tables(spark, data_dir), cfg))


def delays_by_route(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly mean delays and durations per route and cohort."""
    return delays.delays_by_route(cleaned_delays(tables(spark, data_dir), cfg))


def inbound_delays_by_destination(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly mean delays of flights arriving at Dutch airports from the study region, per cohort."""
    t = tables(spark, data_dir)
    inbound = cleaning.eurocontrol_with_delays(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg, inbound=True)
    return delays.delays_by_destination(inbound)


def delays_by_aircraft(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly mean delays and durations per aircraft type and cohort."""
    return delays.delays_by_aircraft(cleaned_delays(tables(spark, data_dir), cfg))


def delay_report(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """All four yearly delay reports (departure, destination, routes, aircraft) for both cohorts,
    aggregated in one scan; ``report`` names each row's report."""
    return delays.delay_report(cleaned_delays(tables(spark, data_dir), cfg))


def elapsed_duration_by_route(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly mean true gate-to-gate time per route and cohort."""
    return delays.elapsed_duration_by_route(cleaned_delays(tables(spark, data_dir), cfg))


def delays_by_market_segment(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly flights and mean delays per market segment and cohort."""
    t = tables(spark, data_dir)
    return delays.delays_by_market_segment(
        cleaning.eurocontrol_with_delays(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg))


def lockdown_delay_comparison(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flights and mean delays per route inside versus outside lockdown periods."""
    t = tables(spark, data_dir)
    return delays.lockdown_delay_comparison(cleaned_delays(t, cfg), t.lockdown_periods, cfg)


def delay_distribution_by_lockdown(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Departure delays per route in bands, inside versus outside lockdown periods."""
    t = tables(spark, data_dir)
    return delays.delay_distribution_by_lockdown(cleaned_delays(t, cfg), t.lockdown_periods, cfg)


def unflown_filings_by_route_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Filed flights per route and month, and the share never flown (no actual time at all)."""
    t = tables(spark, data_dir)
    return delays.unflown_filings_by_route_month(
        cleaning.eurocontrol_with_delays(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg))


def segment_traffic_vs_2019(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly eligible flights per market segment against the same month of the baseline year."""
    t = tables(spark, data_dir)
    return delays.segment_traffic_vs_2019(
        cleaning.eurocontrol_with_delays(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg), cfg)


def operator_route_share(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each operator's share of its route's eligible flights per year and cohort."""
    t = tables(spark, data_dir)
    return delays.operator_route_share(
        cleaning.eurocontrol_with_delays(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg))


def delays_by_operator(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly flights and mean delays per aircraft operator and cohort."""
    t = tables(spark, data_dir)
    return delays.delays_by_operator(
        cleaning.eurocontrol_with_delays(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg))


def delay_change_vs_2019(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean delays per route and year, and their change against the baseline year."""
    return delays.delay_change_vs_2019(cleaned_delays(tables(spark, data_dir), cfg), cfg)


def monthly_delays_by_origin(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly flights and mean delays per departure airport."""
    return delays.monthly_delays_by_origin(cleaned_delays(tables(spark, data_dir), cfg))


def delay_quantiles_by_route_year(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 90th percentile of both delays per route, year and cohort."""
    return delays.delay_quantiles_by_route_year(cleaned_delays(tables(spark, data_dir), cfg))


def observed_vs_filed_duration(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Observed airborne time against filed and elapsed time, per route and month flown in both feeds."""
    t = tables(spark, data_dir)
    return delays.observed_vs_filed_duration(cleaned_flights(t, cfg), cleaned_delays(t, cfg), cfg)


# Network --------------------------------------------------------------------------------------

def turnaround_time_by_airport(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median time on the ground between an airframe's inbound and next outbound flight, per airport and month."""
    t = tables(spark, data_dir)
    return network.turnaround_time_by_airport(read_table(spark, data_dir, "fleet_flights"), t.aircraft_types, cfg)


def aircraft_mix_by_lockdown(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mix of regional, narrow-body and wide-body aircraft per route inside and outside lockdowns."""
    flights = cleaned_flights(tables(spark, data_dir), cfg, overlap="latest")
    return network.aircraft_mix_by_lockdown(flights, read_table(spark, data_dir, "aircraft_body_classes"))


def sensor_coverage_by_route_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of flown flights that the sensors also saw, to tell a drop in traffic from a gap in coverage."""
    t = tables(spark, data_dir)
    flown = cleaning.eurocontrol_with_delays(
        quality.dedupe_eurocontrol_flights(t.eurocontrol), t.region_prefixes, t.aircraft_types, cfg)
    return network.sensor_coverage_by_route_month(flown, t.opensky, cfg)


def longest_route_suspension(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Longest spell without any flight per route, and when service resumed."""
    t = tables(spark, data_dir)
    return network.longest_route_suspension(
        cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types, cfg), cfg)


def one_stop_reach_by_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Airports reached directly and with one change per origin and month."""
    t = tables(spark, data_dir)
    return network.one_stop_reach_by_month(t.opensky, t.region_prefixes, t.aircraft_types, cfg)


def route_detour_by_year(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distance flown against the direct line per route, year and cohort."""
    t = tables(spark, data_dir)
    return network.route_detour_by_year(
        cleaning.eurocontrol_with_delays(t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg))


def airport_importance_by_month(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """How central each airport is in the month's network of passenger flights."""
    t = tables(spark, data_dir)
    return network.airport_importance_by_month(t.opensky, t.aircraft_types, cfg)


def fill_missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observed flights with unknown airports completed from the first and last position seen."""
    t = tables(spark, data_dir)
    return geography.fill_missing_airports(t.opensky, geography.airport_positions(t.eurocontrol))


# Series ---------------------------------------------------------------------------------------

def expected_traffic_without_lockdown(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly flights per route against a seasonal forecast learned before the first lockdown."""
    t = tables(spark, data_dir)
    flights = cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types, cfg)
    return series.expected_traffic_without_lockdown(flights, t.lockdown_periods, cfg)


def traffic_change_points(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Months in which a route's traffic moved to a new lasting level."""
    t = tables(spark, data_dir)
    return series.traffic_change_points(cleaning.opensky_with_times(t.opensky, t.region_prefixes, t.aircraft_types, cfg), cfg)


def busiest_airborne_minute(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Most flights in the air at once per day, and when."""
    return series.busiest_airborne_minute(tables(spark, data_dir).opensky, cfg)


# Fleet ----------------------------------------------------------------------------------------

def match_flights_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filed flight with the sensor flight that is the same one, if any."""
    use_utc(spark)
    return fleet.match_flights_across_feeds(read_table(spark, data_dir, "fleet_filings"), read_table(spark, data_dir, "fleet_flights"))


def unify_flight_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight of both fleet feeds once, each feed's gaps filled from the other."""
    use_utc(spark)
    return fleet.unify_flight_feeds(read_table(spark, data_dir, "fleet_filings"), read_table(spark, data_dir, "fleet_flights"))


def delay_propagation_by_airframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's delay, the part inherited from its aircraft's late arrival, and where the chain began."""
    use_utc(spark)
    return fleet.delay_propagation_by_airframe(read_table(spark, data_dir, "fleet_filings"))


# Data quality ---------------------------------------------------------------------------------

def eligibility_funnel(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows left after each eligibility rule, for both feeds."""
    t = tables(spark, data_dir)
    return quality.eligibility_funnel(t.opensky, t.eurocontrol, t.region_prefixes, t.aircraft_types, cfg)


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered sensor-feed file: rows outside its date range and rows with unreadable times."""
    return quality.late_rows_by_file(tables(spark, data_dir).opensky)


def unknown_aircraft_types(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type codes of either feed missing from the aircraft table."""
    t = tables(spark, data_dir)
    return quality.unknown_aircraft_types(t.opensky, t.eurocontrol, t.aircraft_types, cfg)


def unlisted_destination_prefixes(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Destination prefixes of the country's departures that the region list omits."""
    t = tables(spark, data_dir)
    return quality.unlisted_destination_prefixes(t.opensky, t.region_prefixes, cfg)


def _validate(spark: SparkSession, raw: DataFrame, flag, summarize, rows_of, out_dir: str | None, name: str) -> DataFrame:
    """Flag distinct rows once into a written table, then write quarantine and validated tables from it.

    Returns the per-check summary, read from the written flags table.
    """
    out = out_dir or scratch_path(spark, name)
    flag(raw).write.parquet(f"{out}/flags")
    groups = spark.read.parquet(f"{out}/flags")
    quarantine, validated = quality.split_quarantine(rows_of(groups, raw.columns))
    quarantine.write.parquet(f"{out}/quarantine")
    validated.write.parquet(f"{out}/validated")
    return summarize(groups)


def validate_opensky_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Check raw sensor-feed rows; write quarantine (with reasons) and validated tables; return failures per check."""
    return _validate(spark, tables(spark, data_dir).opensky, lambda r: quality.flag_opensky_groups(r, cfg),
                     quality.opensky_check_summary, quality.opensky_check_rows, out_dir, "validate-opensky")


def validate_eurocontrol_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check raw filed/flown rows; write quarantine (with reasons) and validated tables; return failures per check."""
    return _validate(spark, tables(spark, data_dir).eurocontrol, quality.flag_eurocontrol_groups,
                     quality.eurocontrol_check_summary, quality.eurocontrol_check_rows, out_dir,
                     "validate-eurocontrol")
