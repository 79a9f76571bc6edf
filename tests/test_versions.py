"""Current versions while files arrive in any order. All records are made up for the test."""

from contrail.streaming.versions import keep_versions, read_current_versions

SCHEMA = "ectrl_id long, adep string, source_file string"


def test_the_latest_version_wins_whenever_it_arrives(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    arrivals = [[(1, "new", "b_resubmitted"), (2, None, "a")], [(1, "old", "b"), (1, "old", "b"), (3, "x", "a")], [(2, "new", "c")]]
    seen = []
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        # Each run starts again where the one before stopped.
        keep_versions(spark.readStream.schema(SCHEMA).parquet(landing), table, checkpoint).awaitTermination()
        current = read_current_versions(spark, table, spark.createDataFrame([], SCHEMA).schema)
        seen.append(sorted((r.ectrl_id, r.adep) for r in current.collect()))
    assert seen == [[(1, "new"), (2, None)], [(1, "new"), (2, None), (3, "x")], [(1, "new"), (2, "new"), (3, "x")]]
    # A micro-batch written twice changes nothing.
    spark.createDataFrame(arrivals[1], SCHEMA).write.mode("append").parquet(table)
    assert sorted((r.ectrl_id, r.adep) for r in read_current_versions(spark, table, current.schema).collect()) == seen[-1]


def test_coverage_follows_late_feeds_and_corrections(spark, tmp_path):
    from contrail import schemas
    from contrail.streaming.coverage import SensorCoverage
    from tests.builders import lookups

    def filing(ectrl_id, off_block, month, address="ABC001"):
        return (ectrl_id, "EHAM", "EGLL", off_block, off_block, off_block, "01-03-2020 12:00:00", "B738", None, None, address,
                f"/in/Flights_2020_{month}/p.csv")

    def sighting(icao24, firstseen):
        return icao24, None, None, None, None, firstseen, None, "/in/f.csv"

    prefixes, aircraft, _ = lookups(spark)
    filings = [[filing(1, "01-03-2020 10:00:00", "03"), filing(2, "01-03-2020 11:00:00", "03", "ABC002")],
               [filing(1, "01-03-2020 11:30:00", "03_resubmitted")]]
    sightings = [[sighting("abc001", "2020-03-01 11:00:00"), sighting("abc002", None)], [sighting("Abc002", "2020-03-01 12:00:00")]]
    seen = []
    for wave in range(2):
        report = SensorCoverage(spark, str(tmp_path / "report"), prefixes, aircraft)
        for name, rows, schema, take in (("flights", sightings[wave], schemas.FLEET_FLIGHTS, report.take_sightings),
                                         ("filings", filings[wave], schemas.FLEET_FILINGS, report.take_filings)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            take(spark.readStream.schema(schema).parquet(str(tmp_path / name))).awaitTermination()
            seen.append([(r.month, r.flown_flights, r.seen_flights) for r in report.current().collect()])
    # The correction moves flight 1 behind its only sighting; flight 2 was seen by a file that came later.
    assert seen == [[], [(3, 2, 1)], [(3, 2, 2)], [(3, 2, 1)]]
