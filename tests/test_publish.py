"""Published tables keep their promises. All flights are made up for the test."""

import csv

import pytest
from pyspark.sql import functions as F

from contrail.plans import jobs, publish
from tests.builders import ectrl, ectrl_row, lookups


def test_facts_join_each_dashboard_table_once(spark, data_root, tmp_path):
    data_dir = str(data_root / "odd")
    facts = publish.build_dashboard_tables(spark, data_dir, str(tmp_path))
    calendar, airports, aircraft = (spark.read.parquet(str(tmp_path / name)) for name in ("calendar", "airports", "aircraft"))
    dated = facts.where("day IS NOT NULL")
    joined = (dated.join(calendar, "day").join(airports, F.col("origin") == F.col("airport")).drop("airport", "country")
              .join(airports, F.col("destination") == F.col("airport")).join(aircraft, "typecode"))
    assert joined.count() == dated.count() > 0
    study = calendar.where("day BETWEEN '2019-01-01' AND '2022-11-30'")
    assert study.count() == 1430 and calendar.select("day").distinct().count() == calendar.count()


def delivered(path, header, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([header, *rows])


def test_deliveries_with_other_layouts(spark, tmp_path):
    prefixes, aircraft, _ = lookups(spark)
    header = ["firstseen", "origin", "destination", "typecode", "lastseen"]
    row = ["2020-03-01 10:00:00+00:00", "EHAM", "EGLL", "B738", "2020-03-01 11:00:00+00:00"]
    for name, order in (("flightlist_20200301_20200331", [0, 1, 2, 3, 4]), ("flightlist_20200401_20200430", [4, 2, 0, 3, 1])):
        delivered(tmp_path / f"{name}.csv", [*(header[k] for k in order), "remark"], [[*(row[k] for k in order), "x"]])
    plans = tmp_path / "Flights_2020_03.csv"
    names = ["ECTRL ID", "ADEP", "ADES", "AC TYPE", "FILED OFF BLOCK TIME", "FILED ARRIVAL TIME", "ACTUAL OFF BLOCK TIME", "ACTUAL ARRIVAL TIME"]
    times = ["01-03-2020 10:00:00", "01-03-2020 11:00:00", "01-03-2020 10:10:00", ""]
    delivered(plans, names[::-1], [["7", "EHAM", "EGLL", "B738", *times][::-1]])
    got = publish.clean_deliveries(spark, str(tmp_path / "flightlist*"), str(plans), prefixes, aircraft, str(tmp_path / "out"))
    assert sorted((r.feed, r.duration is None, r.filename) for r in got.collect()) == [
        ("eurocontrol", True, "2020_03"), ("opensky", False, "20200301_20200331"), ("opensky", False, "20200401_20200430")]
    delivered(tmp_path / "flightlist_20200501_20200531.csv", header[:4], [row[:4]])
    with pytest.raises(ValueError, match="lastseen"):
        publish.clean_deliveries(spark, str(tmp_path / "flightlist*"), str(plans), prefixes, aircraft, str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()


def test_only_months_with_replaced_flights_are_published_again(spark, tmp_path, monkeypatch):
    def row(ectrl_id, month, delay, folder):
        start = f"05-{month}-2020 10:00:00"
        return ectrl_row(ectrl_id, "EHAM", "EGLL", "B738", start, start, start.replace(":00:", f":{delay}:"), start, f"/in/{folder}/p.csv")

    rows = [row(1, "03", 10, "Flights_2020_03"), row(2, "04", 20, "Flights_2020_04"), row(3, "05", 30, "Flights_2020_05"),
            row(2, "04", 40, "Flights_2020_04_resubmitted"), row(3, "06", 30, "Flights_2020_05_resubmitted")]
    prefixes, aircraft, periods = lookups(spark)
    tables = jobs.StudyTables(None, ectrl(spark, rows), prefixes, aircraft, periods)
    monkeypatch.setattr(jobs, "tables", lambda *_: tables)
    log = {r.month: (r.flights_before, r.flights_after, r.avg_delay_departure_before, r.avg_delay_departure_after, r.replaced_flights)
           for r in publish.republish_corrected_delays(spark, "", str(tmp_path)).collect()}
    assert log == {3: (1, 1, 600, 600, 0), 4: (1, 1, 1200, 2400, 1), 5: (1, 0, 1800, None, 1), 6: (0, 1, None, 1800, 1)}
    published = spark.read.parquet(str(tmp_path / "delays"))
    assert {r.month: r.avg_delay_departure for r in published.collect()} == {3: 600, 4: 2400, 6: 1800}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_of_periods_from_summaries(spark, data_root, tmp_path, folder):
    data_dir = str(data_root / folder)
    got = publish.delay_quantiles_any_period(spark, data_dir, str(tmp_path)).collect()
    flights = jobs.clean_eurocontrol_flights(spark, data_dir).where("actual_departure IS NOT NULL").toPandas()
    flights["day"] = flights.actual_departure.dt.strftime("%Y-%m-%d")
    periods = {r.lockdown_name: ["-".join(d.split("/")[::-1]) for d in (r.start_date, r.end_date)]
               for r in jobs.tables(spark, data_dir).lockdown_periods.collect()} | {"COVID period": ["2020-01-17", "2022-05-30"]}
    expected = {(name, origin): rows for name, (first, last) in periods.items()
                for origin, rows in flights[flights.day.between(first, last)].groupby("origin")}
    assert {(r.period, r.origin): r.flights for r in got} == {key: len(rows) for key, rows in expected.items()} != {}
    for row in got:
        for delay in ("delay_departure", "delay_arrival"):
            values = expected[row.period, row.origin][delay].dropna()
            for share in (0.5, 0.9):
                found = row[f"p{share * 100:.0f}_{delay}"]
                if len(values):
                    assert (values <= found).mean() >= share - 0.01 and (values < found).mean() <= share + 0.01
                else:
                    assert found is None
