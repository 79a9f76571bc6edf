"""The command line lists every report and writes one as a CSV folder."""

from contrail.__main__ import main, report_names


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == report_names()
    assert {"clean_opensky_flights", "delays_by_route", "validate_opensky_rows"} <= set(listed)


def test_report_writes_a_csv_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "route_flight_counts")
    assert main(["report", "route_flight_counts", sf0001, out]) == 0
    back = spark.read.options(header="true").csv(out)
    assert back.columns == ["origin", "destination", "count"] and back.count() > 0
