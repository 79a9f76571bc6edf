"""From delivered CSV files to cleaned CSV folders and a report, end to end."""

import datetime as dt
import os

import pytest

from contrail.plans import delivered


def write(path, text, bom=False, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text.replace("\n", newline))
    return str(path)


@pytest.fixture()
def lookups(tmp_path):
    prefixes = write(tmp_path / "lookups" / "prefixes.csv", "ICAO;Country\nLF;France\nEG;United Kingdom\nEH;Netherlands\n",
                     bom=True, newline="\r\n")
    aircraft = write(tmp_path / "lookups" / "aircraft.csv", 'Code;Model;Passengers\nB738;"Boeing ""737"" -800";189\nB190;Beech 1900;19\n',
                     bom=True, newline="\r\n")
    periods = write(tmp_path / "lookups" / "periods.csv", "lockdown_name,start_date,end_date\nL1,15/03/2020,11/05/2020\n",
                    bom=True)
    return prefixes, aircraft, periods


def test_flight_list_files_to_cleaned_csv_and_report(spark, tmp_path, lookups):
    prefixes, aircraft, periods = lookups
    header = "callsign,icao24,typecode,origin,destination,firstseen,lastseen,day\n"
    march = write(tmp_path / "in" / "flightlist_20200301_20200331" / "part-0.csv", header
                  + "KLM1,abc,B738,EHAM,LFPG,2020-03-15 10:00:00+00:00,2020-03-15 11:05:00+00:00,2020-03-15\n"
                  + "KLM2,abd,B190,EHAM,LFPG,2020-03-15 10:00:00+00:00,2020-03-15 11:05:00+00:00,2020-03-15\n"
                  + "KLM3,abe,B738,EHRD,EGLL,2020-03-01 10:00:00+00:00,n/a,2020-03-01\n")
    other = write(tmp_path / "in" / "manual" / "batch.csv", header
                  + "KLM4,abf,B738,EHAM,EGLL,2019-12-31 23:00:00+00:00,2020-01-01 00:30:00+00:00,2019-12-31\n")
    cleaned = delivered.clean_opensky_files(spark, [march, other], prefixes, aircraft, periods,
                                            str(tmp_path / "out" / "cleaned"))
    rows = sorted(tuple(r) for r in cleaned.collect())
    assert rows == [
        ("EHAM", "EGLL", 5400, "B738", dt.datetime(2019, 12, 31, 23), "", False, ""),
        ("EHAM", "LFPG", 3900, "B738", dt.datetime(2020, 3, 15, 10), "20200301_20200331", True, "L1"),
        ("EHRD", "EGLL", None, "B738", dt.datetime(2020, 3, 1, 10), "20200301_20200331", True, ""),
    ]
    with pytest.raises(Exception):
        delivered.clean_opensky_files(spark, [march], prefixes, aircraft, periods, str(tmp_path / "out" / "cleaned"))
    report = delivered.monthly_departures_from_files(spark, [march, other], prefixes, aircraft, periods,
                                                     str(tmp_path / "out" / "monthly"))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("EHAM", "EGLL", 2019, 12, 1), ("EHAM", "LFPG", 2020, 3, 1), ("EHRD", "EGLL", 2020, 3, 1)]


def test_monthly_files_to_cleaned_csv(spark, tmp_path, lookups):
    prefixes, aircraft, _ = lookups
    header = ("ECTRL ID,ADEP,ADES,FILED OFF BLOCK TIME,FILED ARRIVAL TIME,ACTUAL OFF BLOCK TIME,ACTUAL ARRIVAL TIME,"
              "AC TYPE,AC OPERATOR\n")
    june = write(tmp_path / "in" / "Flights_2020_06" / "part-0.csv", header
                 + "1,EHAM,LFPG,01-06-2020 10:00:00,01-06-2020 11:00:00,01-06-2020 10:10:00,01-06-2020 11:05:00,B738,KLM\n"
                 + "2,EHAM,ZZZZ,01-06-2020 10:00:00,01-06-2020 11:00:00,01-06-2020 10:10:00,01-06-2020 11:05:00,B738,KLM\n")
    cleaned = delivered.clean_eurocontrol_files(spark, june, prefixes, aircraft, str(tmp_path / "out" / "delays"))
    assert [tuple(r) for r in cleaned.collect()] == [
        ("EHAM", "LFPG", 3600, "B738", dt.datetime(2020, 6, 1, 10, 10), "2020_06", True, 600, 300)]
