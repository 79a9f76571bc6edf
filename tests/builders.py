"""Small hand-built tables in the study's raw layouts."""

from __future__ import annotations

from contrail import schemas

PREFIXES = ["ED", "EG", "EH", "EI", "EK", "ES", "LE", "LF", "LI"]
SEATS = [("B738", 189), ("A320", 165), ("E190", 114), ("JS32", 20), ("B190", 19), ("A333", 0)]
# Five named periods; L3 and L4 share 2021-04-28.
PERIODS = [
    ("L1", "15/03/2020", "11/05/2020"),
    ("L2", "13/10/2020", "19/11/2020"),
    ("L3", "15/12/2020", "28/04/2021"),
    ("L4", "28/04/2021", "26/06/2021"),
    ("L5", "14/12/2021", "26/01/2022"),
]


def lookups(spark):
    prefixes = spark.createDataFrame([(p, f"country {p}") for p in PREFIXES], schemas.REGION_PREFIXES)
    aircraft = spark.createDataFrame([(c, f"model {c}", s) for c, s in SEATS], schemas.AIRCRAFT_TYPES)
    periods = spark.createDataFrame(PERIODS, schemas.LOCKDOWN_PERIODS_RAW)
    return prefixes, aircraft, periods


def opensky_row(origin, destination, typecode, firstseen, lastseen,
                source_file="/landing/flightlist_20200301_20200331/part-0.csv.gz", icao24="abc123"):
    def ts(t):
        return None if t is None else f"{t}+00:00"
    return (None, None, icao24, None, typecode, origin, destination, ts(firstseen), ts(lastseen),
            None if firstseen is None else firstseen[:10] + " 00:00:00+00:00",
            None, None, None, None, None, None, source_file)


def opensky(spark, rows):
    return spark.createDataFrame(rows, schemas.OPENSKY_RAW)


def ectrl_row(ectrl_id, adep, ades, ac_type, fob, fa, aob, aa,
              source_file="/landing/Flights_2020_06/part-0.csv", segment="Mainline", operator="KLM"):
    return (ectrl_id, adep, None, None, ades, None, None, fob, fa, aob, aa, ac_type, operator, None, "S",
            segment, None, None, source_file)


def ectrl(spark, rows):
    return spark.createDataFrame(rows, schemas.EUROCONTROL_RAW)
