"""Business rules against plain-Python versions on random rows (values made up for the test)."""

import math
import random

from pyspark.sql import functions as F

from trackfold.functions import rules as R

METROS = {"CHENNAI", "MUMBAI", "NEW DELHI", "KOLKATA", "BANGALORE", "HYDERABAD", "AHMEDABAD", "PUNE"}
REMOTE = {"SIKKIM", "ASSAM", "MANIPUR", "MEGHALAYA", "MIZORAM", "ARUNACHAL PRADESH", "NAGALAND", "TRIPURA",
          "JAMMU AND KASHMIR"}


def _billable(vendor, raw, physical):
    adjusted = raw * 6 / 5 if (raw is not None and vendor in (196, 198, 202, 204)) else raw
    wins = adjusted is not None and math.trunc(adjusted) > (math.trunc(physical) if physical is not None else 0)
    return (adjusted, adjusted if wins else physical, "Volumetric" if wins else "Physical")


def test_billable_weight_matches_python(spark):
    rng = random.Random(5)
    rows = [(rng.choice([196, 198, 300, None]),
             rng.choice([None, 0.0, round(rng.uniform(0, 12), 3), 9999.0]),
             rng.choice([None, round(rng.uniform(0, 12), 3)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "vendor int, raw double, physical double")
    adjusted = R.adjusted_volumetric_weight(F.col("vendor"), F.col("raw"))
    bill, kind = R.billable_weight(adjusted, F.col("physical"))
    got = df.select("vendor", "raw", "physical", adjusted.alias("a"), bill.alias("b"), kind.alias("k")).collect()
    for r in got:
        assert (r.a, r.b, r.k) == _billable(r.vendor, r.raw, r.physical)


def _eq(a, b):
    return a is not None and b is not None and a.upper() == b.upper()


def _zone_lane(slt, dlt, sc, dc, sz, dz, ds):
    same = _eq(slt, dlt) or _eq(sc, dc)
    if same:
        zone, lane = "INTRACITY", "LOCAL"
    elif _eq(sz, dz):
        zone, lane = "INTRAZONE", "ZONAL"
    else:
        zone = "INTERZONE" if (sz is not None and dz is not None) else "Missing"
        if (sc is not None and dc is not None and sc.upper() in METROS and dc.upper() in METROS and sc != dc):
            lane = "METRO"
        elif ds is not None and ds.upper() in REMOTE:
            lane = "JK_NE"
        else:
            lane = "ROI"
    return zone, lane


def test_zone_and_lane_match_python(spark):
    rng = random.Random(9)
    cities = ["Mumbai", "MUMBAI", "mumbai ", "Pune", "Chennai", "CITY_9", None]
    states = ["Assam", "ASSAM", "sikkim", "Goa", None]
    zones = ["Z1", "z1", "Z2", None]
    lts = ["LT1", "lt1", "LT2", None]
    rows = [(rng.choice(lts), rng.choice(lts), rng.choice(cities), rng.choice(cities), rng.choice(zones),
             rng.choice(zones), rng.choice(states)) for _ in range(800)]
    df = spark.createDataFrame(rows, "slt string, dlt string, sc string, dc string, sz string, dz string, ds string")
    args = [F.col(c) for c in ["slt", "dlt", "sc", "dc", "sz", "dz"]]
    got = df.select("*", R.finance_zone(*args).alias("zone"), R.lane_class(*args, F.col("ds")).alias("lane")).collect()
    for r in got:
        assert (r.zone, r.lane) == _zone_lane(r.slt, r.dlt, r.sc, r.dc, r.sz, r.dz, r.ds), r
