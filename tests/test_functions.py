"""Column functions on rows built by the tests, odd rows included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridecell.functions.geo import DEFAULT_GRID, trip_miles
from ridecell.functions.numbers import exact, rounded_ratio
from ridecell.functions.times import parse_wallclock
from ridecell.operators.enrich import with_calendar, with_trip_id
from ridecell.operators.features import RUSH_HOURS, with_time_features
from ridecell.operators.quality import clean_trips, clean_trips_loose

NAN = float("nan")


def test_time_strings(spark):
    cases = [
        ("2009-02-28 10:00:00", "2009-02-28 10:00:00"),
        ("  2009-02-28 10:00:00 ", "2009-02-28 10:00:00"),
        ("\t2009-02-28T10:00:00\n", "2009-02-28 10:00:00"),
        ("2009/02/28 10:00:00", None),
        ("2009-02-30 10:00:00", None),
        ("2009-02-28 24:00:00", None),
        ("2009-2-28 10:00:00", None),
        ("2009-02-28 10:00:00 junk", None),
        ("", None),
        (None, None),
        ("x" * 400, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_wallclock(F.col("s")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [want for _, want in cases]


def test_distance_examples(spark):
    rows = [
        (40.75, -73.99, 40.75, -73.99, 0.0),
        (40.0, -74.0, 41.0, -74.0, 69.09),
        (0.0, 0.0, 0.0, 180.0, 12436.94),
        (None, -74.0, 41.0, -74.0, None),
        (NAN, -74.0, 41.0, -74.0, None),
        (40.0, float("inf"), 41.0, -74.0, None),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    got = df.select(trip_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_cell_centre_maps_back_and_inner_circle_is_inside(spark):
    cells = spark.range(-40, 40).select(
        F.concat(F.lit("x8:"), (F.col("id") * 2).cast("string"), F.lit(":"), (F.col("id") * 2 + 4).cast("string")).alias("c")
    ).union(
        spark.range(-40, 40).select(
            F.concat(F.lit("x8:"), (F.col("id") * 2 + 1).cast("string"), F.lit(":"), (F.col("id") * 2 - 1).cast("string")).alias("c")
        )
    )
    centred = cells.select(
        "c", DEFAULT_GRID.centre_lat(F.col("c")).alias("lat"), DEFAULT_GRID.centre_lon(F.col("c")).alias("lon")
    )
    back = centred.select("c", DEFAULT_GRID.cell(F.col("lat"), F.col("lon")).alias("again"))
    assert back.where(F.col("c") != F.col("again")).count() == 0
    # Points just inside the inner circle, in eight directions, stay in the cell.
    r_km = DEFAULT_GRID.inner_radius_km * 0.999
    for k in range(8):
        ang = 2 * math.pi * k / 8
        dlat = r_km * math.sin(ang) / DEFAULT_GRID.km_per_deg_lat
        dlon = r_km * math.cos(ang) / DEFAULT_GRID.km_per_deg_lon
        moved = centred.select(
            "c", DEFAULT_GRID.cell(F.col("lat") + F.lit(dlat), F.col("lon") + F.lit(dlon)).alias("again")
        )
        assert moved.where(F.col("c") != F.col("again")).count() == 0


def test_staged_and_single_expression_cells_agree(spark, tables_mid):
    raw = spark.read.parquet(f"{tables_mid}/trip_records.parquet")
    staged = DEFAULT_GRID.with_cell(raw, "Start_Lat", "Start_Lon", "staged")
    both = staged.withColumn("single", DEFAULT_GRID.cell(F.col("Start_Lat"), F.col("Start_Lon")))
    assert both.where(~F.col("staged").eqNullSafe(F.col("single"))).count() == 0


def test_nonfinite_coordinates_give_null_cells(spark):
    df = spark.createDataFrame([(NAN, -74.0), (None, -74.0), (40.7, float("-inf")), (0.0, 0.0)], "lat double, lon double")
    got = [r[0] for r in df.select(DEFAULT_GRID.cell(F.col("lat"), F.col("lon"))).collect()]
    assert got[:3] == [None, None, None] and got[3] is not None


def test_exact_values_and_half_up_ratio(spark):
    df = spark.createDataFrame(
        [(2.675, 1), (-0.015, 1), (10.0, 3), (None, 2), (NAN, 1), (float("inf"), 1), (1e17, 1), (1e300, 1)], "x double, n long"
    )
    got = df.select(exact(F.col("x")).alias("u"), rounded_ratio(exact(F.col("x")), F.col("n")).alias("r")).collect()
    assert [None if r.u is None else float(r.u) for r in got] == [2.675, -0.015, 10.0, None, None, None, 1e17, 1e20]
    assert [r.r for r in got] == [2.68, -0.02, 3.33, None, None, None, 1e17, 1e20]


def test_quality_filters_on_odd_rows(spark):
    # Made-up rows for the filter boundaries.
    cols = "Start_Lat double, Start_Lon double, End_Lat double, End_Lon double, Passenger_Count long, Trip_Distance double"
    rows = [
        (40.7, -74.0, 40.8, -73.9, 1, 1.0),
        (40.7, -74.0, 0.0, -73.9, 1, 1.0),
        (40.7, 0.0, 40.8, -73.9, 1, 1.0),
        (NAN, -74.0, 40.8, -73.9, 1, NAN),
        (None, -74.0, 40.8, -73.9, 1, 1.0),
        (40.7, -74.0, 40.8, -73.9, 0, 1.0),
        (40.7, -74.0, 40.8, -73.9, 1, 0.0),
        (-40.7, -74.0, 40.8, -73.9, 1, 1.0),
    ]
    df = spark.createDataFrame(rows, cols)
    assert clean_trips(df).count() == 3
    assert clean_trips_loose(df).count() == 4


def test_calendar_and_rush_hours(spark):
    times = ["2009-02-01 07:00:00", "2009-02-01 10:59:00", "2009-02-02 16:00:00", "2009-02-02 19:59:00",
             "2009-02-02 06:59:00", "2009-02-02 11:00:00", "2009-02-02 15:59:00", "2009-02-07 20:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").withColumn("start_time", F.to_timestamp("t"))
    cal = with_calendar(df).collect()
    assert (cal[0].day_of_week, cal[0].is_weekend) == (1, 1)
    assert (cal[7].day_of_week, cal[7].is_weekend) == (7, 1)
    feats = with_time_features(df).collect()
    assert [r.is_rush_hour for r in feats] == [1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0]
    assert feats[0].day_of_week == 0.0 and feats[0].is_weekend == 1.0
    assert set(RUSH_HOURS) == {7, 8, 9, 10, 16, 17, 18, 19}


def test_trip_id_text(spark):
    df = spark.createDataFrame(
        [("2009-01-02 03:04:05", "2009-01-02 03:14:05", 40.75, -73.978147, None, NAN, 2, 2.0, 10.5)],
        "a string, b string, Start_Lat double, Start_Lon double, End_Lat double, End_Lon double, "
        "Passenger_Count long, Trip_Distance double, Fare_Amt double",
    ).withColumns({"start_time": F.to_timestamp("a"), "end_time": F.to_timestamp("b")})
    import hashlib

    text = "2009-01-02 03:04:05||2009-01-02 03:14:05||40.75||-73.978147||NaN||2||2.0||10.5"
    assert with_trip_id(df).first().trip_id == hashlib.sha256(text.encode()).hexdigest()
