"""Model input checks and the 17 pre-trip features.

Preparation is ``validate_trip_table`` -> ``filter_model_rows`` ->
``filter_label`` -> the finiteness test of ``drop_invalid_features`` (applied
to the features' inputs) -> ``with_time_features`` ->
``with_landmark_distances``.  All steps are narrow column expressions over
the Silver rows, so preparation stays one scan-filter-project stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.functions.geo import AIRPORTS, landmark_miles
from ridecell.functions.numbers import is_finite
from ridecell.functions.times import parse_wallclock
from ridecell.schemas import FEATURE_COLUMNS, MODEL_INPUT_COLUMNS, TARGETS

RUSH_HOURS = (7, 8, 9, 10, 16, 17, 18, 19)


class InvalidModelInput(ValueError):
    """The input table cannot be used for model work."""


@dataclass(frozen=True)
class TableCheck:
    missing_columns: list[str]
    times_usable: bool

    @property
    def ok(self) -> bool:
        return not self.missing_columns and self.times_usable


def label_column(target: str) -> str:
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {sorted(TARGETS)}")
    return TARGETS[target]


def check_trip_table(df: DataFrame, label: str | None = None) -> TableCheck:
    """Which required columns are missing (case-sensitive), and whether pickup times are usable.

    ``start_time`` must be a timestamp (with or without time zone) or a string
    whose every non-null value parses; the string test is one distributed
    existence probe that stops at the first bad value.
    """
    required = MODEL_INPUT_COLUMNS + ([label] if label else [])
    names = set(df.columns)
    missing = sorted(c for c in required if c not in names)
    usable = True
    if "start_time" in names:
        dtype = df.schema["start_time"].dataType
        if isinstance(dtype, T.StringType):
            bad = F.col("start_time").isNotNull() & parse_wallclock(F.col("start_time")).isNull()
            usable = df.where(bad).isEmpty()
        else:
            usable = isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    return TableCheck(missing, usable)


def validate_trip_table(df: DataFrame, label: str | None = None) -> DataFrame:
    """Fails before any model work when columns are missing or pickup times are unusable."""
    check = check_trip_table(df, label)
    if check.missing_columns:
        raise InvalidModelInput(f"missing required columns: {check.missing_columns}")
    if not check.times_usable:
        raise InvalidModelInput("start_time is neither a timestamp nor a parsable time string")
    if isinstance(df.schema["start_time"].dataType, T.StringType):
        df = df.withColumn("start_time", parse_wallclock(F.col("start_time")))
    elif isinstance(df.schema["start_time"].dataType, T.TimestampNTZType):
        df = df.withColumn("start_time", F.col("start_time").cast(T.TimestampType()))
    return df


def _within(col: str, low: float, high: float) -> F.Column:
    # Null and NaN fail: NaN compares above every bound.
    c = F.col(col).try_cast(T.DoubleType())
    return c.isNotNull() & ~F.isnan(c) & (c >= low) & (c <= high)


def filter_model_rows(df: DataFrame) -> DataFrame:
    """Trips usable for modelling: coordinates in range, passengers > 0, distance >= 0, a pickup time.

    The seven inputs are read as doubles; null or NaN fails every test.
    """
    doubles = {c: F.col(c).try_cast(T.DoubleType()) for c in MODEL_INPUT_COLUMNS if c not in ("start_time", "pickup_month")}
    cond = (
        _within("Start_Lat", -90, 90)
        & _within("End_Lat", -90, 90)
        & _within("Start_Lon", -180, 180)
        & _within("End_Lon", -180, 180)
        & (doubles["Passenger_Count"] > 0)
        & ~F.isnan(doubles["Passenger_Count"])
        & (doubles["haversine_miles"] >= 0)
        & ~F.isnan(doubles["haversine_miles"])
        & F.col("start_time").isNotNull()
    )
    return df.where(cond).withColumns(doubles)


def filter_label(df: DataFrame, target: str) -> DataFrame:
    """Rows with a valid label as ``label`` (double): duration > 0, or a finite fare >= 0."""
    label = F.col(label_column(target)).try_cast(T.DoubleType())
    valid = label > 0 if target == "duration" else (label >= 0) & is_finite(label)
    return df.where(valid & label.isNotNull()).withColumn("label", label)


def with_time_features(df: DataFrame) -> DataFrame:
    """Hour, day of week (0 = Sunday ... 6), weekend, month and rush-hour flags as doubles; year as int."""
    hour = F.hour("start_time")
    dow = F.dayofweek("start_time") - 1
    return df.withColumns(
        {
            "pickup_hour": hour.cast(T.DoubleType()),
            "day_of_week": dow.cast(T.DoubleType()),
            "is_weekend": F.when(dow.isin(0, 6), 1.0).otherwise(0.0),
            "pickup_month": F.month("start_time").cast(T.DoubleType()),
            "is_rush_hour": F.when(hour.isin(*RUSH_HOURS), 1.0).otherwise(0.0),
            "pickup_year": F.year("start_time"),
        }
    )


def with_landmark_distances(df: DataFrame) -> DataFrame:
    """Unrounded miles from pickup and drop-off to each airport (``pickup_dist_jfk``, ...)."""
    cols = {}
    for name, lat, lon in AIRPORTS:
        cols[f"pickup_dist_{name}"] = landmark_miles(F.col("Start_Lat"), F.col("Start_Lon"), lat, lon)
        cols[f"dropoff_dist_{name}"] = landmark_miles(F.col("End_Lat"), F.col("End_Lon"), lat, lon)
    return df.withColumns(cols)


def drop_invalid_features(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drops rows where any feature (or ``extra`` column) is null, NaN or infinite."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS + list(extra):
        cond = cond & is_finite(F.col(c))
    return df.where(cond)


# Inputs of the derived features.  A time feature is finite whenever the pickup
# time is present, and a landmark distance whenever its two coordinates are
# finite, so the 17 features are all finite exactly when these are.
FEATURE_INPUTS = ["Start_Lat", "Start_Lon", "End_Lat", "End_Lon", "haversine_miles", "Passenger_Count"]


def prepare_rows(df: DataFrame, target: str | None) -> DataFrame:
    """The prepared rows of a model input: ``trip_id`` (if any), ``start_time``, 17 features, then ``label``.

    With ``target=None`` no label is required or produced (rows to score).
    ``pickup_year`` is kept instead, and unchanged what is known of the trip's
    end: ``end_time``, ``Fare_Amt`` and ``trip_duration_sec``.  Rows whose features would be null, NaN or
    infinite are dropped by testing the features' inputs before deriving them:
    a filter on the derived columns would be pushed below their projection and
    evaluate the trigonometry twice.
    """
    label = label_column(target) if target else None
    rows = validate_trip_table(df, label)
    rows = filter_model_rows(rows)
    if target:
        rows = filter_label(rows, target)
    cond = F.col("start_time").isNotNull()
    for c in FEATURE_INPUTS + (["label"] if target else []):
        cond = cond & is_finite(F.col(c))
    rows = with_landmark_distances(with_time_features(rows.where(cond)))
    known = [c for c in ("end_time", *TARGETS.values()) if c in df.columns]
    tail = ["label"] if target else ["pickup_year", *known]
    head = [c for c in ("trip_id", "start_time") if c in df.columns]
    return rows.select(*head, *FEATURE_COLUMNS, *tail)


def assembler(output: str = "features") -> VectorAssembler:
    """Packs the 17 features, in order, into one vector; rows with an invalid value are skipped."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=output, handleInvalid="skip")


def assemble_features(prepared: DataFrame) -> DataFrame:
    """Prepared rows with the 17 features as one ordered array beside the label."""
    packed = assembler().transform(prepared)
    return packed.select("trip_id", "start_time", vector_to_array("features").alias("features"), "label")
