"""Column layouts of every layer, declared once."""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_file", T.StringType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("Trip_Pickup_DateTime", T.StringType()),
        T.StructField("Trip_Dropoff_DateTime", T.StringType()),
        T.StructField("Passenger_Count", T.LongType()),
        T.StructField("Trip_Distance", T.DoubleType()),
        T.StructField("Start_Lon", T.DoubleType()),
        T.StructField("Start_Lat", T.DoubleType()),
        T.StructField("Rate_Code", T.LongType()),
        T.StructField("store_and_forward", T.StringType()),
        T.StructField("End_Lon", T.DoubleType()),
        T.StructField("End_Lat", T.DoubleType()),
        T.StructField("Payment_Type", T.StringType()),
        T.StructField("Fare_Amt", T.DoubleType()),
        T.StructField("surcharge", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("Tip_Amt", T.DoubleType()),
        T.StructField("Tolls_Amt", T.DoubleType()),
        T.StructField("Total_Amt", T.DoubleType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("Start_Lat", T.DoubleType()),
        T.StructField("Start_Lon", T.DoubleType()),
        T.StructField("End_Lat", T.DoubleType()),
        T.StructField("End_Lon", T.DoubleType()),
        T.StructField("Passenger_Count", T.LongType()),
        T.StructField("Trip_Distance", T.DoubleType()),
        T.StructField("Fare_Amt", T.DoubleType()),
        T.StructField("trip_duration_sec", T.LongType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("start_geo_hash", T.StringType()),
        T.StructField("end_geo_hash", T.StringType()),
        T.StructField("haversine_miles", T.DoubleType()),
        T.StructField("pickup_year", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_PARTITIONS = ["pickup_year", "pickup_month"]
# Stored Silver carries the id of the batch that wrote each row as a last
# partition level, so that re-writing a batch replaces exactly its own rows.
BATCH_ID = "batch_id"
SILVER_STORED_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField(BATCH_ID, T.StringType())]
)

GOLD_KEY = ["start_geo_hash", "pickup_hour"]
STATE_TOTALS = ["total_fare", "total_recorded_distance", "total_haversine_distance"]
STATE_COLUMNS = GOLD_KEY + ["total_trips"] + STATE_TOTALS
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("start_geo_hash", T.StringType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_fare", T.DoubleType()),
        T.StructField("total_recorded_distance", T.DoubleType()),
        T.StructField("total_haversine_distance", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_recorded_distance", T.DoubleType()),
        T.StructField("avg_haversine_distance", T.DoubleType()),
        T.StructField("running_avg_fare", T.DoubleType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

EXTRACT_SCHEMA = T.StructType(
    GOLD_SCHEMA.fields
    + [T.StructField("start_lat", T.DoubleType()), T.StructField("start_lon", T.DoubleType())]
)

# The 17 pre-trip model features, in vector order.
FEATURE_COLUMNS = [
    "Start_Lat",
    "Start_Lon",
    "End_Lat",
    "End_Lon",
    "haversine_miles",
    "Passenger_Count",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
    "pickup_month",
    "is_rush_hour",
    "pickup_dist_jfk",
    "dropoff_dist_jfk",
    "pickup_dist_lga",
    "dropoff_dist_lga",
    "pickup_dist_ewr",
    "dropoff_dist_ewr",
]

# Columns known only after a trip ends; none of them may be a feature.
POST_TRIP_COLUMNS = sorted(
    [
        "Fare_Amt",
        "Tip_Amt",
        "Tolls_Amt",
        "Total_Amt",
        "Trip_Distance",
        "end_time",
        "mta_tax",
        "speed",
        "surcharge",
        "trip_duration_sec",
    ]
)

# Model targets: alias -> label column.
TARGETS = {"fare": "Fare_Amt", "duration": "trip_duration_sec"}

# Columns a model input table must have, before the label.
MODEL_INPUT_COLUMNS = [
    "Start_Lat",
    "Start_Lon",
    "End_Lat",
    "End_Lon",
    "Passenger_Count",
    "haversine_miles",
    "start_time",
    "pickup_month",
]

# Columns written beside each prediction, when the input has them.
PREDICTION_COLUMNS = [
    "trip_id",
    "start_time",
    "end_time",
    "Passenger_Count",
    "Start_Lat",
    "Start_Lon",
    "End_Lat",
    "End_Lon",
    "haversine_miles",
    "Fare_Amt",
    "trip_duration_sec",
    "pickup_year",
    "pickup_month",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
]
