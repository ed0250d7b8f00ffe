"""Building blocks of the expected-result SQL that states what the jobs return.

The expected-result SQL is DuckDB SQL over the input tables registered as views
under their own names.  It is used by the tests as an independent statement of
each result, written without any of the library's code.
"""

from __future__ import annotations

# Raw rows in the 20-column layout.
RAW_COLUMNS = (
    "record_id, batch_file, vendor_name, Trip_Pickup_DateTime, Trip_Dropoff_DateTime, "
    "Passenger_Count, Trip_Distance, Start_Lon, Start_Lat, Rate_Code, store_and_forward, "
    "End_Lon, End_Lat, Payment_Type, Fare_Amt, surcharge, mta_tax, Tip_Amt, Tolls_Amt, Total_Amt"
)

CLEAN_WHERE = (
    "Start_Lat IS NOT NULL AND Start_Lat <> 0 AND Start_Lon IS NOT NULL AND Start_Lon <> 0 "
    "AND End_Lat IS NOT NULL AND End_Lat <> 0 AND End_Lon IS NOT NULL AND End_Lon <> 0 "
    "AND Passenger_Count > 0 AND Trip_Distance > 0"
)

LOOSE_WHERE = (
    "Start_Lat IS NOT NULL AND Start_Lat <> 0 AND Start_Lon IS NOT NULL AND Start_Lon <> 0 "
    "AND End_Lat IS NOT NULL AND End_Lon IS NOT NULL "
    "AND Passenger_Count > 0 AND Trip_Distance > 0"
)


def parse_time(s: str) -> str:
    trimmed = f"regexp_replace({s}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({trimmed}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN try_strptime(replace({trimmed}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"
    )


def finite(x: str) -> str:
    # Compared as text: NaN values from files with the sign bit set are not
    # caught by isnan() or by ordering comparisons.
    return f"coalesce(CAST({x} AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf'), false)"


def cell(lat: str, lon: str) -> str:
    u = f"((({lon}) - (-74.0)) * 84.237 / 0.9204)"
    v = f"((({lat}) - 40.75) * 111.195 / 1.5942)"
    dau = f"({u} - floor({u} + 0.5))"
    dav = f"({v} - floor({v} + 0.5))"
    dbu = f"({u} - (floor({u}) + 0.5))"
    dbv = f"({v} - (floor({v}) + 0.5))"
    take_a = f"({dau} * {dau} + 3.0 * ({dav} * {dav}) <= {dbu} * {dbu} + 3.0 * ({dbv} * {dbv}))"
    a = f"CAST(CASE WHEN {take_a} THEN 2 * floor({u} + 0.5) ELSE 2 * floor({u}) + 1 END AS BIGINT)"
    b = f"CAST(CASE WHEN {take_a} THEN 2 * floor({v} + 0.5) ELSE 2 * floor({v}) + 1 END AS BIGINT)"
    return f"(CASE WHEN {finite(lat)} AND {finite(lon)} THEN 'x8:' || {a} || ':' || {b} END)"


def trip_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    sl = f"sin((radians({lat2}) - radians({lat1})) / 2)"
    so = f"sin((radians({lon2}) - radians({lon1})) / 2)"
    a = f"least(greatest({sl} * {sl} + cos(radians({lat1})) * cos(radians({lat2})) * ({so} * {so}), 0.0), 1.0)"
    ok = " AND ".join(finite(c) for c in (lat1, lon1, lat2, lon2))
    return f"(CASE WHEN {ok} THEN round(7917.6 * atan2(sqrt({a}), sqrt(1 - {a})), 2) END)"


def landmark_miles(lat: str, lon: str, lm_lat: float, lm_lon: float) -> str:
    sl = f"sin((radians({lm_lat}::DOUBLE) - radians({lat})) / 2)"
    so = f"sin((radians({lm_lon}::DOUBLE) - radians({lon})) / 2)"
    a = (
        f"least(greatest({sl} * {sl} + cos(radians({lat})) * cos(radians({lm_lat}::DOUBLE)) "
        f"* ({so} * {so}), 0.0), 1.0)"
    )
    return f"(CASE WHEN {finite(lat)} AND {finite(lon)} THEN 7917.5226 * asin(sqrt({a})) END)"


def dtext(x: str) -> str:
    return (
        f"(CASE WHEN CAST({x} AS VARCHAR) IN ('nan', '-nan') THEN 'NaN' WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' "
        f"WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' ELSE CAST({x} AS VARCHAR) END)"
    )


def trip_id() -> str:
    parts = [
        "strftime(start_time, '%Y-%m-%d %H:%M:%S')",
        "strftime(end_time, '%Y-%m-%d %H:%M:%S')",
        dtext("Start_Lat"),
        dtext("Start_Lon"),
        dtext("End_Lat"),
        dtext("End_Lon"),
        "CAST(Passenger_Count AS VARCHAR)",
        dtext("Trip_Distance"),
        dtext("Fare_Amt"),
    ]
    return f"sha256(concat_ws('||', {', '.join(parts)}))"


def cents(x: str) -> str:
    return f"(CASE WHEN {finite(x)} THEN CAST(CAST({x} AS DECIMAL(20, 2)) * 100 AS BIGINT) END)"


def ratio(c: str, n: str) -> str:
    """Half-up rounding of (c cents / n) to cents, as a double."""
    return (
        f"(CASE WHEN {n} > 0 AND {c} IS NOT NULL THEN sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) / 100.0 END)"
    )


# Silver rows with the batch file of their raw row.
SILVER_CTE = f"""
parsed AS (
  SELECT *, {parse_time('Trip_Pickup_DateTime')} AS start_time, {parse_time('Trip_Dropoff_DateTime')} AS end_time
  FROM trip_records WHERE {CLEAN_WHERE}),
silver AS (
  SELECT {trip_id()} AS trip_id, start_time, end_time,
         Start_Lat, Start_Lon, End_Lat, End_Lon, Passenger_Count, Trip_Distance, Fare_Amt,
         CAST(epoch(end_time) AS BIGINT) - CAST(epoch(start_time) AS BIGINT) AS trip_duration_sec,
         CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN dayofweek(start_time) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         {cell('Start_Lat', 'Start_Lon')} AS start_geo_hash,
         {cell('End_Lat', 'End_Lon')} AS end_geo_hash,
         {trip_miles('Start_Lat', 'Start_Lon', 'End_Lat', 'End_Lon')} AS haversine_miles,
         CAST(year(start_time) AS INTEGER) AS pickup_year, CAST(month(start_time) AS INTEGER) AS pickup_month,
         batch_file
  FROM parsed WHERE start_time IS NOT NULL AND end_time IS NOT NULL)"""

SILVER_SELECT = (
    "trip_id, start_time, end_time, Start_Lat, Start_Lon, End_Lat, End_Lon, Passenger_Count, "
    "Trip_Distance, Fare_Amt, trip_duration_sec, day_of_week, is_weekend, start_geo_hash, "
    "end_geo_hash, haversine_miles, pickup_year, pickup_month"
)

# Exact per-key unit totals of all Silver rows with a pickup cell, by batch file.
BATCH_UNITS_CTE = f"""
batch_units AS (
  SELECT batch_file, start_geo_hash, CAST(hour(start_time) AS INTEGER) AS pickup_hour,
         count(*) AS total_trips,
         sum({cents('Fare_Amt')}) AS fare_c,
         sum({cents('Trip_Distance')}) AS rec_c,
         sum({cents('haversine_miles')}) AS hav_c
  FROM silver WHERE start_geo_hash IS NOT NULL
  GROUP BY ALL)"""

STATE_UNITS_CTE = f"""
state_units AS (
  SELECT start_geo_hash, pickup_hour, total_trips,
         {cents('total_fare')} AS fare_c,
         {cents('total_recorded_distance')} AS rec_c,
         {cents('total_haversine_distance')} AS hav_c
  FROM summary_state WHERE start_geo_hash IS NOT NULL)"""


def merged_cte(name: str, sources: list[str]) -> str:
    union = " UNION ALL ".join(
        f"SELECT start_geo_hash, pickup_hour, total_trips, fare_c, rec_c, hav_c FROM {s}" for s in sources
    )
    return f"""
{name} AS (
  SELECT start_geo_hash, pickup_hour, CAST(sum(total_trips) AS BIGINT) AS total_trips,
         CAST(sum(fare_c) AS BIGINT) AS fare_c, CAST(sum(rec_c) AS BIGINT) AS rec_c,
         CAST(sum(hav_c) AS BIGINT) AS hav_c
  FROM ({union}) GROUP BY start_geo_hash, pickup_hour)"""


def gold_select(src: str) -> str:
    """The ten Gold columns over a unit-state relation ``src``."""
    w = "OVER (PARTITION BY start_geo_hash ORDER BY pickup_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f"""
SELECT start_geo_hash, pickup_hour, total_trips,
       fare_c / 100.0 AS total_fare, rec_c / 100.0 AS total_recorded_distance,
       hav_c / 100.0 AS total_haversine_distance,
       {ratio('fare_c', 'total_trips')} AS avg_fare,
       {ratio('rec_c', 'total_trips')} AS avg_recorded_distance,
       {ratio('hav_c', 'total_trips')} AS avg_haversine_distance,
       {ratio(f'CAST(sum(fare_c) {w} AS BIGINT)', f'CAST(sum(total_trips) {w} AS BIGINT)')} AS running_avg_fare
FROM {src}"""
