"""The dashboard's map extract: Gold plus cell-centre coordinates as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecell.schemas import EXTRACT_SCHEMA

CSV_OPTIONS = {"header": "true", "sep": ",", "encoding": "UTF-8", "nullValue": "", "emptyValue": '""'}


def write_map_extract(extract: DataFrame, path: str, single_file: bool = True) -> None:
    """Write the 12-column extract as CSV with a header line, comma separated, UTF-8.

    Doubles are written in their shortest round-trip form, so they read back
    exactly.  ``single_file`` writes one CSV file for desktop tools: the
    extract has one row per Gold row, which is bounded by cells x 24 and does
    not grow with the trip count.
    """
    out = extract.select(*[f.name for f in EXTRACT_SCHEMA.fields])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_map_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract back with its declared 12-column schema."""
    return spark.read.schema(EXTRACT_SCHEMA).options(**CSV_OPTIONS).csv(path)
