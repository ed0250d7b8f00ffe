"""ridecell: taxi-trip analytics on Spark.

Raw trip records land in batches.  The library cleans them into a partitioned
Silver table, keeps an additive cell-by-hour summary (Gold) that can be replayed
safely, answers dashboard questions over that summary, and trains, evaluates and
applies fare and duration regressors on chronological splits.  Everything runs
as DataFrame, Spark SQL, MLlib or Structured Streaming work.

Layout:

* ``functions`` - column expressions (time parsing, hexagon cells, distances,
  exact money arithmetic, content hashes).
* ``operators`` - ``DataFrame -> DataFrame`` steps (cleaning, enrichment,
  aggregation, ranking, features, metrics).
* ``sources`` - reading and writing the stores (Bronze, Silver, versioned Gold,
  catalog tables, CSV extract, models).
* ``plans`` - end-to-end jobs over a folder of input tables.
* ``streaming`` - file-stream ingestion and the streaming Gold job.
"""

__version__ = "0.1.0"
