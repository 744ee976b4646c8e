"""wattsight: energy meter and sensor analytics on Spark.

The package is organised by layer:

* ``sources``   -- table loaders, landed-file ingestion and the raw telemetry parser;
* ``functions`` -- column expressions (timestamp parsing, calendar fields, rule chains);
* ``operators`` -- reusable DataFrame operators (cleaning, interval joins, rolling frames,
  exact percentiles, regression, isolation forest);
* ``plans``     -- the jobs built from them: consumption (bronze/silver/gold), forecasting,
  carbon reporting, demand response, telemetry monitoring, meter fraud and grid losses;
* ``streaming`` -- Structured Streaming versions of the telemetry jobs.

Every job is a pure ``DataFrame -> DataFrame`` function plus a thin ``(spark, base_dir)``
entry that loads the Parquet tables found in ``base_dir``.
"""

__version__ = "0.1.0"
