"""ontrack: delivery-performance analytics on Spark.

Turns a flat feed of order lines into a validated star schema, computes
on-time, delay, demand, route and profitability measures over it, publishes
them as SQL views and Parquet snapshots, and trains, evaluates, explains and
applies a late-delivery classifier -- all as DataFrame plans that Spark
partitions and shuffles across a cluster.

Subpackages:

* ``functions``  -- column expressions (time parsing, calendar, rounding, flags)
* ``operators``  -- general DataFrame operators (first-row dedup, dense keys,
  null-safe lookups, audits, sketches, ranking metrics)
* ``sources``    -- tables, CSV, JDBC, appends, upserts, snapshots
* ``plans``      -- the delivery warehouse, KPIs, reports, features, models
* ``streaming``  -- Structured Streaming jobs over the arriving feed
* ``jobs``       -- one function per job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
