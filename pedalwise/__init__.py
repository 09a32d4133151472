"""pedalwise: Spark jobs that turn raw bike-share and customer data into clean, shareable datasets.

Layers, from the bottom up:

* ``functions`` -- column expressions (parsing, text clean-up, durations, masking, keyed hashes).
* ``operators`` -- DataFrame-to-DataFrame building blocks (filters, joins, de-duplication,
  ordering, access policies, as-of lookup, graph ranking).
* ``sources``   -- reading and writing: raw tables, CSV with encoding fallback, Parquet codecs,
  versioned output areas.
* ``plans``     -- the jobs themselves: Silver cleaning, Gold aggregation, dashboards, profiling,
  de-identification, role publication, analytics.
* ``streaming`` -- incremental ingestion and continuously maintained aggregates.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
