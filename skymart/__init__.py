"""skymart: marketplace listing and weather analytics on Spark.

The package turns landed listing snapshots, search response pages and hourly
weather observations into clean (silver) tables and a star schema (gold), and
answers business questions about listing volume, pricing, shipping, demand,
sellers, listing quality and regional price variation. Every operator is a
function from DataFrames to a lazy DataFrame, so Catalyst plans the whole job.

Layout:

- ``functions``: column rules (labels, thresholds, cleaning, masking) and
  reusable aggregate building blocks.
- ``sources``: readers and writers for landed files, bronze tables, the
  weather archive, landing batches and the CSV listing store.
- ``operators``: silver cleaning, gold facts and dimensions, table
  maintenance, data-quality checks and profiling, the surrogate-key warehouse.
- ``plans``: business questions, reports, serving views, measured weather and
  end-to-end jobs.
- ``streaming``: Structured Streaming ingest and silver maintenance.
- ``queries``: one runnable per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
