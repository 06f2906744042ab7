"""sitetally: facility-level health-indicator ingestion and cross-source reconciliation on Spark.

The package turns landed deliveries from three reporting systems (KHIS, DATIM and NDW) into typed
tables, keeps them current with deterministic upserts, decodes their metadata into master tables,
computes indicators from declarative rules and reports how closely the systems agree per site.

Layout:

- ``functions``: column-level helpers (name decoding, periods, timestamps, JSON fields).
- ``sources``: readers that turn payloads and landed tables into typed DataFrames.
- ``operators``: DataFrame-to-DataFrame operators (upserts, masters, indicators, work units, checks).
- ``sinks``: writers for stored tables (upsert by partition, replace, append, CSV reports).
- ``plans``: end-to-end jobs that take a Spark session and a folder of tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
