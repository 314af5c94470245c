"""riverbed: Spark-native ingestion, star-schema modelling, consent-gated lakehouse
zones, query-first keyed tables and data-quality checks for music-play logs and
sensor feeds.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and prune columns down to the scans.
Job entry points take ``(spark, root)`` where ``root`` is a folder holding the
input tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
