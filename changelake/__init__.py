"""changelake: turn database change feeds and source scans into a checked,
queryable Parquet data lake with Spark.

The package is a set of DataFrame-in / DataFrame-out functions:

* ``sources``   readers for change records, item scans, manifests and lake folders
* ``functions`` column expressions: payload decoding, document flattening,
                name normalisation, timestamp parsing, coercions
* ``operators`` table operators: latest-row-per-key, timelines, reconciliation,
                schema inference, version planning
* ``sinks``     lake writers: partitioned append/overwrite, schema evolution,
                CSV logs and fallbacks, table registration
* ``plans``     end-to-end batch jobs (landing, backfill, repair, publish, restore)
* ``streaming`` the continuous ingest job on Structured Streaming
* ``queries``   ready-made reports over a folder of lake input tables
"""

from changelake.session import lake_session, work_dir

__all__ = ["lake_session", "work_dir"]
