"""History of the source items, from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators.history import item_changes, validity_periods
from changelake.queries import stream
from changelake.session import lake_session, work_dir
from changelake.sinks.lake import read_back, write_table
from changelake.sources.stream import decoded, spread
from changelake.sources.tables import read_table


def build_item_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every past and current state of all items, with its attributes
    and validity period, partitioned by table, and list the periods."""
    records = decoded(spread(read_table(lake_session(spark), base_dir, "stream_records")))
    history = validity_periods(item_changes(records, read_table(spark, base_dir, "route_map")))
    path = work_dir(spark, "item_history")
    write_table(history, path, partition_by=["target_table"])
    return read_back(spark, path, history.schema).drop("new_image").select(
        "target_table", "item_key", "event_id", "valid_from", "valid_to", "is_current")


# Reference SQL (DuckDB, input tables as views).
BUILD_ITEM_HISTORY_SQL = stream._DECODE_OUTCOME_SQL + """,
r AS (
  SELECT m.target_table, json_extract_string(o.doc, '$.dynamodb.Keys."' || m.key_attribute || '".S') AS item_key,
         json_extract_string(o.doc, '$.eventID') AS event_id,
         epoch_ms(CAST(json_extract_string(o.doc, '$.dynamodb.ApproximateCreationDateTime') AS BIGINT)) AS created,
         o.arrival_ts, o.sequence_number,
         coalesce(json_type(o.doc, '$.dynamodb.NewImage'), 'NULL') = 'NULL' AS deleted
  FROM outcome o JOIN route_map m ON m.route = o.route WHERE o.reason IS NULL),
once AS (
  SELECT *, row_number() OVER (PARTITION BY target_table, item_key, event_id
                               ORDER BY arrival_ts, length(sequence_number), sequence_number) AS rn
  FROM r WHERE item_key IS NOT NULL AND created IS NOT NULL),
ordered AS (
  SELECT *, lead(created) OVER (PARTITION BY target_table, item_key
                                ORDER BY created, arrival_ts, length(sequence_number), sequence_number, event_id) AS nxt
  FROM once WHERE rn = 1)
SELECT target_table, item_key, event_id, created AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current
FROM ordered WHERE NOT deleted"""
