"""Small made-up change records and routes for tests; not real customer data."""

from __future__ import annotations

import base64
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORDS = ("event_id string, event_source_arn string, shard_id string, sequence_number string, "
            "partition_key string, arrival_ts string, data string")
_ROUTES = ("route string, target_table string, source_table string, key_attribute string, "
           "key_location string, version_attribute string, threshold double, recon_enabled boolean")


def change(event: str, route: str, key: str | None, image: dict | None, created: int = 0,
           arrival: str = "2024-01-01 10:00:00", sequence: str | None = None) -> tuple:
    """One delivered record; ``created`` is in seconds, ``image`` None deletes."""
    body = {"eventID": event, "eventName": "MODIFY" if image is not None else "REMOVE",
            "dynamodb": {"ApproximateCreationDateTime": created * 1000,
                         "Keys": {"id": {"S": key}} if key is not None else {}}}
    if image is not None:
        body["dynamodb"]["NewImage"] = image
    data = base64.b64encode(json.dumps(body, ensure_ascii=False).encode()).decode()
    return (event, f"arn:x:table/{route}/stream/1", "s1", sequence or event.zfill(5), "p", arrival, data)


def stream_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _RECORDS).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))


def route_table(spark: SparkSession, *names: str) -> DataFrame:
    return spark.createDataFrame([(n, f"raw_{n}", f"t_{n}", "id", "keys", "updatedAt", 0.9995, True)
                                  for n in names], _ROUTES)
