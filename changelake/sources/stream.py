"""Change records delivered by per-table streams.

Each stream row carries ``event_id, event_source_arn, shard_id,
sequence_number, partition_key, arrival_ts, data`` where ``data`` is the
base64 text of one JSON change record.  The helpers here add the decoded
record (a VARIANT ``payload``), the failure ``reason`` and the ``route``
(second '/' segment of the source ARN) without dropping any row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.codec import decode_struct
from changelake.functions.timestamps import epoch_text_to_ts, iso_to_ts

STREAM_COLUMNS = ["event_id", "event_source_arn", "shard_id", "sequence_number",
                  "partition_key", "arrival_ts", "data"]


#: Tasks that the rows of one input split are dealt out to.
TASKS_PER_SPLIT = 8


def spread(df: DataFrame, always: bool = False) -> DataFrame:
    """Give CPU-heavy decoding at least one task per core.

    Large inputs already arrive in many splits and pass through unchanged;
    only an input with fewer partitions than the session's parallelism
    (for example one small file) is redistributed round-robin.  The number of
    tasks follows the number of splits, whose size Spark limits, so that a task
    does not read more and more as the input grows.  ``always`` deals out large
    inputs too, for records that grow much when flattened and cached.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as is.
        return df
    if always or partitions < cores:
        return df.repartition(max(cores, TASKS_PER_SPLIT * partitions))
    return df


def route_of(arn) -> Column:
    """Second '/'-separated segment of a stream ARN, NULL if there is none."""
    a = F.col(arn) if isinstance(arn, str) else arn
    parts = F.split(a, "/", -1)
    return F.when(F.size(parts) >= 2, parts.getItem(1))


def with_route(df: DataFrame, arn: str = "event_source_arn") -> DataFrame:
    return df.withColumn("route", route_of(arn))


def decode_records(df: DataFrame, data: str = "data", with_document: bool = False) -> DataFrame:
    """Add ``payload`` (VARIANT, NULL unless usable) and ``reason``, and the JSON
    text as ``document`` if asked for.

    The decoded struct comes out of a one-row generator: later filters and
    projections refer to its output instead of inlining the decoding, so
    each payload is decoded exactly once, after any redistribution.
    """
    return df.select("*", F.inline(F.array(decode_struct(data, with_document))))


def decoded(df: DataFrame, with_document: bool = False) -> DataFrame:
    """Only the decodable records, with route and payload."""
    return with_route(decode_records(df, with_document=with_document)).where(F.col("reason").isNull())


def attach_routes(df: DataFrame, routes: DataFrame, how: str = "inner") -> DataFrame:
    """Join each record to its route_map row on the exact route text.

    The route map is configuration with one row per stream; the planner
    broadcasts it when its measured size is under the broadcast threshold.
    """
    r = routes.select("route", "target_table", "source_table", "key_attribute",
                      "key_location", "version_attribute", "threshold", "recon_enabled")
    return df.join(r, on="route", how=how)


def new_image(payload="payload") -> Column:
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.try_variant_get(p, "$.dynamodb.NewImage", "variant")


def has_new_image(payload="payload") -> Column:
    img = new_image(payload)
    return img.isNotNull() & ~F.is_variant_null(img)


def image_attribute(payload, image: str, attribute) -> Column:
    """The typed value ``{"S": ..}`` of an attribute named by a column or
    literal, from ``Keys`` or ``NewImage``."""
    p = F.col(payload) if isinstance(payload, str) else payload
    section = F.try_variant_get(p, f"$.dynamodb.{image}", "map<string,variant>")
    name = F.lit(attribute) if isinstance(attribute, str) else attribute
    return F.element_at(section, name)


def tag_value(typed: Column, tag: str) -> Column:
    """Text of one type tag of a typed attribute value."""
    return F.try_variant_get(typed, f"$.{tag}", "string")


def route_key(payload: Column | str, key_attribute, key_location) -> Column:
    """S value of the route's key attribute, from ``Keys`` when the key
    location is 'keys', otherwise from ``NewImage``."""
    from_keys = tag_value(image_attribute(payload, "Keys", key_attribute), "S")
    from_image = tag_value(image_attribute(payload, "NewImage", key_attribute), "S")
    loc = F.col(key_location) if isinstance(key_location, str) else key_location
    return F.when(loc == "keys", from_keys).otherwise(from_image)


def version_of(payload: str, attribute_col) -> Column:
    """A version attribute of the new image: N as epoch, S as ISO-8601."""
    typed = image_attribute(payload, "NewImage", attribute_col)
    return F.coalesce(epoch_text_to_ts(tag_value(typed, "N")), iso_to_ts(tag_value(typed, "S")))


#: What identifies one delivered record: its place in its stream.
POSITION = ("event_source_arn", "shard_id", "sequence_number")

#: Shape of a delivered batch file: ``{"Records": [...]}``.  The arrival time
#: is in epoch seconds; without a shard, the event id names it before a colon.
RECORDS_BATCH_SCHEMA = ("Records array<struct<eventID: string, eventSourceARN: string, "
                        "kinesis: struct<data: string, sequenceNumber: string, partitionKey: string, "
                        "shardId: string, approximateArrivalTimestamp: decimal(20,6)>>>")


def records_from_batches(batches: DataFrame) -> DataFrame:
    """One row per record of ``{"Records": [...]}`` batches, in the stream
    record columns."""
    rec = batches.select(F.inline("Records"))
    event_id = F.col("eventID")
    shard = F.when(event_id.contains(":"), F.substring_index(event_id, ":", 1))
    arrival = F.col("kinesis.approximateArrivalTimestamp") * 1000000
    return rec.select(event_id.alias("event_id"),
                      F.col("eventSourceARN").alias("event_source_arn"),
                      F.coalesce("kinesis.shardId", shard).alias("shard_id"),
                      F.col("kinesis.sequenceNumber").alias("sequence_number"),
                      F.col("kinesis.partitionKey").alias("partition_key"),
                      F.timestamp_micros(arrival.cast("bigint")).alias("arrival_ts"),
                      F.col("kinesis.data").alias("data"))


def read_change_records(spark, path: str, streaming: bool = False) -> DataFrame:
    """Read JSON batch files of change records as one row per record, as a
    batch or (``streaming=True``) as a stream."""
    reader = spark.readStream if streaming else spark.read
    return records_from_batches(reader.schema(RECORDS_BATCH_SCHEMA).json(path))
