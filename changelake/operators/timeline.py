"""Daily status timelines of entities from a landed change log.

Input is a change log in the short form of :func:`changes_from_log`:
``entity_id, new_id, status, old_status, type, created_at, updated_at,
timestamp_extracted, date, event_id, event_name``.

A status is dated on the day the entity first entered it (earliest
``updated_at`` with that raw status).  Per entity and day the change with the
latest ``updated_at``, then ``timestamp_extracted``, ``date`` and status text
wins.  Every step is a grouped ``min``/``max`` (duplicates cannot change
them, so replayed rows need no separate de-duplication), which Spark
aggregates partially before shuffling: a hot entity is reduced map-side.
The per-entity timeline is then built from a short per-entity array of
transitions, with no join or sort of the output-sized spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "UNKNOWN"

LOG_COLUMNS = {
    "entity_id": "dynamodb_keys_id_s",
    "new_id": "dynamodb_new_image_id_s",
    "status": "dynamodb_new_image_status_s",
    "old_status": "dynamodb_old_image_status_s",
    "type": "dynamodb_new_image_type_s",
    "created_at": "dynamodb_new_image_created_at_n",
    "updated_at": "dynamodb_new_image_updated_at_n",
    "timestamp_extracted": "timestamp_extracted",
    "date": "date",
    "event_id": "event_id",
    "event_name": "event_name",
}


def changes_from_log(log: DataFrame) -> DataFrame:
    """Short column names for the landed customer change log."""
    return log.select(*[F.col(src).alias(dst) for dst, src in LOG_COLUMNS.items()])


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def is_deletion(new_id="new_id", status="status") -> Column:
    """A deletion keeps only the key: new id and new status are both NULL or
    '' in any mix.  Blanks-only text is not blank."""
    i = F.col(new_id) if isinstance(new_id, str) else new_id
    s = F.col(status) if isinstance(status, str) else status
    return _blank(i) & _blank(s)


def status_label(status="status") -> Column:
    """Status with NULL or '' reported as UNKNOWN."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(_blank(s), F.lit(UNKNOWN)).otherwise(s)


def flag_tombstones(changes: DataFrame) -> DataFrame:
    return changes.withColumn("is_tombstone", is_deletion())


def filter_timeline_source(changes: DataFrame, start: str, as_of: str) -> DataFrame:
    """Changes a bounded timeline may use: partitions from ``start`` to the
    run day, entities created before the run day, no deletions."""
    run_day = F.to_date(F.lit(as_of))
    return changes.where(
        F.col("date").between(F.to_date(F.lit(start)), run_day)
        & (F.to_date("created_at") < run_day)
        & ~is_deletion())


TIMELINE_KEY = ["date", "entity_id", "status", "old_status", "updated_at", "type",
                "timestamp_extracted"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct combination of the columns the timelines use."""
    return changes.select(*TIMELINE_KEY).distinct()


def status_first_entered(changes: DataFrame) -> DataFrame:
    """Earliest ``updated_at`` per entity and raw status, and its row count."""
    return (changes.where(~is_deletion())
                   .groupBy("entity_id", "status")
                   .agg(F.min("updated_at").alias("first_entered"),
                        F.count(F.lit(1)).alias("changes")))


def _winner_struct() -> Column:
    return F.struct("updated_at", "timestamp_extracted", "date", "status")


def daily_status_winner(changes: DataFrame) -> DataFrame:
    """Per entity and day of its own ``updated_at``, the last change."""
    rows = changes.where(~is_deletion() & F.col("updated_at").isNotNull())
    win = (rows.groupBy("entity_id", F.to_date("updated_at").alias("status_date"))
               .agg(F.max(_winner_struct()).alias("w")))
    return win.select("entity_id", "status_date", status_label(F.col("w.status")).alias("status"),
                      F.col("w.updated_at").alias("updated_at"))


def dated_transitions(changes: DataFrame) -> DataFrame:
    """Per entity and day, the winning status of the statuses first entered
    that day: ``entity_id, day, status`` (raw status text)."""
    per_status = (changes.groupBy("entity_id", "status")
                         .agg(F.min("updated_at").alias("first_entered"),
                              F.max(_winner_struct()).alias("best"))
                         .where(F.col("first_entered").isNotNull()))
    per_day = (per_status.groupBy("entity_id", F.to_date("first_entered").alias("day"))
                         .agg(F.max("best").alias("w")))
    return per_day.select("entity_id", "day", F.col("w.status").alias("status"))


def entity_bounds(changes: DataFrame) -> DataFrame:
    """First and last day of change per entity (non-deletions with a time)."""
    rows = changes.where(~is_deletion() & F.col("updated_at").isNotNull())
    return (rows.groupBy("entity_id")
                .agg(F.to_date(F.min("updated_at")).alias("first_day"),
                     F.to_date(F.max("updated_at")).alias("last_day"),
                     F.count(F.lit(1)).alias("changes")))


def entity_day_spine(bounds: DataFrame) -> DataFrame:
    """One row per entity and day from its first to its last day."""
    return bounds.select("entity_id",
                         F.explode(F.sequence("first_day", "last_day")).alias("day"))


def calendar_spine(entities: DataFrame, start: str, end: str) -> DataFrame:
    """Every entity with every day of a fixed calendar, generated per entity
    (no join)."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return entities.select("entity_id", F.explode(days).alias("day"))


def attach_transitions(spine: DataFrame, transitions: DataFrame) -> DataFrame:
    """Transitions on their days, keeping every spine row."""
    return spine.join(transitions, on=["entity_id", "day"], how="left")


def forward_fill_status(df: DataFrame) -> DataFrame:
    """Carry the last non-NULL status forward along each entity's days."""
    w = Window.partitionBy("entity_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("status", F.last("status", ignorenulls=True).over(w))


def _transition_arrays(transitions: DataFrame) -> DataFrame:
    """Per entity, its transitions as a day-sorted array of (day, label)."""
    return (transitions.groupBy("entity_id")
                       .agg(F.array_sort(F.collect_list(
                            F.struct("day", status_label("status").alias("status"))))
                            .alias("t")))


def _status_on(t: Column, day: Column) -> Column:
    """Status of the latest transition on or before ``day`` (NULL if none)."""
    return F.try_element_at(F.filter(t, lambda e: e["day"] <= day), F.lit(-1))["status"]


def status_timeline_bounded(changes: DataFrame, start: str, as_of: str) -> DataFrame:
    """Daily status of every entity from its first to its last dated day."""
    source = filter_timeline_source(changes, start, as_of)
    per_entity = _transition_arrays(dated_transitions(source))
    days = F.sequence(F.col("t")[0]["day"], F.element_at("t", -1)["day"])
    out = per_entity.select(
        "entity_id",
        F.explode(F.transform(days, lambda d: F.struct(
            d.alias("status_date"), _status_on(F.col("t"), d).alias("status")))).alias("r"))
    return out.select("entity_id", "r.status_date", "r.status")


def order_timeline(df: DataFrame) -> DataFrame:
    """Presentation order: entity, then day."""
    return df.orderBy("entity_id", "status_date")


def _latest_row_struct(as_of: str) -> Column:
    return F.struct(F.coalesce("updated_at", F.lit(as_of).cast("timestamp")).alias("v"),
                    "timestamp_extracted", "date", "event_id",
                    is_deletion().alias("is_deletion"))


def deleted_entities(changes: DataFrame, as_of: str) -> DataFrame:
    """Entities whose latest row is a deletion and that have no row in a
    later partition (so re-created entities stay live)."""
    per = (changes.groupBy("entity_id")
                  .agg(F.max(_latest_row_struct(as_of)).alias("w"),
                       F.max("date").alias("last_date")))
    return (per.where(F.col("w.is_deletion") & (F.col("last_date") <= F.col("w.date")))
               .select("entity_id", F.col("w.date").alias("deleted_on"),
                       F.col("w.timestamp_extracted").alias("deleted_at")))


def created_on(changes: DataFrame, day: str) -> DataFrame:
    return (changes.where(F.to_date("created_at") == F.to_date(F.lit(day)))
                   .select("entity_id"))


def excluded_entities(changes: DataFrame, as_of: str) -> DataFrame:
    """Deleted entities and those created on the run day, without repeats."""
    deleted = deleted_entities(changes, as_of).select("entity_id")
    return (deleted.union(created_on(changes, as_of))
                   .where(F.col("entity_id").isNotNull()).distinct())


def _calendar_inputs(changes: DataFrame, as_of: str):
    rows = changes.where(F.col("date") <= F.to_date(F.lit(as_of)))
    live = rows.select("entity_id").distinct().join(
        excluded_entities(rows, as_of), on="entity_id", how="left_anti")
    per_entity = _transition_arrays(dated_transitions(rows.where(~is_deletion())))
    return live.join(per_entity, on="entity_id", how="left")


def status_timeline_calendar(changes: DataFrame, start: str, as_of: str) -> DataFrame:
    """Daily status of every live entity on the calendar ``start``..run day;
    NULL before its first status."""
    base = _calendar_inputs(changes, as_of)
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(as_of)))
    t = F.coalesce(F.col("t"), F.array().cast("array<struct<day:date,status:string>>"))
    out = base.select("entity_id", F.explode(F.transform(days, lambda d: F.struct(
        d.alias("status_date"), _status_on(t, d).alias("status")))).alias("r"))
    return out.select("entity_id", "r.status_date", "r.status")


def statuses_on(changes: DataFrame, as_of: str) -> DataFrame:
    """Status of every live entity of the calendar timeline on the run day,
    without building the whole calendar."""
    base = _calendar_inputs(changes, as_of)
    t = F.coalesce(F.col("t"), F.array().cast("array<struct<day:date,status:string>>"))
    return base.select("entity_id", _status_on(t, F.to_date(F.lit(as_of))).alias("status"))


def status_counts(statuses: DataFrame) -> DataFrame:
    """Entities per status (NULL as UNKNOWN) plus an ALL total row."""
    labelled = statuses.select(F.coalesce("status", F.lit(UNKNOWN)).alias("status"))
    rolled = labelled.rollup("status").agg(F.count(F.lit(1)).alias("entities"),
                                           F.grouping("status").alias("__g"))
    return rolled.select(F.when(F.col("__g") == 1, F.lit("ALL")).otherwise(F.col("status"))
                         .alias("status"), "entities")


STATUS_GROUPS = {
    "AWAITING_APPROVAL": "Started Onboarding",
    "AWAITING_BANK_ACCOUNT_CREATION": "Started Onboarding",
    "AWAITING_MANUAL_REVIEW": "Started Onboarding",
    "AWAITING_SUBMISSION": "Started Onboarding",
    "APPROVED": "Completed Onboarding",
    "CEASED": "Ceased",
    "REJECTED": "Rejected",
}
CUSTOMER_TYPES = {"DEFAULT": "NORMAL", "EXCLUSIVE": "VIP"}


def classify_status(df: DataFrame, status: str = "status", type_: str = "type") -> DataFrame:
    """Reporting label, status group and customer segment; exact matching."""
    s, t = F.col(status), F.col(type_)
    group = F.lit("Unknown")
    for raw, label in reversed(list(STATUS_GROUPS.items())):
        group = F.when(s == raw, F.lit(label)).otherwise(group)
    seg = F.lit(None).cast("string")
    for raw, label in CUSTOMER_TYPES.items():
        seg = F.when(t == raw, F.lit(label)).otherwise(seg)
    seg = F.when(_blank(t), F.lit(UNKNOWN)).otherwise(seg)
    return df.withColumns({"status_label": status_label(s), "status_group": group,
                           "customer_type": seg})


def calendar_parts(df: DataFrame, ts: str) -> DataFrame:
    c = F.col(ts)
    return df.withColumns({"day": F.dayofmonth(c), "month": F.month(c), "quarter": F.quarter(c),
                           "year": F.year(c), "day_start": F.date_trunc("day", c)})
