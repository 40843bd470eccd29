"""Parquet writes that fall back to CSV so a batch is never lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Characters that CSV readers split or drop, percent-encoded in text columns;
#: the percent sign comes first when writing and last when reading.
_ENCODED = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))
#: NULL; no encoded text can look like this.
_NULL = "%N"
_CSV = {"header": "true", "nullValue": _NULL, "emptyValue": "", "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def fallback_path(root: str, table: str, at: dt.datetime) -> str:
    """'<root>/<table>_fallback/<yyyyMMdd>/<HHmmss>'."""
    return f"{root.rstrip('/')}/{table}_fallback/{at:%Y%m%d}/{at:%H%M%S}"


def write_with_fallback(df: DataFrame, path: str, fallback_root: str, table: str,
                        at: dt.datetime, partition_by: list[str] = ()) -> tuple[str, str]:
    """Append ``df`` as Parquet to ``path``; if that write fails, save the
    batch as CSV with a header under a dated fallback folder instead.

    Returns ``(format, location)`` of what was written.
    """
    try:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return "parquet", path
    except Exception:
        target = fallback_path(fallback_root, table, at)
        texts = {f.name: F.col(f"`{f.name}`") for f in df.schema if f.dataType == StringType()}
        for plain, encoded in _ENCODED:
            texts = {name: F.replace(text, F.lit(plain), F.lit(encoded)) for name, text in texts.items()}
        df.withColumns(texts).write.mode("append").options(**_CSV, quoteAll="true").csv(target)
        return "csv", target


def read_fallback(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """A batch saved as CSV, with every text as it was."""
    df = spark.read.schema(schema).options(**_CSV).csv(location)
    texts = {f.name: F.col(f"`{f.name}`") for f in schema if f.dataType == StringType()}
    for plain, encoded in reversed(_ENCODED):
        texts = {name: F.replace(text, F.lit(encoded), F.lit(plain)) for name, text in texts.items()}
    return df.withColumns(texts)
