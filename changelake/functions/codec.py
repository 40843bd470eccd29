"""Decoding of change-record payloads: base64, then UTF-8, then JSON.

Every step is a native expression that yields NULL instead of failing, so a
bad record never stops a batch; ``decode_reason`` says which step failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base64 with mandatory padding, for texts whose length is a multiple of four;
# line breaks are removed before the check.  It never goes back over a text.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*+={0,2}$"
# Characters that JSON allows in front of an object.
JSON_BLANKS = " \t\n\r"

BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base64_text(data) -> Column:
    """The payload with line breaks removed, NULL unless it is valid base64."""
    stripped = F.replace(F.replace(_col(data), F.lit("\n"), F.lit("")), F.lit("\r"), F.lit(""))
    return F.transform(F.array(stripped), lambda s: F.when(
        (F.length(s) > 0) & (F.length(s) % 4 == 0) & s.rlike(BASE64_PATTERN), s))[0]


def decoded_text(data) -> Column:
    """UTF-8 text of a base64 payload; NULL when either step fails."""
    text = F.unbase64(base64_text(data)).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_struct(data, with_document: bool = False) -> Column:
    """``struct<payload VARIANT, reason STRING>`` of a payload column, and the
    JSON text itself as ``document`` if asked for.

    ``reason`` is NULL for a usable record, else the first failing step:
    ``bad_base64`` (also for ''), ``bad_utf8`` or ``bad_json`` (unparsable,
    or valid JSON that is not an object).  Intermediate results are bound to
    lambda variables so that each step runs once per record.
    """
    once = lambda value, then: F.transform(F.array(value), then)[0]

    def with_text(b64: Column) -> Column:
        return once(F.unbase64(b64).cast("string"), lambda raw: once(
            F.when(F.is_valid_utf8(raw), raw), lambda text: with_parsed(b64, text)))

    def with_parsed(b64: Column, text: Column) -> Column:
        is_object = F.ltrim(text, F.lit(JSON_BLANKS)).startswith("{")
        return once(F.try_parse_json(F.when(is_object, text)), lambda v: result(b64, text, v))

    def result(b64: Column, text: Column, v: Column) -> Column:
        reason = (F.when(b64.isNull(), F.lit(BAD_BASE64))
                  .when(text.isNull(), F.lit(BAD_UTF8))
                  .when(v.isNull(), F.lit(BAD_JSON)))
        document = [text.alias("document")] if with_document else []
        return F.struct(v.alias("payload"), reason.alias("reason"), *document)

    return once(base64_text(data), with_text)


def decode_columns(data) -> dict[str, Column]:
    """Columns ``payload`` and ``reason`` (see :func:`decode_struct`)."""
    d = decode_struct(data)
    return {"payload": d["payload"], "reason": d["reason"]}


def json_string(payload, path: str) -> Column:
    """A JSON field as text (NULL when missing or JSON null)."""
    return F.try_variant_get(_col(payload), path, "string")
