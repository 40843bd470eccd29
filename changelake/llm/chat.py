"""Format conversations so that a parser gets exactly the same turns back.

A turn is written ``[INST] role [/INST]text</s>``.  The rendered text is
parsed again; where the turns differ from the source, their text holds
something that reads as a control string, and it is escaped by a backslash
inside that string.  The parser removes one backslash, so texts that already
hold an escaped control string come back unchanged as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END_ROLE, END_TURN = "[INST] ", " [/INST]", "</s>"
_CONTROL = r"([<\[])(\\*)(/s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/s>|/?INST\])"


def _render(turns: Column, escape: bool) -> Column:
    safe = lambda s: F.regexp_replace(s, _CONTROL, r"$1\\$2$3") if escape else s
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(BEGIN), safe(t["role"]), F.lit(END_ROLE), safe(t["text"]), F.lit(END_TURN))), "")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _parse(formatted: Column) -> Column:
    """Turns of a formatted text, and the length of each turn's text in it."""
    def turn(part: Column) -> Column:
        rest = F.substring(part, F.lit(len(BEGIN) + 1), F.length(part))
        role = F.substring_index(rest, END_ROLE, 1)
        text = F.substring(rest, F.length(role) + len(END_ROLE) + 1, F.length(rest))
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"),
                        F.length(text).alias("chars"), F.length(part).alias("part_chars"))

    parts = F.split(formatted, END_TURN, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later steps read instead of computing it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One formatted text per conversation, with what the parser reads from it.

    Returns ``conv_id, formatted``, ``turns`` (``role, text`` as recovered)
    and ``loss_mask``: runs of ``chars, loss`` over ``formatted`` where the
    text of assistant turns is marked.  Turns are ordered by number, then role
    and text, so ties are stable; repeated rows stay repeated turns.  NULL
    roles and texts count as empty, and NULL is a conversation of its own.
    """
    empty = F.lit("")
    grouped = rows.groupBy(F.col(conversation).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"),
        F.coalesce(text, empty).alias("text")))).alias("source"))
    same = F.transform("parsed", lambda t: F.struct(t["role"], t["text"])) == F.transform(
        "source", lambda t: F.struct(t["role"], t["text"]))
    tried = _once(_once(grouped, "plain", _render(F.col("source"), False)), "parsed", _parse(F.col("plain")))
    safe = _once(tried, "formatted", F.when(same, F.col("plain")).otherwise(_render(F.col("source"), True)))
    read = _once(safe.select("conv_id", "source", "formatted"), "parsed", _parse(F.col("formatted")))
    # Escaped texts are compared as well, so no conversation can come back changed.
    whole = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation reads back changed")))
    run = lambda chars, loss: F.struct(chars.alias("chars"), loss.alias("loss"))
    mask = F.flatten(F.transform("parsed", lambda t: F.array(
        run(t["part_chars"] - t["chars"], F.lit(False)), run(t["chars"], t["role"] == "assistant"),
        run(F.lit(len(END_TURN)), F.lit(False)))))
    return read.select("conv_id", whole.alias("formatted"), F.transform(
        "parsed", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        mask.alias("loss_mask"))


def text_under_mask(formatted: Column, mask: Column) -> Column:
    """The texts that the loss mask marks, cut out of the formatted text and
    unescaped; one per marked run, in order."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def cut(done: Column, run: Column) -> Column:
        text = _unescape(F.substring(formatted, done["at"], run["chars"]))
        return F.struct((done["at"] + run["chars"]).alias("at"),
                        F.when(run["loss"], F.array_append(done["texts"], text)).otherwise(done["texts"]).alias("texts"))

    return F.aggregate(mask, start, cut, lambda done: done["texts"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of the turns and of the text under the loss mask."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(text_under_mask(F.col("formatted"), F.col("loss_mask")), "")
    return _once(formatted, "learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
