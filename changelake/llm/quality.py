"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document and stored as one bit, beside the
measurements it used.  Policies are named sets of rules: applying one, or
asking what would change without a rule, reads only the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.words import WORD, words


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; a document fails where it holds."""

    name: str
    fails: str


#: A rule's place in this list is its bit; append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

#: Versions of the filter: which rules reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "repeated_lines", "many_symbols", "odd_word_length"),
}


def policy_bits(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bit mask of a set of rules."""
    places = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(names))


def _repeated_window_words(size: int = 3) -> Column:
    """Words lying in a window of ``size`` words that occurs twice or more.

    Windows are compared by 64-bit hash.  Only documents with a repeated
    window pay for sorting them to find where the repeats are.
    """
    n = F.size("_windows")
    by_hash = F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))["at"]

    starts = F.get(F.transform(F.array(by_hash), repeats), F.lit(0))
    covered = F.get(F.transform(F.array(starts), lambda s: F.size(F.array_distinct(F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                    lambda k: F.transform(s, lambda at: at + k)))))), F.lit(0))
    return F.when(F.size(F.array_distinct("_windows")) == n, 0).otherwise(covered)


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _measured(docs: DataFrame) -> DataFrame:
    """Add the measurements to rows that have a column ``text``."""
    body = F.coalesce("text", F.lit(""))
    in_parts = docs.withColumns({
        "_words": words("text"),
        "_lines": F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD)),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    in_windows = in_parts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_windows": F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    measured = F.struct(*_MEASURES[:-1], _repeated_window_words().cast("long").alias(_MEASURES[-1]))
    # Filters stop at a generator: pushed further down, they would repeat the
    # window search for every use of a measurement.
    return (in_windows.select(*docs.columns, F.explode(F.array(measured)).alias("measured"))
            .select(*docs.columns, "measured.*"))


def _with_failures(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return measured.withColumn("failures", sum(
        (F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
         for i, rule in enumerate(rules)), F.lit(0).cast("long")))


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure every document and evaluate every rule once.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (of those,
    equal to an earlier one), ``n_repeat_words`` (words in repeated three-word
    windows) and ``failures``, one bit per rule.  A NULL text counts as
    empty: every measurement is 0.
    """
    return _with_failures(_measured(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))), rules).drop("text")


def kept_documents(docs: DataFrame, policy: Sequence[str], text: str = "text",
                   rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents, with their own columns only, that fail no rule of a policy."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (_with_failures(_measured(rows), rules).where(~fails_policy(policy, rules))
            .select("row.*"))


def fails_policy(names: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_bits(names, rules)).cast("long")) != 0


def ablation(ledger: DataFrame, names: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy contributes.

    Returns per rule: ``rule``, ``failed`` (documents failing it) and
    ``failed_alone`` (documents that would be kept without it).  One pass
    groups equal masks; everything else reads those few counts.
    """
    policy = F.lit(policy_bits(names, rules)).cast("long")
    masks = (ledger.groupBy(F.col("failures").bitwiseAND(policy).alias("mask"))
             .agg(F.count("*").alias("documents")))
    each = masks.select("*", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_bits([name], rules)).cast("long").alias("bit"))
        for name in names])).alias("r")).select("mask", "documents", "r.*")
    count_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    return each.groupBy("rule").agg(
        count_where(F.col("mask").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        count_where(F.col("mask") == F.col("bit")).alias("failed_alone"))
