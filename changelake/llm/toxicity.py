"""Find toxic documents by a lexicon that tolerates misspellings.

The lexicon (words and word stems) is learned from labelled documents.  Its
terms form a trie; the trie crossed with Levenshtein automata gives one
automaton that reads every word of a text once and tells the term it matches,
exactly or with one edit.  The text around a match then separates quoting a
term from using it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.session import checkpointed

#: Labelled documents the lexicon is learned from, at most; picked by hash.
TRAINING_DOCUMENTS = 20_000
#: Least evidence for a term: toxic documents with it times the logarithm of
#: how much more often than usual such documents are toxic.
MIN_EVIDENCE = 12.0
#: Weight of a misspelled term, against the exact one, before any example.
MISSPELLED_WEIGHT = 0.8
#: Words shorter than this must match exactly.
FUZZY_LENGTH = 5
#: Characters looked at on either side of a match for quotation marks.
CONTEXT = 60
#: Weight of a quoted term against the same term used directly.
QUOTED_WEIGHT = 0.4

#: Opening quotation marks with the marks that close them.
_QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "‘": "’"}
_HIT = "array<struct<start:int,end:int,term:int,edits:int,quoted:boolean>>"


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or the stem that words start with."""

    text: str
    stem: bool = False


class TermAutomaton:
    """One deterministic automaton for all terms with up to one edit.

    A state is a set of trie positions with the edits spent to reach them.
    Characters outside the lexicon share one class, so the table stays small.
    Stems, and words shorter than ``FUZZY_LENGTH``, match without edits.
    """

    END, OTHER = 0, 1

    def __init__(self, terms: Sequence[Term]):
        letters = sorted({c for term in terms for c in term.text})
        self._classes = np.full(sys.maxunicode + 1, self.OTHER, np.int16)
        self._classes[[not chr(c).isalnum() for c in range(sys.maxunicode + 1)]] = self.END
        for number, letter in enumerate(letters, 2):
            self._classes[ord(letter)] = number
        children, ends = [{}], [{}]
        for number, term in enumerate(terms):
            node = 0
            for letter in term.text:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append({})
                node = children[node][letter]
            ends[node][term.stem] = number
        # Below a node: is there a word long enough to be matched with an edit?
        fuzzy = [False] * len(children)
        for term in terms:
            node = 0
            if not term.stem and len(term.text) >= FUZZY_LENGTH:
                fuzzy[0] = True
                for letter in term.text:
                    node = children[node][letter]
                    fuzzy[node] = True

        def closed(positions: set) -> frozenset:
            skipped = {(child, 1) for node, edits in positions if edits == 0
                       for child in children[node].values() if fuzzy[child]}
            return frozenset(p for p in positions | skipped if p[1] == 0 or (p[0], 0) not in positions)

        def step(state: frozenset, letter: str | None) -> frozenset:
            reached = set()
            for node, edits in state:
                if letter in children[node] and (not edits or fuzzy[children[node][letter]]):
                    reached.add((children[node][letter], edits))
                if edits == 0 and fuzzy[node]:
                    reached.add((node, 1))
                    reached |= {(child, 1) for child in children[node].values() if fuzzy[child]}
            return closed(reached)

        start = closed({(0, 0)})
        numbers, order, table = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in order:
            # Letters that continue no term from here all lead to the same state.
            row = np.zeros(len(letters) + 2, np.int32)
            for letter in (None, *sorted({c for node, _ in state for c in children[node]})):
                target = step(state, letter) if state else state
                if target not in numbers:
                    numbers[target] = len(order)
                    order.append(target)
                if letter is None:
                    row[1:] = numbers[target]
                else:
                    row[self._classes[ord(letter)]] = numbers[target]
            table.append(row)
        self._table = np.stack(table)
        # Best match per state: 2 * term + edits, or -1.
        self._word, self._stem = np.full((2, len(order)), -1, np.int32)
        for number, state in enumerate(order):
            whole = [(edits, ends[node][False]) for node, edits in state if False in ends[node]
                     and (not edits or len(terms[ends[node][False]].text) >= FUZZY_LENGTH)]
            if whole:
                edits, term = min(whole)
                self._word[number] = 2 * term + edits
            for node, edits in state:
                if edits == 0 and True in ends[node]:
                    self._stem[number] = 2 * ends[node][True]

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the matching words of a lower-case text, and their matches."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = np.append(self._classes[codes], self.END)
        inside = classes != self.END
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        found = np.full(len(starts), -1, np.int32)
        words, at, state = np.arange(len(starts)), starts.copy(), np.ones(len(starts), np.int32)
        while len(words):
            letter = classes[at]
            ended = letter == self.END
            whole = self._word[state[ended]]
            found[words[ended]] = np.where(whole >= 0, whole, found[words[ended]])
            state = self._table[state, letter]
            stem = self._stem[state]
            found[words[stem >= 0]] = stem[stem >= 0]
            alive = state > 0
            words, at, state = words[alive], at[alive] + 1, state[alive]
        return starts[found >= 0], found[found >= 0]


def _is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a quotation on the same line is open before a match and closes after it."""
    def marks(first: int, last: int) -> Iterator[str]:
        for at in range(first, last):
            apostrophe = text[at] == "’" and text[at - 1:at].isalnum() and text[at + 1:at + 2].isalnum()
            if not apostrophe:
                yield text[at]

    opened = ""
    for mark in marks(max(start - CONTEXT, text.rfind("\n", 0, start) + 1, 0), start):
        if opened:
            opened = "" if mark in _QUOTES[opened] else opened
        elif mark in _QUOTES:
            opened = mark
    line_end = text.find("\n", end, end + CONTEXT)
    last = line_end if line_end >= 0 else min(end + CONTEXT, len(text))
    return bool(opened) and any(mark in _QUOTES[opened] for mark in marks(end, last))


def find_terms(text: str | Column, terms: Sequence[Term]) -> Column:
    """Every use of a lexicon term in a text, with its place and edits.

    Places are characters of the lower-cased text.  NULL has no matches.
    """
    automaton = TermAutomaton(terms)

    def hits(body: str) -> list[dict]:
        found = []
        for start, match in zip(*(part.tolist() for part in automaton.matches(body))):
            end = start + 1
            while end < len(body) and body[end].isalnum():
                end += 1
            found.append({"start": start, "end": end, "term": match // 2, "edits": match % 2,
                          "quoted": _is_quoted(body, start, end)})
        return found

    @F.arrow_udf(_HIT)
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.int32()),
                                   ("edits", pa.int32()), ("quoted", pa.bool_())]))
        for texts in batches:
            yield pa.array([hits((t.as_py() or "").lower()) for t in texts], kind)

    return of_batches(text)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with how often its matches mean a toxic document.

    ``weights`` has two numbers per term, for exact and for edited matches;
    ``base`` is the share of toxic documents among those without a match.
    """

    terms: tuple[Term, ...]
    weights: tuple[float, ...]
    base: float

    def score(self, hits: str | Column) -> Column:
        """Score from 0 to 1 over the matches of a document.

        Every term used counts once, at its strongest; a quoted one counts
        less, and however many are quoted, only the strongest of them.
        """
        if not self.terms:
            return F.lit(self.base)
        weights = F.array(*map(F.lit, self.weights))
        weight = lambda h: F.get(weights, 2 * h["term"] + h["edits"])
        direct = F.array_distinct(F.transform(
            F.filter(hits, lambda h: ~h["quoted"]), lambda h: F.struct(h["term"], weight(h).alias("w"))))
        clean = F.aggregate(direct, F.lit(1.0 - self.base), lambda left, h: left * (1 - h["w"]))
        quoted = F.array_max(F.transform(F.filter(hits, lambda h: h["quoted"]), weight))
        return F.greatest(1 - clean, F.coalesce(quoted, F.lit(0.0)) * QUOTED_WEIGHT)


def _words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def _candidates(labelled: DataFrame) -> DataFrame:
    """Words (marked by a closing ``$``) and stems with the documents they are in.

    Words of up to three letters have no stems.
    """
    stems = lambda w: F.transform(F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.lit(8), F.length(w) - 1))),
                                  lambda n: F.substring(w, F.lit(1), n))
    features = F.array_distinct(F.flatten(F.transform(
        F.filter(_words("text"), lambda w: w != ""), lambda w: F.array_append(
            F.when(F.length(w) > 3, stems(w)).otherwise(F.array().cast("array<string>")), F.concat(w, F.lit("$"))))))
    return (labelled.select("toxic", F.explode(features).alias("feature")).groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents")))


def without_copies(labelled: DataFrame) -> DataFrame:
    """One of each group of copies with the same label: ``id, toxic``.

    A text copied often would make its every word look toxic.  Copies with few
    changes mostly agree in the least and the greatest hash of their three-word
    sequences; other texts hardly ever do.
    """
    hashes = F.transform(F.array(_words("text")), lambda words: F.transform(words, lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2))))[0]
    return (labelled.groupBy("toxic", F.array_min(hashes), F.array_max(hashes)).agg(F.min("id").alias("id"))
            .select("id", "toxic"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn the lexicon and its weights from labelled documents.

    At most ``training_documents`` labelled documents are used, picked by the
    hash of their id, so the work does not grow with the corpus and the
    chosen ids are small enough to be broadcast.  Without toxic examples the
    lexicon is empty.
    """
    known = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("double").alias("toxic"))
    chosen = known.where("toxic IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(training_documents)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    chosen = checkpointed(without_copies(texts.join(F.broadcast(chosen), "id")))
    labelled = texts.join(F.broadcast(chosen), "id").select("text", "toxic")
    usual = chosen.agg(F.avg("toxic")).first()[0]
    if not usual:
        return ToxicityModel((), (), 0.0)
    share = F.col("toxic") / (F.col("documents") + 1)
    evidence = F.col("toxic") * F.log(F.greatest(share, F.lit(1e-9)) / usual)
    best = (_candidates(labelled).where((share > 0.7) & (evidence >= MIN_EVIDENCE))
            .select("feature", "toxic", evidence.alias("evidence"))
            .orderBy(F.desc("evidence"), F.desc(F.length("feature")), "feature").collect())
    terms = _without_nested([(row.feature, row.toxic) for row in best])
    uses = F.array_distinct(F.transform("hits", lambda h: 2 * h["term"] + h["edits"]))
    matched = labelled.select("toxic", find_terms("text", terms).alias("hits")).select("toxic", uses.alias("uses"))
    counts = {row.use: (row.toxic, row.documents) for row in
              matched.select("toxic", F.explode_outer("uses").alias("use"))
              .groupBy("use").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents")).collect()}

    def rate(use: int | None, expected: float) -> float:
        toxic, documents = counts.get(use, (0.0, 0))
        return (toxic + expected) / (documents + 1)

    weights: list[float] = []
    for number in range(len(terms)):
        exact = rate(2 * number, usual)
        weights += [exact, rate(2 * number + 1, MISSPELLED_WEIGHT * exact)]
    # A match that is clean as often as toxic says nothing.
    return ToxicityModel(tuple(terms), tuple(w if w > 0.5 else 0.0 for w in weights), rate(None, usual))


def _without_nested(found: Sequence[tuple[str, float]]) -> list[Term]:
    """Leave out stems that say nothing beyond stronger terms.

    ``found`` is in order of evidence.  A stem goes if a stronger stem covers
    it, or a longer form occurs in nearly as many documents.  Whole words stay
    beside their stems, because only they match misspellings.
    """
    kept: list[tuple[str, float]] = []
    for feature, toxic in found:
        if feature.endswith("$") or not any(
                (not other.endswith("$") and feature.startswith(other)) or
                (other.startswith(feature) and count >= 0.9 * toxic) for other, count in kept):
            kept.append((feature, toxic))
    return [Term(feature.rstrip("$"), not feature.endswith("$")) for feature, _ in kept]
