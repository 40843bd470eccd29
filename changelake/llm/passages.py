"""Remove passages that an earlier document holds as well.

A passage is a window of words.  Two equal windows have equal parts, so the
search starts with short parts: every window is represented by one part, the
one with the smallest hash, which neighbouring windows mostly share.  Only
windows whose part occurs in several documents are looked at again with parts
twice as long, until the parts are whole windows or no window is left.  Most
text drops out at the first level, where only few parts are exchanged.

Parts are exchanged by their hash.  A batch of documents offers a part once,
however many of its documents hold it, so a passage that a large share of all
documents repeats does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts are not made shorter than this many words: shorter ones repeat by chance.
SHORTEST_PART = 5
#: Words looked at together in one task; a longer text is one piece.
PIECE_WORDS = 500_000
#: Bytes of text whose parts are compared in one task, about.
BUCKET_BYTES = 32 * 2 ** 20

_OFFERED = "bucket int, docs array<long>, parts array<long>"
_MATCHED = "doc_id long, part long"
_KEPT = "doc_id long, n_words long, n_removed long, text string"
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hash of every word met so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of two, which differs when they are swapped."""
    value = (left ^ (left >> np.uint64(31))) * _ODD + right
    value = (value ^ (value >> np.uint64(29))) * _ODD
    return value ^ (value >> np.uint64(32))


def _over_runs(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Combine every run of ``length`` values from two runs of half that length."""
    if length == 1:
        return values
    half = (length + 1) // 2
    part, shift = _over_runs(values, half, combine), length - half
    return combine(part[:-shift], part[shift:])


def part_lengths(window: int) -> list[int]:
    """Lengths of the parts by level, each at most twice the one before."""
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= SHORTEST_PART:
        lengths.insert(0, half)
    return lengths


class _Piece:
    """Some documents with the hashes of all their words, end to end."""

    def __init__(self, doc_ids: list, texts: list[list[bytes]], matched: list):
        known = _Hashes()
        self.doc_ids, self.texts = doc_ids, texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self._words = np.fromiter((known[w] for words in texts for w in words), np.uint64, len(self.owner))
        counts = [len(parts) if parts is not None else 0 for parts in matched]
        self._matched = _mixed(
            np.concatenate([np.empty(0, np.int64), *(p for p in matched if p is not None)]).view(np.uint64),
            np.repeat(np.arange(len(texts)), counts).astype(np.uint64))

    def parts(self, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start of every window, and the part of ``length`` words that represents it."""
        part = _over_runs(_over_runs(self._words, length, _mixed), window - length + 1, np.minimum)
        starts = np.flatnonzero(self.owner[:len(part)] == self.owner[window - 1:]) if len(part) else np.empty(0, int)
        return starts, part[starts]

    def repeated(self, window: int, length: int) -> np.ndarray:
        """Starts of the windows whose part was matched for their document."""
        if not len(self._matched):
            return np.empty(0, int)
        starts, part = self.parts(window, length)
        return starts[np.isin(_mixed(part, self.owner[starts].astype(np.uint64)), self._matched)]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
    for batch in batches:
        has_matches = batch.num_columns > 2
        doc_ids, texts, matched, size = [], [], [], 0
        for row in range(batch.num_rows):
            words = (batch.column(1)[row].as_py() or b"").split()
            parts = batch.column(2)[row] if has_matches else None
            doc_ids.append(batch.column(0)[row].as_py())
            texts.append(words)
            matched.append(parts.values.to_numpy() if has_matches and parts.is_valid else None)
            size += len(words)
            if size >= PIECE_WORDS:
                yield _Piece(doc_ids, texts, matched)
                doc_ids, texts, matched, size = [], [], [], 0
        if doc_ids:
            yield _Piece(doc_ids, texts, matched)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the row before."""
    differs = [column[1:] != column[:-1] for column in columns]
    return np.concatenate([np.ones(min(1, len(columns[0])), bool), np.logical_or.reduce(differs)])


def _offers(part: np.ndarray, doc: np.ndarray, buckets: int, whole: bool) -> pa.RecordBatch:
    """Rows that offer each part for its first document to the bucket of the part.

    What is settled among these documents already goes to buckets below zero:
    all documents of a part that several hold, or all but the first if the
    parts are ``whole`` windows.
    """
    order = np.lexsort((doc, part))
    order = order[_firsts(part[order], doc[order])]
    part, doc = part[order], doc[order]
    first = _firsts(part)
    held = np.diff(np.append(np.flatnonzero(first), len(part)))
    settled = ~first if whole else np.repeat(held > 1, held)
    bucket = ((part[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    used, sizes = np.unique(bucket, return_counts=True)
    if settled.any():
        used = np.append(used, np.int32(-1 - int(part[0] % np.uint64(buckets))))
        sizes = np.append(sizes, settled.sum())
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), _lists(np.concatenate([doc[first], doc[settled]]), sizes),
         _lists(np.concatenate([part[first], part[settled]]).view(np.int64), sizes)], ["bucket", "docs", "parts"])


def _matches(table: pa.Table, whole: bool) -> pa.Table:
    """Documents with the parts of one bucket that other documents hold as well.

    If the parts are ``whole`` windows, only an earlier document counts.
    """
    doc = np.concatenate([chunk.flatten().to_numpy() for chunk in table.column("docs").chunks])
    part = np.concatenate([chunk.flatten().to_numpy() for chunk in table.column("parts").chunks])
    if table.column("bucket")[0].as_py() >= 0:
        order = np.lexsort((doc, part))
        doc, part = doc[order], part[order]
        start = np.flatnonzero(_firsts(part))
        held = np.diff(np.append(start, len(part)))
        lowest, highest = np.repeat(doc[start], held), np.repeat(doc[start + held - 1], held)
        kept = doc > lowest if whole else lowest < highest
        doc, part = doc[kept], part[kept]
    return pa.table([doc, part], ["doc_id", "part"])


def _matches_part(table: pa.Table) -> pa.Table:
    return _matches(table, False)


def _matches_whole(table: pa.Table) -> pa.Table:
    return _matches(table, True)


def repeated_parts(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of the windows of each document that an earlier one holds too.

    ``texts`` has the columns ``doc_id`` and ``text``, the latter as binary.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, before, matched = 1 + size // BUCKET_BYTES, None, None
    for length in part_lengths(window):
        whole = length == window

        def offer(batches: Iterator[pa.RecordBatch], length=length, before=before, whole=whole):
            for piece in _pieces(batches):
                starts, part = piece.parts(window, length)
                if before is not None:
                    again = np.isin(starts, piece.repeated(window, before))
                    starts, part = starts[again], part[again]
                doc_ids = np.array([-1 if d is None else d for d in piece.doc_ids], np.int64)
                named = np.array([d is not None for d in piece.doc_ids], bool)[piece.owner[starts]]
                if named.any():
                    yield _offers(part[named], doc_ids[piece.owner[starts[named]]], buckets, whole)

        source = texts if matched is None else texts.join(matched, "doc_id", "left")
        matched = (source.mapInArrow(offer, _OFFERED).groupBy("bucket")
                   .applyInArrow(_matches_whole if whole else _matches_part, _MATCHED)
                   .groupBy("doc_id").agg(F.collect_list("part").alias("parts")))
        before = length
    return matched


def without_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id",
                              text: str = "text") -> DataFrame:
    """Drop every word covered by a window that an earlier document holds too.

    Words are runs of other characters than the ASCII blanks; a window is
    ``window`` of them in a row.  A document is earlier if its ``doc_id`` is
    smaller; windows are judged on the texts as given, so the first document
    of a shared passage keeps it, and repeats within one document stay.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by one space.

    NULL, blank and short texts lose nothing.  Rows with the same ``doc_id``
    are one document and do not clear each other; a row without ``doc_id`` is
    neither earlier nor later than any other and stays whole.  An empty table
    gives an empty result.  Windows are compared by a 64-bit hash.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            starts = piece.repeated(window, window)
            edges = np.zeros(len(piece.owner) + 1, np.int64)
            edges[starts] += 1
            edges[starts + window] -= 1
            kept = np.cumsum(edges)[:-1] == 0
            removed = np.bincount(piece.owner[~kept], minlength=len(piece.texts))
            ends = np.cumsum(piece.sizes)
            left = [b" ".join(compress(words, kept[end - len(words):end].tolist()) if gone else words)
                    for words, end, gone in zip(piece.texts, ends, removed)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece.doc_ids, pa.int64()), pa.array(piece.sizes), pa.array(removed, pa.int64()),
                 pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return texts.join(repeated_parts(texts, window), "doc_id", "left").mapInArrow(keep, _KEPT)
