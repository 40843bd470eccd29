"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so their tokens can be linked where their
bytes overlap.  How often two token ids are linked across the corpus says how
well they correspond.  For that every pair of ids has a bitmap of the documents
that link it, cut into blocks of documents and without its empty words.  Since
a document may link a pair more than once, the bitmap is kept as planes, one
per binary digit of the count: OR-merged and popcounted they give the number of
documents, weighted by their digit the number of links.  The same planes lead
back from the score of a pair to all documents that link it, so nothing is
encoded twice and no list of links is ever written.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.byte_bpe import SPLIT_PATTERN
from changelake.session import checkpointed, work_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Documents in a block, and the bytes of text after which a block is closed early.
BLOCK_DOCS = 4096
BLOCK_BYTES = 2 * 2 ** 20

#: Digits that a count may have; a stored word has its number times this plus its digit as place.
_DIGITS = 64

_DOC = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
_BLOCK = (f"block long, docs array<struct<{_DOC}>>, pairs array<struct<a: int, b: int, words: int>>, "
          "places array<int>, bits array<long>")
_COUNTED = "a int, b int, documents long, links long"
_SCORED = f"{_DOC.replace(':', '')}, n_best long, count_sum long"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for letters
    from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer A and a piece tokenizer B, with the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        letters, model = _byte_letters(), json.loads(byte_level)
        special = {token["id"] for token in model["added_tokens"]}
        entries = {i: t for t, i in model["model"]["vocab"].items() if i not in special}
        self.a_bytes = [bytes(map(letters.__getitem__, entries.get(i, ""))) for i in range(max(entries) + 1)]
        self._a = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, special_tokens={},
                                    mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        # A token's number followed by what may come after it: a comma, or the end of its side.
        self.texts = [f"{i}{end}" for tokens, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                      for end in ends for i in range(len(tokens))]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of both; none if either does not give back a blank and the text."""
        if text:
            a = self._a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            b = self._b.encode(text, num_threads=1)
            # A has a token for every byte, so it always gives back the text.
            if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                return a, np.array(b, np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)


@lru_cache(maxsize=1)
def _pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def _lists(values: pa.Array, *ends: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), values)


def _group_digests(tokenizers: TokenizerPair, tokens: list[np.ndarray], ends: list[np.ndarray],
                   common: np.ndarray, sizes: np.ndarray) -> list[str]:
    """Digest of the groups of each document, written as ``a1,a2|b1;a3|b2,b3``.

    ``common`` marks the offsets where both tokenizers end a token.
    """
    before = np.cumsum(common, dtype=np.int32) - common
    last_a, last_b = (common[e] for e in ends)
    count_a, count_b = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
    written = np.concatenate([tokens[0] + count_a * last_a, tokens[1] + 2 * count_a + count_b * last_b])
    order = np.argsort(np.concatenate([2 * before[ends[0]], 2 * before[ends[1]] + 1]), kind="stable")
    written, end, digests = written[order], 0, []
    for size in sizes.tolist():
        text = "".join(map(tokenizers.texts.__getitem__, written[end:end + size].tolist()))[:-1]
        digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
        end += size
    return digests


def linked_block(tokenizers: TokenizerPair, block: int, doc_ids: list, texts: list) -> pa.RecordBatch:
    """One row for some documents: their own figures, and the bitmaps of all pairs they link."""
    encoded = [tokenizers.encode(text) for text in texts]
    tokens = [np.concatenate(side) for side in zip(*encoded)]
    n_a, n_b = (np.array([len(t) for t in side]) for side in zip(*encoded))
    # Both sides have the same bytes, so documents can lie end to end, and
    # every offset where a token ends closes the overlap of just one pair.
    ends = [np.cumsum(sizes[t]) for t, sizes in zip(tokens, (tokenizers.a_sizes, tokenizers.b_sizes))]
    marks = np.zeros((2, ends[0].max(initial=0) + 1), bool)
    marks[0, ends[0]], marks[1, ends[1]] = True, True
    every, common = np.flatnonzero(marks.any(0)), marks.all(0)
    of_a, of_b = (np.cumsum(m, dtype=np.int32)[every] - m[every] for m in marks)
    slot_of_a = np.repeat(np.arange(len(texts)), n_a)
    slot = slot_of_a[of_a]
    n_groups = np.bincount(slot_of_a[common[ends[0]]], minlength=len(texts))
    docs = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(n_groups),
         pa.array(np.bincount(slot, minlength=len(texts))),
         pa.array(_group_digests(tokenizers, tokens, ends, common, n_a + n_b))],
        [field.split(":")[0] for field in _DOC.split(", ")])

    width = len(tokenizers.b_bytes)
    pair = tokens[0][of_a] * width + tokens[1][of_b]
    held, times = np.unique(pair * BLOCK_DOCS + slot, return_counts=True)
    # One bit for each binary digit that is set in a count, gathered into words.
    digits = [np.flatnonzero(times >> digit & 1) for digit in range(int(times.max(initial=0)).bit_length())]
    digit = np.repeat(np.arange(len(digits)), list(map(len, digits)))
    held = held[np.concatenate([np.empty(0, int), *digits])]
    pair, place = held // BLOCK_DOCS, held % BLOCK_DOCS // 64 * _DIGITS + digit
    order = np.lexsort((place, pair))
    bits = np.left_shift(np.uint64(1), (held[order] % 64).astype(np.uint64))
    word = _starts(pair[order], place[order])
    pair, place = pair[order][word], place[order][word]
    first = _starts(pair)
    pairs = pa.StructArray.from_arrays(
        [pa.array(pair[first] // width, pa.int32()), pa.array(pair[first] % width, pa.int32()),
         pa.array(np.diff(np.append(first, len(pair))), pa.int32())], ["a", "b", "words"])
    bits = np.bitwise_or.reduceat(bits, word) if len(word) else bits
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), _lists(docs, len(docs)), _lists(pairs, len(pairs)),
         _lists(pa.array(place, pa.int32()), len(place)), _lists(pa.array(bits.view(np.int64)), len(bits))],
        ["block", "docs", "pairs", "places", "bits"])


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Rows of sorted columns that differ from the row before."""
    differs = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(columns[0])), bool), differs]))


def _bitmaps(block: pa.RecordBatch, row: int) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of one block, and of each stored word its pair's number, its place and its bits."""
    pairs = block.column("pairs")[row].values
    number = np.repeat(np.arange(len(pairs)), pairs.field("words").to_numpy())
    places, bits = (block.column(name)[row].values.to_numpy() for name in ("places", "bits"))
    return pairs, number, places, bits.view(np.uint64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and links of every pair in each block."""
    for batch in batches:
        for row in range(batch.num_rows):
            pairs, number, places, bits = _bitmaps(batch, row)
            if not len(pairs):
                continue
            word = _starts(number, places // _DIGITS)
            documents, links = np.zeros((2, len(pairs)), np.int64)
            np.add.at(documents, number[word], np.bitwise_count(np.bitwise_or.reduceat(bits, word)))
            np.add.at(links, number, np.bitwise_count(bits).astype(np.int64) << places % _DIGITS)
            yield pa.RecordBatch.from_arrays([pairs.field("a"), pairs.field("b"), pa.array(documents), pa.array(links)],
                                             ["a", "b", "documents", "links"])


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand the scores of all pairs of a block back to the documents that link them."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs = batch.column("docs")[row].values
            n_best, count_sum = np.zeros((2, len(docs)), np.int64)
            if batch.column("scores")[row].is_valid:
                _, number, places, bits = _bitmaps(batch, row)
                scores = batch.column("scores")[row].values
                documents = scores.field("documents").to_numpy()
                best = scores.field("best").to_numpy(zero_copy_only=False).astype(np.int64)
                word, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                slot = places[word] // _DIGITS * 64 + bit
                links = np.left_shift(1, places[word] % _DIGITS, dtype=np.int64)
                np.add.at(n_best, slot, best[number[word]] * links)
                np.add.at(count_sum, slot, documents[number[word]] * links)
            yield pa.RecordBatch.from_arrays([*docs.flatten(), pa.array(n_best), pa.array(count_sum)],
                                             [field.split()[0] for field in _SCORED.split(", ")])


def align_tokens(docs: DataFrame, folder: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Link the tokens of both tokenizers in all documents and score the pairs.

    Tokenizer A is ``BYTE_LEVEL_FILE`` and gets a blank before the text, B is
    ``PIECE_FILE``, which adds one itself; ``folder`` holds both and is by
    default the one that the environment variable ``TOKENIZER_DIR`` names.
    Strings of special tokens are plain text.

    Returns two tables.  The first has a row per row of ``docs``: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (pieces between offsets where
    both tokenizers end a token), ``n_links`` (pairs of tokens whose bytes
    overlap), ``groups_sha256`` (digest of the groups, '' without tokens),
    ``n_best`` (links whose pair is in as many documents as any of its A id)
    and ``count_sum`` (documents of the pair, summed over the links).  The
    second has a row per linked pair of ids: ``a``, ``b``, ``documents``,
    ``links`` and ``best``.

    NULL and empty texts, and texts whose tokens do not give back the same
    bytes, have no tokens and only zeros.  Every row counts as a document of
    its own, also if it repeats another or has no ``doc_id``.
    """
    spark, folder = docs.sparkSession, folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    models = spark.sparkContext.broadcast(files)  # a vocabulary is a few megabytes

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _pair(*models.value)
        for batch in batches:
            sizes = np.cumsum(np.nan_to_num(batch.column("size").to_numpy(zero_copy_only=False).astype(float)))
            start = 0
            while start < batch.num_rows:
                full = np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BLOCK_BYTES)
                end = min(max(int(full), start + 1), start + BLOCK_DOCS, batch.num_rows)
                rows = batch.slice(start, end - start)
                yield linked_block(tokenizers, rows.column("row")[0].as_py(), rows.column("doc_id").to_pylist(),
                                   rows.column("text").to_pylist())
                start = end

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                        F.col(text).alias("text"), F.octet_length(text).alias("size"))
    path = work_dir(spark, "token_links")
    texts.mapInArrow(link, _BLOCK).write.parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)

    counts = (blocks.select("pairs", "places", "bits").mapInArrow(_counted, _COUNTED).groupBy("a", "b")
              .agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    pairs = checkpointed(counts.join(highest, "a").select(
        "a", "b", "documents", "links", (F.col("documents") == F.col("highest")).alias("best")))
    scores = (blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
              .select("block", "at", "pair.a", "pair.b").join(pairs, ["a", "b"]).groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct("at", "documents", "best"))).alias("scores")))
    return blocks.join(scores, "block", "left").mapInArrow(_scored, _SCORED), pairs
