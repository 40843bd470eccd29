"""Byte-level BPE encoding and decoding by tree reduction.

A long text is cut in the middle, both halves are encoded on their own, and
the two token lists are joined: a window around the cut is re-encoded and
grows until both its ends lie where no token can cross, so that all tokens
outside it are final.  Decoding joins the bytes of halves up the same tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabularies: each match is encoded by itself.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Longest text, in characters, that is encoded in one piece.
LEAF_CHARS = 16_384

#: A blank after a non-blank always starts a match of the split pattern, and
#: no match reaches over it, so the tokens on both sides are independent.
_FIRM = re.compile(r"(?<=\S)[ \n]")


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes):
        ranked = {base64.b64decode(token): int(rank)
                  for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self._codec = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranked,
                                        special_tokens={})
        self._bytes = [b""] * (max(ranked.values()) + 1)
        for token, rank in ranked.items():
            self._bytes[rank] = token
        self._sizes = np.array([len(token) for token in self._bytes])

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF_CHARS:
            return self._codec.encode_to_numpy(text, disallowed_special=())
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach, start = 32, 0
        while reach < cut and not start:
            reach *= 2
            begin = max(cut - reach, 0)
            start = max((m.start() for m in _FIRM.finditer(text, begin, cut)), default=0)
        firm = _FIRM.search(text, cut)
        end = firm.start() if firm else len(text)
        window = self._codec.encode_to_numpy(text[start:end], disallowed_special=())
        kept = len(left) - self._tokens_in(left[::-1], text[start:cut])
        return np.concatenate([left[:kept], window, right[self._tokens_in(right, text[cut:end]):]])

    def _tokens_in(self, tokens: np.ndarray, text: str) -> int:
        """How many of the first tokens make up ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self._sizes[tokens[:size]]), size)) + 1 if size else 0

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= LEAF_CHARS:
            return b"".join([self._bytes[token] for token in tokens.tolist()])
        cut = len(tokens) // 2
        return self.decode(tokens[:cut]) + self.decode(tokens[cut:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def _as_lists(encoded: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint32), *encoded]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, values)


class BpeColumns:
    """Column functions over one rank file.

    The file, by default ``RANK_FILE`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names, is read once where the job is planned and
    sent to the executors; a vocabulary is a few megabytes at most.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: str | Column) -> Column:
        """Token ids of the whole text; NULL counts as an empty text."""
        ranks = self._ranks

        @F.arrow_udf("array<int>")
        def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value)
            for texts in batches:
                yield _as_lists([codec.encode(t.as_py() or "") for t in texts])

        return of_batches(text)

    def encode_checked(self, text: str | Column) -> Column:
        """``struct<token_ids, restores_text>``: the token ids of the whole text,
        and whether they decode to it; NULL counts as an empty text.

        One Python worker does both, so only one per core holds the vocabulary
        and a batch of texts, and the ids need not be sent to a second one.
        """
        ranks = self._ranks

        @F.arrow_udf("struct<token_ids: array<int>, restores_text: boolean>")
        def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value)
            for texts in batches:
                encoded, restored = [], []
                for text in texts:
                    text = text.as_py() or ""
                    encoded.append(codec.encode(text))
                    restored.append(codec.decode(encoded[-1]) == text.encode())
                yield pa.StructArray.from_arrays([_as_lists(encoded), pa.array(restored, pa.bool_())],
                                                 ["token_ids", "restores_text"])

        return of_batches(text)

    def decode(self, tokens: str | Column) -> Column:
        """The bytes that the token ids stand for; NULL gives no bytes."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value)
            for lists in batches:
                yield pa.array([codec.decode(t.values.to_numpy()) if t.is_valid else b""
                                for t in lists], pa.binary())

        return of_batches(tokens)
