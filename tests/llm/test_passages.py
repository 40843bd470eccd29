"""Repeated passages against a plain comparison of all windows."""

import random
import re

import pytest

from changelake.llm import passages

SCHEMA = "doc_id long, text string, parts string, bucket string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _kept(rows, window):
    """What every row keeps, by comparing each window with all documents."""
    first = {}
    for doc_id, text in rows:
        found = _words(text)
        for i in range(len(found) - window + 1):
            key = tuple(found[i:i + window])
            if doc_id is not None:
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, text in rows:
        found = _words(text)
        gone = set()
        for i in range(len(found) - window + 1):
            if doc_id is not None and first[tuple(found[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return sorted(out, key=str)


def _rows():
    """Made-up texts: shared passages of all lengths, copies, repeated ids, blanks, a long text."""
    rng = random.Random(3)
    text = lambda n, v=400: [f"w{rng.randrange(v)}é" for _ in range(n)]
    shared = [text(n) for n in (12, 13, 14, 30, 60)]
    rows = []
    for i in range(150):
        parts = [text(rng.randint(0, 40)), rng.choice(shared), text(rng.randint(0, 20)), rng.choice(shared)]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(sum(parts, []))))
    rows += [(200 + i, rows[5][1]) for i in range(30)]
    rows += [(7, rows[9][1]), (7, rows[7][1]), (None, rows[5][1]), (None, None), (300, None), (301, " \n"), (302, "one")]
    rows += [(303, "same " * 300), (304, "same " * 13), (305, "same " * 12), (-4, rows[3][1]),
             (306, " ".join(text(30_000) + shared[1]))]
    return rows


@pytest.mark.parametrize("window,piece", [(13, 500_000), (13, 300), (4, 500_000), (50, 2000)])
def test_kept_words_match_brute_force(spark, monkeypatch, window, piece):
    monkeypatch.setattr(passages, "PIECE_WORDS", piece)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 50_000)
    rows = _rows()
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)
    got = passages.without_repeated_passages(table, window).collect()
    assert sorted((tuple(r) for r in got), key=str) == _kept(rows, window)


def test_empty_table(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lengths_at_most_double():
    assert passages.part_lengths(13) == [7, 13]
    for window in range(2, 200):
        lengths = passages.part_lengths(window)
        assert lengths[-1] == window and all(b <= 2 * a for a, b in zip(lengths, lengths[1:]))
