"""Token links against a plain walk over both lists of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from changelake.llm import alignment

SCHEMA = "doc_id long, text string, size string, block string"


def _texts():
    """Made-up texts: several scripts, runs of blanks, special strings, long and odd ones."""
    rng = random.Random(2)
    vocabulary = ["the", "tokenizer", "naïve", "日本語", "Straße", "don't", "1234", "<|endoftext|>", "</s>", "  ", "\n", "\t", "😀",
                  "a" * 40, "antidisestablishmentarianism"]
    texts = [rng.choice(["", " "]).join(rng.choice(vocabulary) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return texts + texts[:5] + [None, "", " ", "ﬁ ligature", "the " * 5000, "<unk>", "x▁y", "é"]


def _plain(texts):
    """Per text: A ids, B ids, groups and links, by looking at every pair of tokens in reach."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    letters = alignment._byte_letters()
    out = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                  for i in ids[1]])
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            out.append(([], [], [], []))
            continue
        spans = []
        for side in parts:
            ends = [sum(map(len, side[:i + 1])) for i in range(len(side))] if len(side) < 2000 else None
            if ends is None:
                ends, total = [], 0
                for p in side:
                    total += len(p)
                    ends.append(total)
            spans.append([(e - len(p), e) for p, e in zip(side, ends)])
        links, j = [], 0
        for i, (start, end) in enumerate(spans[0]):
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][0] < end:
                links.append((ids[0][i], ids[1][k]))
                k += 1
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, before = [], 0
        for end in common:
            pick = lambda s: ",".join(str(ids[s][i]) for i, (x, y) in enumerate(spans[s]) if before <= x and y <= end)
            groups.append(f"{pick(0)}|{pick(1)}" if len(common) < 2000 else None)
            before = end
        out.append((*ids, groups, links))
    return out


@pytest.mark.parametrize("block_bytes", [2 * 2 ** 20, 2000])
def test_links_match_plain_walk(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    texts = _texts()
    want = _plain(texts)
    documents, links = Counter(), Counter()
    for *_, linked in want:
        documents.update(set(linked))
        links.update(linked)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    table = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    docs, pairs = alignment.align_tokens(table)
    assert {(r.a, r.b): (r.documents, r.links, r.best) for r in pairs.collect()} == {
        p: (n, links[p], n == highest[p[0]]) for p, n in documents.items()}
    got = {r.doc_id: r for r in docs.collect()}
    assert len(got) == len(texts)
    for i, (a, b, groups, linked) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(linked)), texts[i]
        assert r.n_best == sum(documents[p] == highest[p[0]] for p in linked)
        assert r.count_sum == sum(documents[p] for p in linked)
        if None not in groups:
            assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_odd_rows(spark):
    docs, pairs = alignment.align_tokens(spark.createDataFrame([], SCHEMA))
    assert docs.count() == 0 and pairs.count() == 0
    docs, _ = alignment.align_tokens(spark.createDataFrame([(None, "hi", "", ""), (None, "hi", "", ""), (1, None, "", "")], SCHEMA))
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in docs.collect()) == [(0, 1, 2), (0, 1, 2), (1, 0, 0)]
