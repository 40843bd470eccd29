"""Chats, web archives and vectors: exact round trips and brute force."""

import hashlib
import math

import numpy as np
import pytest

from changelake.llm import chat, embeddings, warc
from changelake.llm.components import connected_components
from changelake.session import work_dir


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 500 + i) for i in range(50)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {500 + i: 500 for i in range(50)}


def test_chats_come_back_unchanged(spark):
    """Made-up turns that look like the template's own marks."""
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> [\\\\INST] </s"), (1, 2, "a [/INST]", "<"),
            (2, 0, None, None), (2, 1, "assistant", "x\n" * 1000), (2, 1, "assistant", "x\n" * 1000), (None, None, "user", "hi")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for row in chat.format_conversations(table).collect():
        source = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == source
        assert sum(run.chars for run in row.loss_mask) == len(row.formatted)
    formatted = chat.format_conversations(table)
    learned = {r.conv_id: r.texts for r in formatted.select("conv_id", chat.text_under_mask(
        formatted.formatted, formatted.loss_mask).alias("texts")).collect()}
    assert learned == {1: ["<\\/s> [\\\\INST] </s"], 2: ["x\n" * 1000] * 2, None: []}
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert all(digests[c].loss_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest() and
               digests[c].loss_chars == len("".join(texts)) for c, texts in learned.items())
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0


def test_archives_are_converted_and_read_back(spark):
    """One made-up archive per version; payloads that contain separators."""
    payloads = {1: b"<p>\r\n\r\nWARC/1.1", 2: b"", 3: b"<p>\r\n\r\nWARC/1.1", 4: "é\n".encode() * 5000}

    def archive(version, numbers):
        extra = b" 200 - - 0 f" if version == 2 else b""
        block = b"%d 0 x\nURL\n" % version
        out = b"filedesc://f 0.0.0.0 20240102030405 text/plain%s %d\n%s\n" % (extra, len(block), block)
        for n in numbers:
            body = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\nX-Record-Id: %d\r\n\r\n%s" % (len(payloads[n]), n, payloads[n])
            out += b"http://e.example/ 0.0.0.0 20240102030405 text/html%s %d\n%s\n" % (extra, len(body), body)
        return out

    files = spark.createDataFrame([(archive(1, [3, 4]),), (archive(2, [1, 2]),), (None,)], "content binary")
    folder = work_dir(spark, "warc-test")
    warc.write_archives(warc.convert_archives(files), folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {n: (r.record_type, r.refers_to, r.payload_bytes) for n, r in rows.items()} == {
        n: ("revisit", 1, len(p)) if n == 3 else ("response", None, len(p)) for n, p in payloads.items()}
    assert all(rows[n].payload_digest == warc.payload_digest(p) for n, p in payloads.items())
    assert rows[1].date == "2024-01-02T03:04:05Z"


@pytest.mark.parametrize("chunk", [50, 2000])
def test_vector_links_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(embeddings, "CHUNK", chunk)
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 20)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 16))
    points = np.concatenate([points, points[:60] + rng.normal(size=(60, 16)) * 0.1, np.repeat(points[:1], 80, 0)])
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(points.tolist() + odd)], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    want = linked.sum(1) - 1
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    found = np.array([got[i].n_links for i in range(len(points))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert all((got[len(points) + i].n_links, got[len(points) + i].component_id) == (0, len(points) + i) for i in range(5))
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0
