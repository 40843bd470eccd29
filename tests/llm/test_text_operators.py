"""Text operators against plain-Python statements of their rules, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from changelake.llm import byte_bpe, licenses, mixing, quality, sharding, simhash, toxicity
from corpus_pipeline import encode_tokens

SCHEMA = "doc_id long, text string, lang string, source string, size string, place string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies, exact copies, repeated rows, blanks, NULLs, one long text."""
    rng = random.Random(7)
    vocabulary = ["alpha", "Beta", "gamma", "délta", "x*", "||", "of", "the", "ß", "日本"]
    text = lambda n: rng.choice([" ", "\n", "\t "]).join(rng.choice(vocabulary) for _ in range(n))
    base = text(400)
    texts = [text(rng.randint(0, 120)) for _ in range(60)] + [base] * 4
    texts += [base + " " + text(1) for _ in range(20)] + [None, "", " \n", "one", "a b\na b\n", text(40_000)]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), "1", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], rows[3], (None, base, None, "a", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups_match_all_pairs(docs, empty):
    def plain(text):
        found = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: plain(r.text) for r in rows if r.doc_id is not None}
    root = {i: i for i in prints}
    for _ in root:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is not None:
            assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], root[row.doc_id])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({*root.values(), None})
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    """Made-up rows: unlike texts under one id or none, beside copies of some of them."""
    rng = random.Random(5)
    a, b, c, d = (" ".join(rng.choices("abcdefghijklmnop", k=80)) for _ in range(4))
    rows = [(1, a), (1, b), (2, b), (2, c), (2, c), (None, d), (None, a), (3, None), (4, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, kept.collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, a), (1, b), (2, c), (None, d), (None, a), (3, None)])


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_fingerprints_stay_connected(spark, distance):
    centre = 0x0123456789ABCDEF
    near = {centre} | {centre ^ (1 << a) ^ (1 << b) for a in range(0, 12) for b in range(0, 40, 3)}
    table = spark.createDataFrame([(n,) for n in near], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(table, distance).collect()]
    reach = {n: n for n in near}

    def find(n):
        while reach[n] != n:
            n = reach[n]
        return n

    for a, b in links:
        reach[max(find(a), find(b))] = min(find(a), find(b))
    for a in near:
        for b in near:
            if (a ^ b).bit_count() <= distance:
                assert find(a) == find(b)
    assert all((a ^ b).bit_count() <= 2 for a, b in links)


def test_bpe_tree_equals_encoding_in_one_piece(spark, docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(path, "rb") as file:
        codec = byte_bpe.ByteBpe(file.read())
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 10)
    rng = random.Random(1)
    pieces = ["a", "the", " ", "  ", "\n", "'", "'re", "re", "12", "é", "日本", "😀", " ", "\x1c", "...", "x" * 30]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 50)))
        tokens = codec.encode(text)
        assert tokens.tolist() == codec._codec.encode_ordinary(text)
        assert codec.decode(tokens) == text.encode()
    monkeypatch.undo()
    columns = byte_bpe.BpeColumns(spark, path)
    for row in docs.select("text", columns.encode("text").alias("ids")).select(
            "text", columns.decode("ids").alias("back")).collect():
        assert bytes(row.back) == (row.text or "").encode()


def test_quality_measurements_and_ablation(docs, empty):
    def plain(text):
        found = words(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines), len(lines) - len(set(lines)), len(covered))

    texts = {r.doc_id: r.text for r in docs.collect()}
    ledger = quality.rule_ledger(docs)
    rows = ledger.collect()
    for row in rows:
        assert tuple(row[m] for m in quality._MEASURES) == plain(texts[row.doc_id])
    names = quality.POLICIES["v1"]
    alone = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(ledger, names).collect()}
    for i, rule in enumerate(quality.RULES):
        assert alone[rule.name] == (sum(r.failures >> i & 1 for r in rows), sum(r.failures == 1 << i for r in rows))
    kept = quality.kept_documents(docs, names)
    assert kept.columns == docs.columns and kept.count() == sum(r.failures == 0 for r in rows)
    assert quality.rule_ledger(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len(words(row.text))
    weights = dict(zip(["a", "b", None], [5, 2, 1]))
    targets, free, total = {}, set(weights), sum(sizes.values())
    while free:
        share = (total - sum(targets.values())) / sum(weights[s] for s in free)
        over = {s for s in free if share * weights[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] if over else share * weights[s] for s in over or free}
        free -= over or free
    taken = Counter()
    for row in rows:
        assert row.target == pytest.approx(targets[row.source]) and 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
    for source, target in targets.items():
        largest = max(r.size for r in rows if r.source == source)
        assert abs(taken[source] - target) <= largest
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_shards_carry_the_mixture(docs, empty):
    rows = sharding.interleaved_shards(docs, 5).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert sharding.interleaved_shards(empty).count() == 0


def test_automaton_matches_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[:], i
            for j, y in enumerate(b, 1):
                row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
        return row[-1]

    terms = [toxicity.Term("abcab"), toxicity.Term("abc"), toxicity.Term("cabb", True), toxicity.Term("aabbcc")]
    automaton, rng = toxicity.TermAutomaton(terms), random.Random(3)
    for _ in range(5000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 8)))
        found = automaton.matches(word)[1].tolist()
        near = [(distance(word, t.text), i) for i, t in enumerate(terms) if not t.stem]
        near = [(d, i) for d, i in near if d == 0 or d == 1 and len(terms[i].text) >= toxicity.FUZZY_LENGTH]
        want = [2 * min(near)[1] + min(near)[0]] if near else [4] if word.startswith("cabb") else []
        assert found == want


def test_toxicity_is_learned_and_quotes_count_less(spark, empty):
    """Made-up words stand for insults."""
    rng = random.Random(5)
    filler = lambda: " ".join(f"w{rng.randint(0, 400)}" for _ in range(30))
    rows = [(i, filler() + (" you grumblefink" if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert toxicity.Term("grumblefink") in model.terms
    probes = ["A Grumblefink!", "a grumblfink", 'they said "grumblefink" once', "w1 w2", None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(probes)], "i int, text string")
    scores = [r.s for r in table.select("i", model.score(toxicity.find_terms("text", model.terms)).alias("s"))
              .orderBy("i").collect()]
    assert [s >= 0.5 for s in scores] == [True, True, False, False, False, False]
    assert toxicity.learn_toxicity(empty, labels).terms == ()


def test_only_copies_are_left_out_of_training(spark):
    """Unlike texts of the same few words stay; most copies with one changed word go."""
    rng = random.Random(6)
    texts = [[f"w{rng.randint(0, 300)}" for _ in range(60)] for _ in range(3000)]
    copies = [[*texts[0][:i], "changed", *texts[0][i + 1:]] for i in range(60)]
    rows = [(i, " ".join(words), 1.0) for i, words in enumerate(texts + copies)] + [(-1, None, 1.0), (-2, "", 1.0)]
    left = {r.id for r in toxicity.without_copies(spark.createDataFrame(rows, "id long, text string, toxic double")).collect()}
    assert set(range(3000)) <= left and len([i for i in left if i >= 3000]) < 15


def test_license_notices_are_found_whole(spark, empty):
    texts = ["x y z released under the MIT license, w", "This work is licensed under the GNU General Public "
             "License, version 3.", "under the license", None, "", "a " * 5000 + "Licensed under CC BY-NC 4.0. b"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found == {(0, "MIT"), (1, "GPL-3.0"), (5, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(empty).count() == 0


def test_all_licenses_of_a_document_are_found(spark):
    gnu = "This work is licensed under the GNU General Public License, version {}."
    texts = [gnu.format(2) + " Some files differ. " + gnu.format(3), gnu.format(2),
             gnu.format(3) + " Or: licensed under the GNU Lesser General Public License, version 3."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found == {(0, "GPL-2.0"), (0, "GPL-3.0"), (1, "GPL-2.0"), (2, "GPL-3.0"), (2, "LGPL-3.0")}


def test_usual_license_wordings_are_found(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
           "that the following conditions are met:\n * 1. Redistributions of source code must retain the above copyright\n"
           " * notice, this list of conditions and the following disclaimer.\n * 2. Redistributions in binary form must "
           "reproduce the above copyright\n * notice, this list of conditions and the following disclaimer in the\n * "
           "documentation and/or other materials provided with the distribution.\n")
    grant = ("# Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as "
             "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any "
             "later version.")
    wordings = [
        ("This project is licensed under the MIT License - see LICENSE.", {"MIT"}),
        (grant.format("General Public License"), {"GPL-3.0"}),
        (grant.format("Lesser General Public License"), {"LGPL-3.0"}),
        (grant.format("Affero General Public License"), {"AGPL-3.0"}),
        (bsd + " * THIS SOFTWARE IS PROVIDED BY THE AUTHOR", {"BSD-2-Clause"}),
        (bsd + " * 3. Neither the name of the University nor the names of its contributors\n * may be used to endorse or "
         "promote products derived from this software\n * without specific prior written permission.\n * THIS SOFTWARE IS "
         "PROVIDED BY THE REGENTS", {"BSD-3-Clause"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause\nint x;",
         {"GPL-2.0", "BSD-3-Clause"}),
        ("Text under CC BY-NC-SA 4.0", {"CC-BY-NC-SA-4.0"}),
        ("the license of the public and the general version", set()),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(wordings)], "doc_id long, text string")
    found = {i: set() for i in range(len(wordings))}
    for row in licenses.find_licenses(docs).collect():
        found[row.doc_id].add(row.license)
    assert found == {i: wanted for i, (_, wanted) in enumerate(wordings)}


def test_misspellings_match_beside_learned_stems(spark):
    """Made-up words stand for insults, some of them plural or misspelled on purpose."""
    forms = ["grumblefink"] * 6 + ["grumblefinks", "grumblefinkish", "grumblefonk", "grumblfink"]
    rows = [(i, f"w{i % 97} w{i % 89} " + (forms[i // 4 % 10] if i % 4 == 0 else "x"), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert any(term.stem for term in model.terms)
    probe = spark.createDataFrame([("you gumblefink",)], "text string")
    assert probe.select(model.score(toxicity.find_terms("text", model.terms))).first()[0] >= 0.5


def test_lexicon_holds_short_words_all_scripts_and_many_terms(spark):
    """Made-up words stand for insults."""
    insults = ["zog", "뷁쉙", "ゞヾ々", *(f"{a}{b}{a}ump{b}" for a in "bcdfghjklmnpqrstvwxz" for b in "aeiouybcdfghkl")]
    rows = [(i, f"w{i} {insults[i // 2 % len(insults)] if i % 2 else 'v' + str(i)}", i % 2) for i in range(40 * len(insults))]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    probes = spark.createDataFrame([(f"you {w}。",) for w in insults], "text string")
    scores = [r[0] for r in probes.select(model.score(toxicity.find_terms("text", model.terms))).collect()]
    assert len(insults) > 256 and min(scores) >= 0.5


@pytest.mark.parametrize("text, quoted", [
    ("“Hello,” he said. You zog, don’t go.", False), ("“Hello,” he said. You zog, “go.”", False),
    ("He’s called a “zog” here", True), ("“You zog, don’t go,” he said", True), ("„Du zog“, sagte er", True),
    ("“You zog, don’t go", False), ('"a" zog "b"', False), ("‘You zog’s friend’", True)])
def test_only_open_quotations_count(text, quoted):
    """Made-up lines; zog stands for an insult."""
    start = text.index("zog")
    assert toxicity._is_quoted(text, start, start + 3) == quoted


def test_near_duplicates_broadcast_no_table_that_grows(docs, capsys):
    near_duplicates = simhash.near_duplicate_groups(docs)
    simhash.fingerprint_links(near_duplicates.select(F.hash("doc_id").cast("long").alias("fingerprint"))).explain()
    near_duplicates.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_checked_tokens_equal_plain_ones(spark, docs):
    columns = byte_bpe.BpeColumns(spark)
    checked = docs.select("text", columns.encode_checked("text").alias("checked")).select("text", "checked.*")
    plain = docs.select("text", columns.encode("text").alias("token_ids"), F.lit(True).alias("restores_text"))
    assert sorted(map(repr, checked.collect())) == sorted(map(repr, plain.collect()))


def test_token_stage_runs_in_one_python_worker(spark, docs, capsys):
    rows = docs.withColumns({"source": F.lit("s"), "lang": F.lit("en")})
    encode_tokens(spark, rows, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
