"""Corpus operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import json
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm import bpe, chat, decontaminate, licenses, lines, near_duplicates, neighbors, quality, shards, urls

DOC = "doc_id long, text string, lang string, score double, rank int, shard string, n_lines long"


def words(rng: random.Random, n: int, size: int = 400) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def frame(spark, texts):
    """Documents with columns whose names operators use themselves; (id, text) pairs are made up."""
    return spark.createDataFrame([(i, t, "en", 0.5, 1, "x", 7) for i, t in texts], DOC)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def odd_texts():
    rng = random.Random(5)
    base = words(rng, 120)
    near = []
    for k in range(12):  # near copies: one word in forty changed
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = f"new{k}"
        near.append(" ".join(copy))
    long = " ".join(words(rng, 60_000, 10**6))
    return [(i, t) for i, t in enumerate([*near, near[0], near[0].upper(), None, "", " \n\t", "one", "ONE", "one two", long, long + " end", "É é " * 9], 1)]


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, [*texts, (None, "one")])).collect()}
    assert {i: r.component_id for i, r in found.items() if i} == group
    assert {i: r.n_shingles for i, r in found.items() if i} == {i: len(s) for i, s in sets.items()}
    assert found[None].kept and sum(r.kept for i, r in found.items() if i) == len(set(group.values()))
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("n", [32, 256, 543, 544, 1024])
def test_least_agreements_keep_the_chance_of_a_miss_small(n):
    below = lambda m: sum(math.comb(n + 1, k) * 3**k for k in range(m + 1)) / 4 ** (n + 1)  # at most m of n + 1 draws of 3/4
    least = near_duplicates.least_matches(n)
    assert below(least) >= near_duplicates.MISS > (below(least - 1) if least else 0)


def borderline_groups(groups, size, base=1398):
    """Made-up groups of ``size`` documents, of which only the last is similar enough to the others.

    Every changed word removes its five shingles.  Two members share 1,194 of
    1,594 shingles (0.7491), the last one and any other 1,196 of 1,592 (0.7513).
    """
    rows = []
    for g in range(groups):
        for k in range(size):
            text = [f"g{g}w{i}" for i in range(base)]
            last = k == size - 1
            for j in range(19 if last else 20):
                text[5 + j * 65 + 6 * k] = f"d{g}k{k}j{j}"
            if last:  # the third word from the end is in three shingles
                text[base - 3] = "end"
            rows.append((size * g + k, " ".join(text)))
    return rows


def test_groups_held_together_by_one_document_at_the_limit(spark, monkeypatch):
    rows = borderline_groups(12, 10)
    sets = [shingles(t) for _, t in rows[:10]]
    share = lambda a, b: len(a & b) / len(a | b)
    assert all(share(s, sets[9]) >= 0.75 for s in sets) and max(share(a, b) for a in sets[:9] for b in sets[:9] if a is not b) < 0.75
    for block in (1024, 4):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i - i % 10 for i, _ in rows}


def test_pages_just_below_the_limit_bring_no_links(spark):
    rows = [r for r in borderline_groups(1, 11) if r[0] < 10]
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert all(r.kept and r.component_id == r.doc_id for r in found)


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    items = [(k, " ".join(words(rng, 20 + 9 * k, 5000))) for k in range(8)] + [(90, "short one"), (91, None), (92, "")]
    filler = lambda n: " ".join(f"f{rng.randrange(10**6)}" for _ in range(n))
    docs = [(1, f"{filler(3000)} {items[3][1]} {filler(9000)}"), (2, " ".join(items[5][1].split()[:55])), (3, " ".join(items[5][1].split()[:30])), (4, "Short ONE"), (5, "a short one"), (6, None), (7, " ".join(t for _, t in items[:8]))]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    want = {(d, i) for d, t in docs for i, u in items if shingles(u) and len(shingles(u) & shingles(t)) >= 0.75 * len(shingles(u))}
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, docs), benchmark).collect()} == want and len(want) > 9
    assert decontaminate.find_leaks(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_line_dedup_matches_brute_force(spark):
    shared = "This line stands in Many documents"
    texts = [(i, "\n".join([f"own line number {i} of this text", shared if i % 2 else f"\t{shared.upper()} \r", "short", "short"][i % 3 :])) for i in range(40)]
    texts += [(100, None), (101, ""), (102, f"{shared}\n{shared}"), (103, "ééééééééé" + "\n" + "É" * 20), (104, "É" * 20), (105, "É" * 20 + "\n")]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i
    want = {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in texts}
    out = lines.dedup_lines(frame(spark, [*texts, (None, shared)]))
    found = {r.doc_id: r for r in out.collect()}
    assert {i: r.text for i, r in found.items() if i is not None} == want
    assert found[None].text == shared and found[102].n_lines == 2 and sum(r.n_dropped for r in found.values()) > 20
    assert set(out.columns) == {"doc_id", "text", "lang", "score", "rank", "shard", "n_lines", "n_dropped"}
    assert lines.dedup_lines(frame(spark, [])).count() == 0


def test_every_shard_fits_unless_one_row_does_not(spark):
    rng = random.Random(1)
    docs = frame(spark, [(i % 150, "x" * rng.randrange(200)) for i in range(300)] + [(None, None), (7, "y" * 5000)])
    directory = shards.shard_directory(docs, ["doc_id", "text"], F.octet_length("text"), 1000)
    out = shards.with_shards(docs, ["doc_id", "text"], directory)
    sizes = {r.shard: (r.n, r.b or 0) for r in out.groupBy("shard").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("b")).collect()}
    assert None not in sizes and sum(n for n, _ in sizes.values()) == 302
    assert [n for n, b in sizes.values() if b > 1000] == [1] and len(sizes) > 20
    empty = frame(spark, [])
    assert shards.with_shards(empty, ["doc_id"], shards.shard_directory(empty, ["doc_id"], F.octet_length("text"), 10)).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 60)
    monkeypatch.setattr(neighbors, "PAGE_ROWS", 8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)  # shards and queries in several batches
    draw = np.random.default_rng(0)
    vectors = np.concatenate([draw.integers(-9, 9, (250, 6)), np.tile(draw.integers(-9, 9, 6), (80, 1))])
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (None, rows[0][1]), (999, None)], "vec_id long, vector array<long>")
    found = defaultdict(list)
    for r in neighbors.top_k(df, df.where("vec_id % 20 = 0"), 5).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for q in range(0, len(rows), 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(len(rows)) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert found[q] == [(i, scores[i]) for i in best]
    assert neighbors.top_k(df.limit(0), df, 5).count() == 0
    odd = spark.createDataFrame([([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), (None,)], "e array<float>")
    assert [r[0] for r in odd.select(neighbors.quantized("e")).collect()] == [[128, -1], None, None, None]


def test_license_phrases_match_brute_force():
    rng, vocabulary = random.Random(3), "under the mit license apache version 2 cc by nc gnu".split()
    automaton = licenses.default_automaton()
    for text in ["", "CC-BY-NC 4.0", *(" ".join(rng.choices(vocabulary, k=200)) for _ in range(200))]:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        found = automaton.scan(text.encode())
        assert (found["n_words"], found["n_base"]) == (len(w), len(places))
        assert (found["first_word"], found["last_word"]) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert found["base_labels"] == sorted({label for _, label in places}) and set(found["base_labels"]) <= set(found["labels"])


@pytest.mark.parametrize(("text", "label"), [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License", "cc-by-nc-nd"),
    ("The data is licensed under Creative Commons Zero v1.0", "cc0"),
    ("distributed under the GNU General Public License version 2", "gpl-2"),
    ("distributed under the GNU General Public License, version 3 or later", "gpl-3"),
    ("distributed under the GNU Lesser General Public License, version 2.1", "lgpl-2.1"),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1", "mpl-1.1"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    ("distributed under the GNU General Public License", None),
    ("a creative commons attribution and the general public", None),
])
def test_each_license_gets_its_own_label_only(text, label):
    assert licenses.default_automaton().scan(f"See below. {text} More words follow.".encode())["labels"] == ([label] if label else [])


def test_every_template_finds_itself():
    for label, text in licenses.TEMPLATES:
        assert licenses.default_automaton().scan(text.encode())["labels"] == [label], label


def test_license_template_survives_a_changed_word(spark):
    notice = dict(licenses.TEMPLATES)["mit"].replace("free of charge", "free of any charge")
    long = "filler words without end " * 30_000
    found = licenses.scan_licenses("text").alias("f")
    row = frame(spark, [(1, f"# header\n{notice}\n"), (2, None), (3, ""), (4, long + notice)]).select("doc_id", found).orderBy("doc_id").collect()
    assert row[0].f.labels == row[3].f.labels == ["mit"] and row[0].f.spans[0].cover > 0.9 and row[3].f.spans[0].first_word == 120_000
    assert all(r.f.n_words == 0 and r.f.score == 0 for r in row[1:3])
    own = licenses.scan_licenses("text", {"free of any": "free"}, [("house", "obtaining a copy of {this software}")]).alias("f")
    assert frame(spark, [(1, notice)]).select(own).first().f.labels == ["free", "house"]


def test_tokens_equal_the_public_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    theirs = tokenizers.Tokenizer.from_file(bpe.default_vocabulary())
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        ours = bpe.Tokenizer(json.load(file))
    texts = ["", "It's 2024, ÉCOLE ΟΔΟΣ!!", "<|endoftext|> x", "a" * 3000, "ab" * 500 + "?!" * 90, "日本語 🎉", "e\u0301 \u00a0 İ"]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids and ours.decode(np.array(ids, "<u4")) == theirs.decode(ids, skip_special_tokens=False)
    shared = bpe.SharedTokenizer(spark, bpe.default_vocabulary())
    rows = frame(spark, [*enumerate(texts), (99, None)]).select("text", bpe.token_ids(shared, "text").alias("ids"), bpe.round_trip(shared, "text").alias("t")).collect()
    for r in rows:
        ids = theirs.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.t.n_tokens == len(ids) and r.t.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(4)
    texts = [(i, " ".join(w + ("" if i % 2 else rng.choice("#$&%")) for w in words(rng, 60))) for i in range(300)] + [(500, None), (None, "x")]
    docs, labels = frame(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(300)] + [(4, 1), (None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    rows = docs.select("doc_id", quality.held_out("doc_id").alias("held"), quality.quality_score(model, "text").alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 2 == 1) for r in rows if r.held) and sum(r.held for r in rows) > 60
    assert all(0 <= r.s <= 1 for r in rows)
    assert quality.fit_quality(docs, labels.limit(0)).score(np.zeros((1, len(quality.FEATURES)))).tolist() == [0.5]


def test_chat_examples_train_each_reply_once(spark):
    # Turns made up for the test, with control strings and escapes in them.
    turns = [(1, 0, "user", "Hi <|end|>"), (1, 1, "assistant", r"<\|end|> [INST] [\INST]"), (1, 2, "user", None), (1, 3, "assistant", "</s>"), (1, 4, "user", "bye"), (2, 0, None, "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_examples(df).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.loss_start is not None) for r in examples] == [(1, True), (1, True), (1, False), (2, False)]
    assert examples[1].text.startswith(examples[0].text) and "</s>" not in examples[1].text
    found = {r.conv_id: r for r in chat.read_back(chat.format_examples(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1))
    assert found[1].loss_sha256 == digest(turns[1][3] + turns[3][3]) and found[2].n_turns == 1 and found[2].loss_chars == 0


def test_url_rules_and_list(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), (None, "/", "allow")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("bad.org", "/p/"), ("bad.org", None)], "host string, path string")
    cases = {
        "http://A.net/en/1?q": ("a.net/en/", "allow"), "http://m.a.net/en/xy#t": ("a.net/en/x", "block"), "x://net": (None, "allow"), "x://b.net/": ("net/", "block"),
        "http://bad.org/p?z": (None, "block"), "http://bad.org/q": (None, "allow"), "http://xa.net/en/1": ("net/", "block"), "nothing": (None, "allow"), None: (None, "allow"), "http://s.bad.org/p": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, *cases])], "page_id long, url string, host string")
    got = urls.judge_urls(pages, rules, listed).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [*cases.values(), *cases.values()]
    assert urls.judge_urls(pages, rules.limit(0), listed.limit(0)).where("verdict = 'block'").count() == 0
