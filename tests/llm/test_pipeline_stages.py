"""The corpus pipeline's stages on a small made-up corpus that includes odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def junk(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("#$%&") * rng.randrange(1, 9) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Landed tables: documents 0 to 199 are prose or, if odd, junk, with their labels; the others each test a case."""
    rng, root = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: (junk if i % 2 else prose)(rng, 60) for i in range(200)}
    notice, item = "This notice stands in many of the documents", prose(rng, 40)
    base = prose(rng, 300)
    texts |= {300: f"{prose(rng, 80)}\n{notice}", 301: f"{notice}\n{prose(rng, 80)}", 302: f"{prose(rng, 80)}\n {notice.upper()} "}
    texts |= {310: base, 311: base, 312: base.replace(" ", " new ", 1), 320: f"{prose(rng, 200)} {item} {prose(rng, 200)}"}
    texts |= {330: prose(rng, 30_000), 331: "É " + prose(rng, 60)}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_decides_on_what_the_one_before_kept(spark, folder):
    docs, kept, texts = spark.read.parquet(f"{folder}/documents.parquet"), {}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        rows = docs.collect()
        kept[name], texts[name] = {r.doc_id for r in rows}, {r.doc_id: r for r in rows}
        assert len(rows) == len(kept[name]) and docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    quality, lines, near, leaks, tokens = kept.values()
    assert not {i for i in quality if i < 200 and i % 2} and set(range(0, 200, 2)) | {300, 310, 330, 331} <= quality
    assert lines == quality and [("notice" in texts["line dedup"][i].text.lower()) for i in (300, 301, 302)] == [False, False, True]
    assert all(r.n_chars == len(r.text) for r in texts["line dedup"].values())
    assert near == lines - {311, 312} and leaks == near - {320} and tokens == leaks
    assert all(r.token_ids for r in texts["token encoding"].values())


@pytest.mark.parametrize("name", STAGES)
def test_odd_and_missing_rows(spark, folder, name):
    text = prose(random.Random(1), 80)
    rows = [(None, text, None, None, None), (1, None, "en", "x", 0), (2, "", "en", "x", 0), (3, " \n", "en", "x", 2), (4, text, "en", "x", 5), (4, text, "en", "x", 5)]
    odd = spark.createDataFrame(rows, DOCUMENT)
    out = STAGES[name](spark, odd, folder)
    ids = [r.doc_id for r in out.collect()]
    assert set(ids) <= {None, 1, 2, 3, 4} and (name == "quality classifier" or ids.count(4) == 2 and len(ids) == 6)
    assert STAGES[name](spark, odd.limit(0), folder).count() == 0


def test_the_whole_pipeline_stores_its_result(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.inputFiles() and {"doc_id", "token_ids"} <= set(out.columns) and out.count() > 100
