"""The corpus jobs and the whole pipeline over small tables on disk. All rows are made up."""

import hashlib
import random
import zlib

import brute
import corpus_pipeline
import numpy as np
import pytest

from folio.llm import jobs

WORDS = {"en": "the of and water stone house with green ship under that was again morning".split(),
         "fr": "le la des maison verte avec bateau était encore matin où sous très été".split()}
CLASHING = ["score", "lang_pred", "kept_text", "mix", "row", "at", "shard"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    prose = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    passage = prose("en", 30)
    rows = [(prose(lang, rng.randint(60, 200)), lang) for lang in ("en", "fr") for _ in range(40)]
    rows += [(rows[0][0], "en"), (rows[1][0], "en"), (f"{prose('en', 40)} {passage}", "en"), (None, "en"), ("", None), ("12 34 %", "fr"), ("é", None)]
    docs = [(i, text, lang, ("north", "south", None, "east")[i % 4], len(text or ""), *["x"] * len(CLASHING)) for i, (text, lang) in enumerate(rows)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(docs, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "never seen anywhere")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, None, text) for i, text, *_ in docs]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(i, [rng.gauss(0, 1) * (k + 1) for k in range(3)]) for i in range(50)] + [(90, None), (91, [1.0, None, 2.0]), (92, [1.0, float("nan"), 2.0]), (93, [1.0, float("-inf"), 2.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, docs


def targets(sizes):
    """Each source's share by plain arithmetic: weights 3, 1, 2 in order of the names, null last."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    left, share = 1.5 * sum(sizes.values()), {}
    while True:
        free = [n for n in names if n not in share]
        over = [n for n in free if left * weights[n] / sum(weights[m] for m in free) > 2 * sizes[n]]
        if not over:
            return share | {n: left * weights[n] / sum(weights[m] for m in free) for n in free}
        share |= {n: 2.0 * sizes[n] for n in over}
        left = 1.5 * sum(sizes.values()) - sum(share.values())


def test_mixture(spark, tables):
    folder, docs = tables
    size = {i: len(brute.SPACED.findall(text or "")) for i, text, *_ in docs}
    by_source = {}
    for i, _, _, source, *_ in docs:
        by_source[source] = by_source.get(source, 0) + size[i]
    want, taken = targets(by_source), dict.fromkeys(by_source, 0)
    for r in jobs.mixture_job(spark, folder).collect():
        source = docs[r["doc_id"]][3]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], by_source[source])
        assert r["target"] == pytest.approx(want[source]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - want[s]) < max(size.values()) for s in want)  # at most a document apart


def test_languages_and_shards(spark, tables):
    folder, docs = tables
    found = {r["doc_id"]: r for r in jobs.language_job(spark, folder).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    assert all(found[i]["lang_pred"] == docs[i][2] for i in range(80)) and {found[i]["lang_pred"] for i in (83, 84, 85)} == {"und"}
    shards = jobs.shards_job(spark, folder).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in shards} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in docs}
    counts = np.bincount([r["shard"] for r in shards], minlength=8)
    assert counts.max() - counts.min() <= 1
    assert sorted((r["shard"], r["slot"]) for r in shards) == [(s, k) for s, n in enumerate(counts) for k in range(n)]


def test_shards_hold_whole_documents(spark, tables, monkeypatch):
    folder, docs = tables
    shuffled = []
    shuffle = jobs.sharding.shuffle_into_shards
    monkeypatch.setattr(jobs.sharding, "shuffle_into_shards", lambda rows: shuffled.append(rows) or shuffle(rows))
    jobs.shards_job(spark, folder)
    assert sorted((r["doc_id"], r["text"]) for r in shuffled[0].where("text is not null").collect()) == [(i, t) for i, t, *_ in docs if t is not None]


def test_benchmark_and_copies(spark, tables):
    folder, docs = tables
    texts = [(i, text) for i, text, *_ in docs]
    plain = brute.contaminated(texts, [(1, docs[82][1].split(" ", 40)[-1])])
    for r in jobs.contamination_job(spark, folder).collect():
        n_words, n_hit, items, verdict = plain[r["doc_id"]]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n_words, n_hit, len(items), verdict)
        assert r["items_sha256"] == hashlib.sha256(",".join(items).encode()).hexdigest()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicates_job(spark, folder).collect()} == brute.groups(texts)


def test_pages_and_vectors(spark, tables):
    folder, docs = tables
    first = {}
    for i, text, *_ in docs:
        first.setdefault(text or "", i)
    for r in jobs.web_archive_job(spark, folder).collect():
        text = docs[r["page_id"]][1] or ""
        copy = len(text.encode()) >= 100 and first[text] != r["page_id"]
        assert tuple(r)[1:] == (len(text.encode()), hashlib.sha256(text.encode()).hexdigest(), "revisit" if copy else "response", first[text] if copy else None)
    white = jobs.whitening_job(spark, folder).collect()
    assert {(r["vec_id"], r["component"]) for r in white} == {(i, k) for i in range(50) for k in (1, 2, 3)}
    assert {r["n"] for r in white} == {50} and white[0]["identity_error"] < 1e-9


def test_pipeline(spark, tables):
    folder, docs = tables
    found = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in found.collect()}
    assert set(found.columns) > {"doc_id", "text", "lang", "source", "slot", *CLASHING}
    assert not kept & {83, 84, 85}  # no language
    assert not {80, 81} & kept  # copies
    assert 82 not in kept  # benchmark text
    stage = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:4]:
        after = function(spark, stage, folder)
        assert after.columns == stage.columns, name
        assert function(spark, stage.limit(0), folder).count() == 0, name
