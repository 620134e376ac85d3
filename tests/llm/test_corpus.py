"""Corpus operators against plain versions over small rows. All texts are made up."""

import os
import random
import zlib

import brute
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm import contamination, fingerprints, language, lines, mixing, scoring, sharding, substrings, token_archive, token_counts, tokens
from folio.llm.components import connected
from folio.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def made_up_texts():
    """Prose of two word lists, copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    lists = {"en": "the of and water stone house with green ship under that was again morning".split(),
             "fr": "le la des maison verte avec bateau était encore matin où sous très été".split()}
    prose = lambda lang, n: " ".join(rng.choice(lists[lang]) for _ in range(n))
    passage = prose("en", 40)
    rows = [(prose(lang, rng.randint(5, 300)), lang) for lang in ("en", "fr") for _ in range(25)]
    rows += [(rows[0][0], "en"), (rows[1][0] + " extra", "en"), (prose("en", 60) + " " + passage, "en"), (passage + "\n" + prose("en", 70), "en"),
             ("ab" * 400, "en"), ("x" * 5000, "en"), (None, "en"), ("", None), ("12 %% 34", "en"), ("a\0b " * 60, None), ("  two  blanks \n and a line ", "en"), ("é" * 120, "fr")]
    return [(i, text, lang, ("north", "south", None)[i % 3], "own") for i, (text, lang) in enumerate(rows)], passage


@pytest.fixture(scope="module")
def corpus(spark):
    rows, passage = made_up_texts()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3).cache(), passage


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(rows):
    return [(r[0], r[1]) for r in rows]


def test_repeated_passages(corpus, nothing):
    rows, docs, _ = corpus
    for hot in (20_000, 1):  # with 1, every shared anchor is split into single passages
        found = substrings.without_repeats(docs, hot).withColumn("rest", F.sha2("kept", 256)).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["rest"]) for r in found} == brute.cut_repeats(texts(rows))
    assert substrings.without_repeats(nothing).count() == 0


def test_rows_that_repeat_a_document_are_one(corpus):
    rows, docs, _ = corpus
    twice = docs.unionByName(docs.where("doc_id % 3 = 0"))
    found = substrings.without_repeats(twice).withColumn("rest", F.sha2("kept", 256)).collect()
    assert len(found) == twice.count()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["rest"]) for r in found} == brute.cut_repeats(texts(rows))
    menus = docs.withColumn("text", F.concat(F.lit("a menu\n"), "text"))
    judged = lambda some: {(r["doc_id"], r["n_words"], r["n_left"], r["kept"]) for r in lines.quality(some, line_limit=5).collect()}
    assert judged(menus.unionByName(menus.where("doc_id % 3 = 0"))) == judged(menus)
    assert all(left == n - 2 for _, n, left, _ in judged(menus) if n)


def test_copies_of_a_common_passage_are_not_gathered(spark, monkeypatch):
    # Made-up texts: one shared passage, with different words around it.
    rng = random.Random(5)
    around = lambda: " ".join(rng.choice("stone house green water bridge".split()) + str(rng.random()) for _ in range(8))
    rows = [(i, f"{around()} {'every copy of this notice is the same ' * 2}and it ends only here, after a while, at last {around()}") for i in range(60)]
    compare, most = substrings.compare, []

    def watched(wanted, docs):
        most.append(wanted.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0)
        return compare(wanted, docs)

    monkeypatch.setattr(substrings, "compare", watched)
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), hot=20).withColumn("rest", F.sha2("kept", 256)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["rest"]) for r in found} == brute.cut_repeats(rows)
    assert sum(r["n_removed"] > 0 for r in found) == 59 and max(most) <= 20


def test_common_prefixes_are_those_of_sorted_suffixes():
    rng = np.random.default_rng(1)
    text = np.concatenate([rng.integers(1, 3, 300), [0]]).astype(np.uint16)
    order, interval = substrings.common_prefixes(text, 5)
    suffixes = [tuple(text[i:]) for i in order]
    assert suffixes == sorted(suffixes)
    for a, b, same in zip(suffixes, suffixes[1:], np.diff(interval) == 0, strict=False):
        assert same == (a[:5] == b[:5] and 0 not in a[:5])


def test_near_duplicates(corpus, nothing):
    rows, docs, _ = corpus
    found = fingerprints.near_duplicates(docs).collect()
    expected = brute.groups(texts(rows))
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == expected
    kept = fingerprints.keep_one(docs)
    assert {r["doc_id"] for r in kept.collect()} == {group for _, group in expected.values()}
    assert kept.columns == docs.columns
    assert fingerprints.near_duplicates(nothing).count() == 0


def test_links_of_a_split_tree_are_complete(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(700)}
    bits |= {b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for b in list(bits)[:300]}
    signed = [(b - (1 << 64) if b >> 63 else b,) for b in sorted(bits)]
    table = spark.createDataFrame(signed, "bits long")
    links = fingerprints.linked_fingerprints(table, shard=50, sample=300)
    roots = {r["node"]: r["root"] for r in connected(links).collect()}
    for i, (a,) in enumerate(signed):
        for (b,) in signed[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                assert roots[a] == roots[b]


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_benchmark_matches(spark, corpus, nothing):
    rows, docs, passage = corpus
    words = passage.split()
    items = [("b", " ".join(words[5:30])), ("a", "House, WITH green"), ("none", "!!"), ("null", None), ("near", " ".join([*words[:6], "xx", *words[6:12]]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for most in (64 << 20, 40):  # the second takes several rounds
        found = contamination.contamination(docs, benchmark, most_text=most).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found} == brute.contaminated(texts(rows), items)
    clean = contamination.without_contaminated(docs, benchmark)
    assert clean.count() == sum(not r["contaminated"] for r in found) and clean.columns == docs.columns
    assert contamination.contamination(nothing, benchmark).count() == 0
    assert contamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "one two extra three four"), (2, "four three two one")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in contamination.contamination(docs, benchmark, slack=1).collect()}
    assert found == {1: ([], ["i"]), 2: ([], [])}


def test_near_match_at_the_start_of_a_document(spark):
    # The phrase's rarest word comes first, so the phrase would start before the document.
    docs = spark.createDataFrame([(1, "some other words"), (2, "two one three four one three four")], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    assert {r["doc_id"]: r["near_items"] for r in contamination.contamination(docs, benchmark).collect()} == {1: [], 2: ["i"]}


def test_blocks_of_the_index_are_written_one_at_a_time(spark):
    docs = spark.createDataFrame([(i, "some words " * 400_000) for i in range(3)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("i", "never seen")], "item_id string, text string")
    files = contamination.contamination(docs, benchmark).inputFiles()
    stored = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in files]
    assert sum(m.num_rows for m in stored) == sum(m.num_row_groups for m in stored if m.num_rows) == 3



def test_index_files_hold_no_statistics(spark):
    """A writer would keep those of every row, as large as the rows, until the file is complete."""
    docs = spark.createDataFrame([(i, f"made up words {i}") for i in range(4)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("i", "made up words")], "item_id string, text string")
    for file in contamination.contamination(docs, benchmark).inputFiles():
        group = pq.read_metadata(file.removeprefix("file:")).row_group(0)
        assert not any(group.column(c).is_stats_set for c in range(group.num_columns))

def test_language_of_held_out_texts(corpus, nothing):
    rows, docs, _ = corpus
    held_out = F.col("doc_id") % 4 == 0
    found = {r["doc_id"]: r for r in language.predict(docs, language.train(docs.where(~held_out))).collect()}
    long = [r for r in rows if r[0] < 50 and r[0] % 4 == 0]
    assert all(found[r[0]]["lang_pred"] == r[2] for r in long)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r[0] for r in rows if not any(c.isalpha() for c in r[1] or "")} == {k for k, r in found.items() if r["lang_pred"] == "und"}
    assert language.train(nothing) is None
    assert {r["lang_pred"] for r in language.predict(docs, None).collect()} == {"und"}


def test_mixture_meets_its_targets(corpus, nothing):
    rows, docs, _ = corpus
    mixed = mixing.mix(docs)
    found = mixed.select("source", "doc_id", "mix.*").collect()
    assert len(found) == len(rows) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found)
    total = sum(r["size"] for r in found)
    targets = {r["source"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in found if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] + 1e-6
        gap = target - sum(r["taken"] for r in own)
        left = [r["size"] for r in own if r["size"] and r["copies"] == min(x["copies"] for x in own)]
        # Less than any document that could still be added, or what three additions leave.
        assert 0 <= gap < max([min(left, default=1), 0.02 * target])
    repeated = mixing.repeat_rows(mixed)
    assert repeated.columns == docs.columns and repeated.count() == sum(r["copies"] for r in found)
    assert sorted(map(tuple, mixed.select("doc_id", "mix.copies").collect())) == sorted(map(tuple, mixing.mix(docs.repartition(5)).select("doc_id", "mix.copies").collect()))
    assert mixing.mix(nothing).count() == 0


def test_mixture_fills_the_gap_of_a_long_document(spark):
    # One made-up source; its budget ends in the long document for most of the ids.
    for long in (7, 19):
        sizes = {i: 1000 if i == long else 10 + i % 3 for i in range(120)}
        docs = spark.createDataFrame([(i, "w " * n, "own") for i, n in sizes.items()], "doc_id long, text string, source string")
        found = mixing.mix(docs, total_share=0.5).select("doc_id", "mix.*").collect()
        gap = found[0]["target"] - sum(r["taken"] for r in found)
        assert 0 <= gap < min(r["size"] for r in found if not r["copies"])


def test_shards_are_even_and_gapless(corpus, nothing):
    rows, docs, _ = corpus
    doubled = docs.union(docs)  # every row twice
    found = sharding.shuffle_into_shards(doubled, shards=5).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(2 * [r[0] for r in rows])
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shuffle_into_shards(nothing).count() == 0


def test_drawn_numbers_follow_the_hypergeometric_distribution():
    rng = random.Random(2)
    drawn = [sharding.draw(rng, 30, 70, 20) for _ in range(20_000)]
    assert np.mean(drawn) == pytest.approx(6, abs=0.05)
    assert np.var(drawn) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    matrix = sharding.deal([3, 0, 9, 4], [5, 5, 6], rng)
    assert [sum(r) for r in matrix] == [3, 0, 9, 4] and [sum(c) for c in zip(*matrix, strict=True)] == [5, 5, 6]


def test_quality_measures_and_boilerplate(spark, corpus, nothing):
    rows, docs, _ = corpus
    found = lines.quality(docs).collect()
    assert {r["doc_id"]: tuple(r[m] for m in lines.MEASURES) for r in found} == {k: brute.measures(t) for k, t in texts(rows)}
    notice = "all rights are reserved by the owners of this site and its many partners"
    own = lambda i: " ".join(f"w{chr(97 + i)}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60))
    some = [(i, own(i) + "\n" + notice) for i in range(25)] + [(90, notice + "\nhome"), (91, notice)]
    found = {r["doc_id"]: r for r in lines.quality(spark.createDataFrame([(i, t, "host") for i, t in some], "doc_id long, text string, source string"), min_words=10).collect()}
    assert all(found[i]["kept"] and found[i]["n_left"] == 60 for i in range(25))
    assert [(found[i]["kept"], found[i]["base_failed"], found[i]["n_left"]) for i in (90, 91)] == [(False, False, 1), (False, False, 0)]
    # Copies count as one document: their lines are no boilerplate.
    copies = [(i, own(1) + "\n" + notice + ("" if i % 2 else "\nend")) for i in range(40)]
    assert lines.quality(spark.createDataFrame([(i, t, None) for i, t in copies], "doc_id long, text string, source string")).where("kept").count() == 40
    assert lines.quality(nothing).count() == 0


def test_boilerplate_is_counted_by_documents(spark):
    # Made-up pages of one host: the same menu, a line without letters, and one own line.
    menu = "\n".join(f"menu entry {chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(40))
    own = lambda i: "own " + " ".join(chr(97 + int(c)) * 3 for c in f"{i:03}")
    for rule in ("", "---\n"):
        pages = spark.createDataFrame([(i, f"{menu}\n{rule}{own(i)}", "host") for i in range(60)], "doc_id long, text string, source string")
        left = {r["n_left"] for r in lines.quality(pages).collect()}
        assert left == {4 + bool(rule)}
    # Pages that differ in a number only are different documents.
    pages = spark.createDataFrame([(i, f"{menu}\n{i}", "host") for i in range(21)], "doc_id long, text string, source string")
    assert {r["n_left"] for r in lines.quality(pages).collect()} == {1}


def test_boilerplate_is_cut_from_the_texts(spark):
    # Made-up pages of one host with the same first and last line.
    pages = [(i, f"Home | News\nown {chr(97 + i) * 3}\n\nHOME news", "host") for i in range(22)] + [(50, None, "host"), (51, "home news", None)]
    found = {r["doc_id"]: (r["text"], r["n_left"]) for r in lines.quality(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert found == {i: (f"own {chr(97 + i) * 3}\n", 2) for i in range(22)} | {50: (None, 0), 51: ("home news", 2)}


def test_archive_gives_all_ids_back(spark, corpus, nothing):
    rows, docs, _ = corpus
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected, start = {}, 0
    for doc, text in texts(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected[doc] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    for some, wanted in ((docs, expected), (nothing, {})):
        folder = scratch_path(spark, "archive")
        token_archive.write_archive(some, path, folder)
        assert {r["doc_id"]: tuple(r)[1:] for r in token_archive.read_archive(spark, folder).collect()} == wanted


def test_parts_of_a_block_decode_alone():
    ids = np.random.default_rng(4).zipf(1.3, 300_000) % 3000
    frequency = token_archive.frequencies(np.bincount(ids))
    assert frequency.sum() == 1 << token_archive.SCALE
    coded = token_archive.encode(ids, frequency)
    decoder = token_archive.Decoder(frequency)
    assert (decoder.block(len(ids), *coded) == ids).all()
    step = token_archive.STEPS * token_archive.LANES
    assert (decoder.part(1, len(ids), *coded) == ids[step:2 * step]).all()


def test_token_counts_across_blocks(spark, tmp_path):
    lengths = [3, 1, 1, 9, 2, 30, 1]
    ids = np.array([i for n in lengths for i in [*range(2, n + 1), 1]] + [5, 6], "<u2")
    for i, part in enumerate(np.split(ids, [4, 4, 20])):  # cut anywhere; one file is empty
        (tmp_path / f"part-{i}").write_bytes(part.tobytes())
    found = token_counts.count_tokens(spark, str(tmp_path), end_id=1, block=5).orderBy("start").collect()
    assert [r["n_tokens"] for r in found] == [*lengths, 2]
    assert [r["start"] for r in found] == np.cumsum([0, *lengths]).tolist() and found[-1]["number"] is None


def test_encoder_gives_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encoder, tokenizer = tokens.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    draw = random.Random(3)
    # Made-up strings: all orders of words, marks and white space.
    units = [" ", "  ", "\n", "\t", "\r\n", "\u3000", "\x1c", "a", "the", "'s", "'t", "A", "é", "ß", "中", "🙂", "\u0301", "1", "²", ".", "!", "<|endoftext|>"]
    made = ["".join(draw.choices(units, k=draw.randrange(12))) for _ in range(5000)]
    for at in range(0, len(made), 500):
        part = made[at:at + 500]
        wanted = tokenizer.encode_batch(part, add_special_tokens=False)
        assert encoder.encode(part) == [np.array(w.ids, "<u4").tobytes() for w in wanted]


def test_lattice_sums_over_all_segmentations(corpus, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        lattice = scoring.Lattice(file.read(), {300: 5.0, 400: 2.0}, 3.0)

    def ways(text):
        if not text:
            return 1.0
        scores = {n: lattice.endings.get(text[:n]) for n in range(1, len(text) + 1)}
        total = sum(np.exp(s) * ways(text[n:]) for n, s in scores.items() if s is not None)
        return total + (np.exp(sum(lattice.bytes[b] for b in text[0].encode())) * ways(text[1:]) if scores[1] is None else 0)

    words = ("green", "greens", "green", "gr", "x", "été", "étés", "☃a", "☃b")  # some begin alike
    assert list(lattice.scores(words)) == pytest.approx([np.log10(ways(scoring.START + w)) for w in words])
    rows, docs, _ = corpus
    found = {r["doc_id"]: r for r in scoring.scores(docs, path, F.col("doc_id") % 7 != 2, frequent=5).collect()}
    words = {k: [*brute.SPACED.findall(brute.lowered(t)), None] for k, t in texts(rows)}
    train = [w for k, own in words.items() if k % 7 != 2 for w in own]
    counts = {w: train.count(w) for own in words.values() for w in own}
    known = len(set(train))
    for k, own in words.items():
        assert (found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), len(train))
        assert found[k]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (len(train) + known + 1)) for w in own))
        assert -1e6 < found[k]["score"] < 0
    assert scoring.scores(nothing, path, F.lit(True)).count() == 0
