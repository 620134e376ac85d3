"""Benchmark decontamination with a distributed positional inverted index.

The index keeps, for each block of documents, every term with the sorted places where
it occurs. A benchmark phrase is looked up from its rarest term: the term's places,
less its offset in the phrase, are possible starts, and each further term thins them
out. A start that keeps all terms in their places is an exact match; one that keeps
them all within a few words of their places is a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.texts import parts, stored

#: Words are runs of digits, letters a to z (after lower-casing A to Z) and all
#: characters beyond ASCII; every other byte counts as a blank.
FOLDED = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
GAP = 64  # empty places between documents: no phrase reaches across


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs``, one row for each block of about 4 MB of text.

    ``ids`` and ``starts`` tell where each document's words begin in the block, and
    ``places[bounds[t]:bounds[t + 1]]`` are the places of ``terms[t]``. Null texts have
    no words; repeated rows are indexed each.
    """
    inputs = docs.select("doc_id", "text")
    schema = f"ids array<{dict(inputs.dtypes)['doc_id']}>, n_words array<long>, terms array<binary>, bounds binary, places binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            terms: dict[bytes, int] = {}
            known = terms.setdefault
            ids, lengths = [], []
            for text in batch.column("text").to_pylist():
                own = words(text)
                ids.append(np.fromiter((known(w, len(terms)) for w in own), np.int32, len(own)))
                lengths.append(len(own))
            flat = np.concatenate(ids)
            order = np.argsort(flat, kind="stable")
            # A place counts the gaps before its document as well.
            places = order + np.repeat(np.arange(len(ids)) * GAP, lengths)[order]
            bounds = np.concatenate([[0], np.cumsum(np.bincount(flat, minlength=len(terms)))])
            yield pa.record_batch({
                "ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.column("doc_id").type)),
                "n_words": pa.array([lengths], pa.list_(pa.int64())),
                "terms": pa.array([list(terms)], pa.list_(pa.binary())),
                "bounds": pa.array([bounds.astype("<i8").tobytes()], pa.binary()),
                "places": pa.array([places.astype("<i4").tobytes()], pa.binary())})

    return inputs.mapInArrow(run, schema)


def phrases(items: list[tuple[str, str]], size: int) -> tuple[list[bytes], list[tuple[np.ndarray, np.ndarray]]]:
    """Terms of the items, and their phrases by length: a row of term numbers for each
    phrase, and the item it comes from. Items shorter than ``size`` are one phrase."""
    terms: dict[bytes, int] = {}
    found: dict[int, tuple[list, list]] = {}
    for number, (_, text) in enumerate(items):
        own = [terms.setdefault(w, len(terms)) for w in words(text)]
        if own:
            length = min(size, len(own))
            rows, of = found.setdefault(length, ([], []))
            rows += [own[i:i + length] for i in range(len(own) - length + 1)]
            of += [number] * (len(own) - length + 1)
    return list(terms), [(np.array(rows), np.array(of)) for rows, of in found.values()]


def matches(numbers: np.ndarray, counts: np.ndarray, bounds: np.ndarray, places: np.ndarray, at: np.ndarray,
            slack: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrase, start, place of the rarest term and exactness of all matches of ``numbers`` (a row of term numbers for
    each phrase). ``at`` gives the term at each place, the same index read the other way:
    whether a place is in a term's list is one look. ``most`` bounds the starts in memory."""
    alive = np.flatnonzero((numbers >= 0).all(axis=1))
    rarity = np.argsort(counts[numbers[alive]], axis=1, kind="stable")
    load = counts[numbers[alive, rarity[:, 0]]] if len(alive) else np.zeros(0, np.int64)
    cuts = np.searchsorted(np.cumsum(load), np.arange(most, load.sum() + most, most)) if len(alive) else []
    for a, b in zip([0, *(c + 1 for c in cuts)], [c + 1 for c in cuts], strict=False):
        rows, order, n = alive[a:b], rarity[a:b], load[a:b]
        phrase = np.repeat(np.arange(len(rows)), n)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
        first = numbers[rows, order[:, 0]]
        start = places[bounds[first][phrase] + within] - order[phrase, 0]
        exact = np.ones(len(start), bool)
        for k in range(1, numbers.shape[1]):
            offset = order[phrase, k]
            term = numbers[rows[phrase], offset]
            here = at[GAP + start + offset] == term
            exact &= here
            near = here.copy()
            for shift in range(1, slack + 1):
                near |= (at[GAP + start + offset + shift] == term) | (at[GAP + start + offset - shift] == term)
            phrase, start, exact = phrase[near], start[near], exact[near]
        yield rows[phrase], start, start + order[phrase, 0], exact


def search(spark: SparkSession, blocks: DataFrame, items: list[tuple[str, str]], size: int, slack: int) -> DataFrame:
    """Per document of the index: ``doc_id, n_words, runs`` (words inside exact matches),
    ``items`` and ``near_items``, after looking up all phrases of ``items``."""
    shared = spark.sparkContext.broadcast(([i for i, _ in items], *phrases(items, size)))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    names = ["doc_id", "n_words", "runs", "items", "near_items"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, groups = shared.value
        for block in (b.slice(i, 1) for b in batches for i in range(len(b))):
            ids, lengths = block.column("ids")[0].values, block.column("n_words")[0].values.to_numpy()
            numbered = {t: i for i, t in enumerate(block.column("terms")[0].as_py())}
            bounds = np.frombuffer(block.column("bounds")[0].as_buffer(), "<i8")
            places = np.frombuffer(block.column("places")[0].as_buffer(), "<i4")
            number = np.array([numbered.get(t, -1) for t in terms], np.int64)
            starts = np.cumsum(lengths + GAP) - lengths - GAP
            at = np.full(int(lengths.sum()) + GAP * (len(lengths) + 2), -1, np.int32)
            at[GAP + places] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            runs, exact_in, near_in = ([set() for _ in lengths] for _ in range(3))
            for rows, of in groups:
                for phrase, start, rarest, exact in matches(number[rows], np.diff(bounds), bounds, places, at, slack):
                    # A near match can start before its document does, but its rarest term is inside.
                    doc = np.searchsorted(starts, rarest, "right") - 1
                    for d, s, i, e in zip(doc.tolist(), (start - starts[doc]).tolist(), of[phrase].tolist(), exact.tolist(), strict=True):
                        near_in[d].add(item_ids[i])
                        if e:
                            exact_in[d].add(item_ids[i])
                            runs[d].add((s, s + rows.shape[1]))
            merged = [[{"since": a, "upto": b} for a, b in union(r)] for r in runs]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lengths), pa.array(merged, pa.list_(pa.struct([("since", pa.int64()), ("upto", pa.int64())]))),
                 pa.array(map(sorted, exact_in), pa.list_(pa.string())), pa.array(map(sorted, near_in), pa.list_(pa.string()))],
                names=names)

    return blocks.mapInArrow(run, f"doc_id {kind}, n_words long, runs array<struct<since: long, upto: long>>, items array<string>, near_items array<string>")


def union(runs: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching runs joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, slack: int = 2, share: float = 0.05,
                  most_text: int = 8 << 20) -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_words, n_hit`` (words inside a benchmark phrase
    of ``size`` words), ``items`` and ``near_items`` with exact and proximity matches, and
    ``contaminated``: at least ``share`` of the words are hit.

    Benchmark rows without words match nothing; rows with the same ``item_id`` count as one
    item, and null ids as the item ``null``. Up to ``most_text`` bytes of benchmark text are
    looked up at a time; a larger benchmark takes several rounds over the stored index.
    """
    spark = docs.sparkSession
    blocks = stored(index(docs), "positional-index", group_rows=1)
    queries = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").where("text is not null")
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = -(-total // most_text) or 1
    found = []
    for k in range(rounds):
        own = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k)
        found.append(search(spark, blocks, [tuple(r) for r in own.collect()], size, slack))
    result = merge_rounds(found) if rounds > 1 else found[0]
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r.upto - r.since)
    return (result.withColumn("n_hit", n_hit).drop("runs")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))))


def merge_rounds(found: list[DataFrame]) -> DataFrame:
    """One row per document from the results of several rounds; repeated documents, which
    match alike, are counted and given back as often."""
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    joined = everything.groupBy("doc_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("runs")))).alias("runs"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("items", "near_items")],
        (F.count(F.lit(1)) / len(found)).cast("int").alias("copies"))
    # Runs of different rounds can overlap: each counts from where the one before ended.
    flat = F.expr("""aggregate(runs, array(struct(0L as since, 0L as upto)), (done, r) -> concat(done,
        array(struct(greatest(r.since, element_at(done, -1).upto) as since, greatest(r.upto, element_at(done, -1).upto) as upto))))""")
    return joined.withColumn("runs", flat).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark text."""
    found = stored(contamination(docs, benchmark).where("contaminated").select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
