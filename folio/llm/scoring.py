"""Language-model scores from a subword lattice.

A text's probability sums over all ways to cut its words into pieces of an existing
vocabulary. Pieces are weighted by how often the vocabulary's own segmentation uses them
in the training documents. Pieces never reach across words, so the forward recursion
runs once for each different word, and a document adds up its words. Words of the
training documents are in the lattice as a whole, too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from folio.llm.texts import parts, stored

START = "▁"  # the vocabulary marks the start of a word by this
LOG_10 = math.log(10)
END = ""  # stands for the end of a text among the words


def lower(text: str | None) -> list[str]:
    """Words of a text with A-Z in lower case."""
    return [w.decode() for w in (text or "").encode().lower().split()]


def counted_words(docs: DataFrame, training: Column) -> DataFrame:
    """``word, n`` (all documents) ``, c`` (training documents), the end of a text included."""
    inputs = docs.select("text", training.alias("training"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, most=16 << 20):
            seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for text, learn in zip(batch.column("text").to_pylist(), batch.column("training").to_pylist(), strict=True):
                seen[bool(learn)].update((text or "").encode().lower().split())
                seen[bool(learn)][b""] += 1
            for learn, counts in seen.items():
                n = pa.array(np.fromiter(counts.values(), np.int64, len(counts)))
                words = pa.array(list(counts), pa.binary()).cast(pa.string())
                yield pa.record_batch({"word": words, "n": n, "c": n if learn else pa.array(np.zeros(len(counts), np.int64))})

    return inputs.mapInArrow(run, "word string, n long, c long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def piece_counts(words: DataFrame, model: bytes) -> dict[int, float]:
    """How often the vocabulary's own segmentation of the training words uses each piece;
    one number for each piece reaches the driver.

    Every different word counts once: frequent words are known as a whole, and the pieces
    are needed for words that resemble the rare ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model)
        total = np.zeros(pieces.vocab_size())
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                part = batch.slice(at, 20_000)
                cut = pieces.encode(part.column("word").to_pylist(), num_threads=1)
                total += np.bincount(np.fromiter(chain.from_iterable(cut), np.int64), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.record_batch({"piece": pa.array(some), "n": pa.array(total[some])})

    rows = words.where(f"c > 0 and word != '{END}'").select("word").mapInArrow(run, "piece long, n double")
    return {r["piece"]: r["n"] for r in rows.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


class Lattice:
    """Log10 probabilities of words over all their segmentations.

    ``endings`` holds every piece with its score and every end of one with None, so the
    search for pieces stops as soon as none can begin further left. Characters outside the
    vocabulary are spelled in bytes.
    """

    def __init__(self, model: bytes, counts: dict[int, float], ends: float, smoothing: float = 0.1):
        pieces = SentencePieceProcessor(model_proto=model)
        size = pieces.vocab_size()
        total = math.log(sum(counts.values()) + ends + smoothing * (size + 1))
        self.end = math.log(ends + smoothing) - total
        self.endings: dict[str, float | None] = {}
        self.bytes = [0.0] * 256
        for i in range(size):
            score, piece = math.log(counts.get(i, 0.0) + smoothing) - total, pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = score
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or START in piece[1:]):
                self.endings[piece] = score
                for k in range(1, len(piece)):
                    self.endings.setdefault(piece[k:], None)

    def scores(self, words: Iterable[str]) -> Iterator[float]:
        """Forward recursion in log space; the end of a text has a score of its own.

        What a word shares with the start of the one before it is not computed again, so
        sorted words take least time."""
        endings, exp, log = self.endings, math.exp, math.log
        before, reached = "", [0.0]  # log probabilities of all starts of the word
        for word in words:
            if word == END:
                yield self.end / LOG_10
                continue
            text = START + word
            same = next((i for i, (a, b) in enumerate(zip(before, text)) if a != b), min(len(before), len(text)))
            del reached[same + 1:]
            for j in range(same + 1, len(text) + 1):
                i = j - 1
                last = text[i]
                score = endings.get(last)
                if score is None:  # not a piece by itself
                    score = sum([self.bytes[b] for b in last.encode()])
                best = reached[i] + score
                ways = [best]
                while i and (piece := text[i - 1:j]) in endings:
                    i -= 1
                    score = endings[piece]
                    if score is not None:
                        way = reached[i] + score
                        ways.append(way)
                        if way > best:
                            best = way
                reached.append(best + log(sum([exp(w - best) for w in ways])) if len(ways) > 1 else best)
            before = text
            yield reached[-1] / LOG_10


def scores(docs: DataFrame, model_path: str, training: Column, frequent: int = 100_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score``.

    Tokens are the words and one end. ``base_score`` is the add-one unigram baseline over
    the training words, ``score`` the lattice's log10 probability. Null texts hold only the
    end; repeated rows are scored each. The model file is read by Spark's driver and sent
    along. Words that make up at least 1 / ``frequent`` of all tokens, of which there can't
    be more than ``frequent``, are looked up in place; the others are joined.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(counted_words(docs, F.col("training")), "word-counts")
    seen = counts.agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.count_if(F.col("c") > 0).alias("v"),
                      F.count_if(F.col("c") == 1).alias("once"), F.count_if(F.col("c") == 2).alias("twice"),
                      F.sum(F.when(F.col("word") == END, F.col("c"))).alias("ends")).first()
    n, v = seen["c"] or 0, seen["v"] or 0
    shared = spark.sparkContext.broadcast((model, piece_counts(counts, model), seen["ends"] or 0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            found = pa.array(lattice.scores(batch.column("word").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=["word", "n", "c", "lp"])

    # A training word is a piece of its own as well, by its count less a discount that goes
    # to the words made of vocabulary pieces.
    discount = seen["once"] / (seen["once"] + 2 * seen["twice"]) if seen["once"] else 0.5
    whole, spelled = F.greatest(F.col("c") - discount, F.lit(0.0)) / max(n, 1), F.pow(F.lit(10.0), "lp") * (discount * v / n if n else 1.0)
    # Far below the smallest double, a spelled word keeps its logarithm.
    lp = F.when(whole > 0, F.log10(whole + spelled)).otherwise(F.col("lp") + math.log10(discount * v / n if n else 1.0))
    in_order = counts.repartitionByRange("word").sortWithinPartitions("word")
    weighed = in_order.mapInArrow(weigh, "word string, n long, c long, lp double").withColumn("lp", lp)
    table = stored(weighed.select("word", "n", "lp", (F.col("c") > 0).cast("int").alias("known"), F.log10(F.col("c") + 1).alias("base")), "word-scores")
    common = table.where(F.col("n") * frequent >= (seen["n"] or 0)).select("word", "lp", "known", "base").collect()
    near = spark.sparkContext.broadcast({r["word"].encode(): (r["lp"], r["known"], r["base"]) for r in common})

    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, training boolean, row long, word string, tokens long, "
              "near_lp double, near_known long, near_base double")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its frequent words give, and one for each other word."""
        row = TaskContext.get().partitionId() << 40
        for batch in parts(batches):
            ids: dict[bytes, int] = {}
            lists = [[*(t or "").encode().lower().split(), b""] for t in batch.column("text").to_pylist()]
            lengths = np.array([len(x) for x in lists])
            at = np.fromiter((ids.setdefault(w, len(ids)) for x in lists for w in x), np.int64, int(lengths.sum()))
            values = np.array([near.value.get(w, (0.0, 0, np.nan)) for w in ids])
            far = np.isnan(values[:, 2])
            values[far] = 0
            starts = np.cumsum(lengths) - lengths
            lp, known, base = np.add.reduceat(values[at], starts, axis=0).T
            rows = row + np.arange(len(lists))
            row += len(lists)
            # No word has a blank, so these keys meet nothing in the join.
            own = pa.array([f" {r}" for r in rows.tolist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("training"), pa.array(rows), own, pa.array(lengths), pa.array(lp),
                                              pa.array(known.astype(np.int64)), pa.array(base)], names=names)
            rare = np.flatnonzero(far[at])
            of = pa.array(np.repeat(np.arange(len(lists)), lengths)[rare])
            zero = np.zeros(len(rare))
            texts = pa.array(list(ids), pa.binary()).cast(pa.string()).take(pa.array(at[rare]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(of), batch.column("training").take(of), pa.array(rows).take(of), texts,
                                              pa.array(zero.astype(np.int64)), pa.array(zero), pa.array(zero.astype(np.int64)), pa.array(zero)], names=names)

    names = ["doc_id", "training", "row", "word", "tokens", "near_lp", "near_known", "near_base"]
    both = docs.mapInArrow(add_up, schema).join(table.drop("n"), "word", "left")
    total = lambda a, b: F.sum(F.col(a) + F.coalesce(F.col(b), F.lit(0)))
    sums = both.groupBy("row", "doc_id", "training").agg(
        F.sum("tokens").alias("n_tokens"), total("near_known", "known").cast("long").alias("n_known"),
        total("near_base", "base").alias("base"), total("near_lp", "lp").alias("score"))
    return sums.select("doc_id", "training", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.lit(math.log10(n + v + 1))).alias("base_score"), "score")
