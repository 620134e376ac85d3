"""Compressed token files: a static range asymmetric numeral system.

One frequency table, made from all ids of the corpus, is shared by every block. A block
holds whole documents and is coded by itself: its ids are dealt over 2,048 interleaved
lanes, each with its own coder state, that write to one stream of 32-bit words. Every
64 steps a checkpoint keeps the states and the place in the stream, so parts of a block
can be decoded in parallel or alone. A checksum covers the ids of each block.

The archive is a folder of Parquet files written and committed by Spark: ``table`` with
the frequencies and ``blocks`` with the coded ids in ascending order of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.texts import parts, stored
from folio.llm.tokens import Encoder

SCALE = 20  # frequencies sum to 2 ** SCALE, so a table holds up to a million different ids
LOW = np.uint64(1 << 31)  # coder states stay between LOW and LOW << 32
LANES = 2048
STEPS = 64  # between checkpoints
BLOCK = 1 << 19  # ids after which a block is closed
WORD, HALF, MASK = np.uint64(0xFFFFFFFF), np.uint64(32), np.uint64((1 << SCALE) - 1)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2 ** SCALE, at least 1 for every id that occurs."""
    if not counts.any():
        return counts.astype(np.uint64)
    used = counts > 0
    room = (1 << SCALE) - int(used.sum())
    exact = counts / counts.sum() * room
    scaled = np.floor(exact).astype(np.int64)
    short = room - int(scaled.sum())
    scaled[np.argsort(scaled - exact, kind="stable")[:short]] += 1
    return (scaled + used).astype(np.uint64)


def encode(ids: np.ndarray, frequency: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Stream, checkpoint states and checkpoint places of one block."""
    below = np.concatenate([[0], np.cumsum(frequency)]).astype(np.uint64)
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, ids[0] if len(ids) else 0, np.int64)
    padded[:len(ids)] = ids
    table = padded.reshape(steps, LANES)
    state = np.full(LANES, LOW, np.uint64)
    words, states, sizes, written = [], [], [], 0
    for step in range(steps - 1, -1, -1):
        f, c = frequency[table[step]], below[table[step]]
        full = state >= f << np.uint64(63 - SCALE)
        words.append((state[full] & WORD).astype("<u4"))
        written += len(words[-1])
        state[full] >>= HALF
        whole, rest = np.divmod(state, f)
        state = (whole << np.uint64(SCALE)) + rest + c
        if step % STEPS == 0:
            states.append(state.copy())
            sizes.append(written)
    # Decoding runs forward: what was written last is read first.
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
    places = len(stream) - np.array(sizes[::-1], "<i8")
    return stream.tobytes(), np.array(states[::-1], "<u8").tobytes(), places.tobytes()


class Decoder:
    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency
        self.below = np.concatenate([[0], np.cumsum(frequency)]).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64))

    def part(self, number: int, n: int, stream: bytes, states: bytes, places: bytes) -> np.ndarray:
        """Ids after checkpoint ``number`` up to the next one, of a block of ``n`` ids."""
        words = np.frombuffer(stream, "<u4")
        at = int(np.frombuffer(places, "<i8")[number])
        state = np.frombuffer(states, "<u8")[number * LANES:(number + 1) * LANES].copy()
        left = n - number * STEPS * LANES
        steps = min(STEPS, -(-left // LANES))
        out = np.empty((steps, LANES), np.uint32)
        for step in range(steps):
            slot = state & MASK
            out[step] = found = self.ids[slot]
            state = self.frequency[found] * (state >> np.uint64(SCALE)) + slot - self.below[found]
            low = np.flatnonzero(state < LOW)
            state[low] = state[low] << HALF | words[at:at + len(low)]
            at += len(low)
        return out.reshape(-1)[:left]

    def block(self, n: int, stream: bytes, states: bytes, places: bytes) -> np.ndarray:
        count = -(-n // (STEPS * LANES))
        return np.concatenate([self.part(i, n, stream, states, places) for i in range(count)]) if count else np.zeros(0, np.uint32)


def token_blocks(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Ids of all texts in ascending order of ``doc_id``, cut into blocks of whole documents:
    ``part, number`` (which order the blocks), ``doc_ids, lengths, ids`` and the block's
    ``counts`` of each id."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(shared.value), np.array([end_id], "<u4").tobytes()
        part, number, size = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[pa.Array, list[bytes]]] = []

        def block() -> pa.RecordBatch:
            texts = [t for _, more in held for t in more]
            ids = np.frombuffer(b"".join(texts), "<u4")
            times = np.bincount(ids)
            used = np.flatnonzero(times)
            times = times[used]
            narrow = "<u2" if len(used) and used[-1] < 1 << 16 else "<u4"
            docs = [d for own, _ in held for d in own.to_pylist()]
            return pa.record_batch({
                "part": pa.array([part]), "number": pa.array([number]), "n": pa.array([len(ids)]),
                "doc_ids": pa.array([docs], pa.list_(held[0][0].type)), "lengths": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                "wide": pa.array([narrow == "<u4"]), "ids": pa.array([ids.astype(narrow).tobytes()], pa.binary()),
                "used": pa.array([used], pa.list_(pa.int64())), "times": pa.array([times], pa.list_(pa.int64()))})

        for batch in parts(batches, most=1 << 20):
            found = [t + end for t in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
            held.append((batch.column("doc_id"), found))
            size += sum(map(len, found)) // 4
            if size >= BLOCK:
                yield block()
                held, size, number = [], 0, number + 1
        if held:
            yield block()

    return ordered.mapInArrow(run, f"part long, number long, n long, doc_ids array<{kind}>, lengths array<long>, wide boolean, "
                                   "ids binary, used array<long>, times array<long>")


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a worker, so that it keeps what it has seen."""
    return Encoder(vocabulary)


def write_archive(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Encode every text, followed by ``end_id``, into a new archive under ``folder``.

    Documents come in ascending order of ``doc_id``, rows that repeat one in order of
    their texts. A null or empty text is just the end. The vocabulary file is read by
    Spark's driver. An empty table gives an archive without blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        blocks = stored(token_blocks(docs, file.read(), end_id), "token-blocks")
    # One row for each id of the vocabulary.
    counts = blocks.select(F.explode(F.arrays_zip("used", "times")).alias("x")).groupBy(F.col("x.used").alias("id")).agg(F.sum("x.times").alias("n"))
    found = {r["id"]: r["n"] for r in counts.collect()}
    total = np.zeros(max(found, default=-1) + 1, np.int64)
    total[list(found)] = list(found.values())
    frequency = frequencies(total)
    spark.createDataFrame([(SCALE, [int(f) for f in frequency])], "scale int, frequency array<long>").write.parquet(f"{folder}/table")
    shared = spark.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
            ids = np.frombuffer(row.column("ids")[0].as_buffer(), "<u4" if row.column("wide")[0].as_py() else "<u2")
            coded = encode(ids, shared.value)
            yield pa.RecordBatch.from_arrays([
                *(row.column(c) for c in ("part", "number", "n", "doc_ids", "lengths")), pa.array([zlib.crc32(ids.astype("<u4"))], pa.int64()),
                *(pa.array([c], pa.binary()) for c in coded)], names=[f.name for f in schema])

    schema = blocks.select("part", "number", "n", "doc_ids", "lengths", F.lit(0).cast("long").alias("checksum"), *[F.col("ids").alias(c) for c in ("stream", "states", "places")]).schema
    # Coded ids have nothing left to compress.
    blocks.drop("used", "times").mapInArrow(run, schema).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Decode an archive: per document ``doc_id, start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as unsigned 32-bit integers.

    A block whose ids don't match its checksum fails the job.
    """
    table = spark.read.parquet(f"{folder}/table").first()
    shared = spark.sparkContext.broadcast(np.array(table["frequency"], np.uint64))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One short row for each block.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
            ids = decoder.block(row.column("n")[0].as_py(), *(row.column(c)[0].as_buffer() for c in ("stream", "states", "places"))).astype("<u4")
            if zlib.crc32(ids) != row.column("checksum")[0].as_py():
                raise ValueError(f"damaged block {row.column('number')[0]} of part {row.column('part')[0]} in {folder}")
            lengths = row.column("lengths")[0].values.to_numpy()
            ends = np.cumsum(lengths)
            checks = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
            same = lambda c: pa.array(np.full(len(lengths), row.column(c)[0].as_py()))
            yield pa.record_batch({"part": same("part"), "number": same("number"), "doc_id": row.column("doc_ids")[0].values,
                                   "within": pa.array(ends - lengths), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(checks, pa.int64())})

    decoded = blocks.mapInArrow(run, f"part long, number long, doc_id {kind}, within long, n_tokens long, ids_crc32 long")
    return decoded.join(starts, ["part", "number"]).select("doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
