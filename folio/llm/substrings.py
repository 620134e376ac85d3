"""Removing long passages that occur earlier in the corpus, byte by byte.

A passage of ``LENGTH`` bytes is repeated if an equal one starts earlier. Which are is
read off the common prefixes of sorted suffixes. These come from a Burrows-Wheeler
transform: intervals of suffixes that share a prefix are extended backward by all
preceding characters at once, which gives all common prefixes in order of length, and
the search stops at the length that counts.

A single transform of the whole corpus would be one task. The passages are therefore
dealt out by an anchor, the smallest hash among their 32-byte pieces: equal passages
have equal anchors. Neighbouring passages mostly share one and travel together as one
stretch of text. A stretch that occurs again as a whole is settled by its digest; only
where different stretches share an anchor does a transform have to compare them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.texts import parts, stored, utf8

LENGTH = 100  # bytes of a passage
PIECE = 32  # bytes of an anchor
SPAN = LENGTH - PIECE + 1  # anchors in a passage
LONGEST = SPAN  # passages in a stretch: as many as can share an anchor without a period
CHUNK = 1 << 14  # bytes worked on at once, small enough for a processor cache
TOGETHER = 800  # stretches compared at once, for the same reason
KNOWN = 1 << 18  # passages whose first place a task remembers
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def powers(of: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, of, np.uint64)]), dtype=np.uint64)


UP, DOWN = powers(FACTOR, CHUNK + 2 * LENGTH + 1), powers(INVERSE, CHUNK + 2 * LENGTH + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x = pick(x[:-done], x[done:])
        done *= 2
    return pick(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def stretches(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the passages of ``data`` into stretches: first passage, their number, anchor,
    digest of the text, and whether it may repeat a passage inside itself. No stretch
    reaches across ``borders``."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * UP[:len(data)], dtype=np.uint64)])
    hashes = mixed((sums[PIECE:] - sums[:-PIECE]) * DOWN[:len(data) - PIECE + 1])
    anchor = sliding(np.minimum, hashes, SPAN)
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new[borders[borders < len(new)]] = True
    cut = np.flatnonzero(new)
    number = np.diff(np.concatenate([cut, [len(anchor)]]))
    # Texts with a short period keep one anchor for long; they are cut at a fixed length.
    if number.max() > LONGEST:
        more = -(-number // LONGEST)
        step = (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)) * LONGEST
        cut, number = np.repeat(cut, more) + step, np.minimum(np.repeat(number, more) - step, LONGEST)
    upto = cut + number - 1 + LENGTH
    digest = mixed((sums[upto] - sums[cut]) * DOWN[cut] + number.astype(np.uint64))
    # An anchor that comes again within a stretch is a sign of a period.
    padded = np.concatenate([np.zeros(SPAN - 1, np.uint64), anchor, np.zeros(SPAN - 1, np.uint64)])
    at = np.flatnonzero(sliding(np.maximum, padded, SPAN) == hashes)
    order = np.argsort(hashes[at], kind="stable")
    near = (hashes[at][order][1:] == hashes[at][order][:-1]) & (np.diff(at[order]) < LONGEST)
    again = np.sort(at[order][1:][near])
    periodic = np.searchsorted(again, cut) < np.searchsorted(again, cut + number - 1 + SPAN)
    return cut, number, anchor[cut], digest, periodic


def deal(docs: DataFrame) -> DataFrame:
    """All stretches of all texts: ``doc_id, since, number, anchor, digest, state``.

    State 1 may repeat a passage inside itself. State 2 has been met in an earlier
    document of the same batch, so it is repeated for certain; it gets a random anchor,
    and no group of copies meets in one task."""
    inputs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, most=8 << 20):
            data, starts = utf8(batch.column("text"))
            # A text's passages end where its last 99 bytes begin.
            borders = np.union1d(starts, np.maximum(starts[1:] - LENGTH + 1, starts[:-1]))
            rows = []
            for at in range(0, len(data) - LENGTH + 1, CHUNK):
                since, *more = stretches(data[at:at + CHUNK + LENGTH - 1].astype(np.uint64), borders[np.searchsorted(borders, at):] - at)
                since = since + at
                doc = np.searchsorted(starts, since, "right") - 1
                whole = since + LENGTH <= starts[doc + 1]
                rows.append([x[whole] for x in (doc, since - starts[doc], *more)])
            if not rows:
                continue
            doc, since, number, anchor, digest, periodic = map(np.concatenate, zip(*rows, strict=True))
            ids = batch.column("doc_id")
            rank = np.argsort(np.argsort(np.array(ids.to_pylist()), kind="stable"), kind="stable")
            order = np.lexsort((since, rank[doc], digest, anchor))
            same = (anchor[order][1:] == anchor[order][:-1]) & (digest[order][1:] == digest[order][:-1])
            known = np.zeros(len(doc), bool)
            known[order[1:][same]] = True
            scattered = mixed(digest + np.arange(len(doc), dtype=np.uint64))
            yield pa.record_batch({
                "doc_id": ids.take(pa.array(doc)), "since": pa.array(since.astype(np.int64)), "number": pa.array(number.astype(np.int32)),
                "anchor": pa.array(np.where(known, scattered, anchor).view(np.int64)), "digest": pa.array(digest.view(np.int64)),
                "state": pa.array(np.where(known, 2, periodic).astype(np.int32))})

    return inputs.mapInArrow(run, f"doc_id {dict(inputs.dtypes)['doc_id']}, since long, number int, anchor long, digest long, state int")


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length. Only
    suffixes that are still tied are compared again."""
    n = len(text)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])  # codes of 1 to 257
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key * np.uint64(258) + padded[k:k + n]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1], [True]])  # which rows begin a group of ties
    rank = np.zeros(2 * n + 7, np.int64)  # 0 beyond the end
    rank[order] = np.maximum.accumulate(np.where(new[:n], np.arange(n), 0)) + 1
    compared = 7
    while True:
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            return order
        some = order[tied]
        key = rank[some] * (n + 1) + rank[np.minimum(some + compared, 2 * n)]
        by = np.argsort(key)
        key, some = key[by], some[by]
        order[tied] = some
        new[tied[1:][key[1:] != key[:-1]]] = True
        rank[some] = np.maximum.accumulate(np.where(new[tied], tied, 0)) + 1
        compared *= 2


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and the number of the interval each is in:
    suffixes of an interval share their first ``length`` codes. Code 0 parts texts; prefixes
    that reach across it don't count and may be told apart too early.

    ``before`` lists, for each suffix, the code in front of it: the Burrows-Wheeler
    transform. Sorted by that code, the suffixes of an interval become the intervals of
    prefixes longer by one. Borders between intervals are found in order of the length
    of the common prefix, so a row is only looked at until its border is known.
    """
    order = suffix_order(text)
    before = text[order - 1]
    extended = np.argsort(before, kind="stable")
    first = text[order]
    border = np.concatenate([[True], first[1:] != first[:-1]]) | (first == 0)
    open_rows = np.flatnonzero(~border)
    above, below = extended[open_rows - 1], extended[open_rows]
    for _ in range(1, length):
        if not len(open_rows):
            break
        interval = np.cumsum(border, dtype=np.int32)
        parted = interval.take(below) != interval.take(above)
        if parted.any():
            border[open_rows[parted]] = True
            open_rows, above, below = open_rows[~parted], above[~parted], below[~parted]
    return order, np.cumsum(border)


def repeated(texts: list[bytes], docs: np.ndarray, since: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which passages of the stretches ``texts`` occur earlier in one of them: the index of
    the stretch and the passage's place in it."""
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    text[starts + lengths] = 0
    order, interval = common_prefixes(text, LENGTH)
    owner = np.repeat(np.arange(len(texts)), lengths + 1)[order]
    within = order - starts[owner]
    whole = within <= lengths[owner] - LENGTH
    owner, within, interval = owner[whole], within[whole], interval[whole]
    # Sorted by interval, then by place in the corpus: all but the first are repeated.
    rank = np.unique(docs, return_inverse=True)[1]
    by = np.lexsort((since[owner] + within, rank[owner], interval))
    later = by[1:][interval[by][1:] == interval[by][:-1]]
    return owner[later], within[later]


def compare(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Runs of repeated bytes ``doc_id, since, upto`` in the stretches ``wanted`` (``doc_id,
    since, number, anchor``), whose texts come from ``docs``."""
    kind = dict(docs.dtypes)["doc_id"]
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("since", "number", "anchor")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, most=1 << 20):
            rows = []
            for doc, text, some in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted"), strict=True):
                raw, some = text.as_buffer().to_pybytes(), some.values.flatten()
                rows += [(anchor, doc, since, raw[since:since + number - 1 + LENGTH])
                         for since, number, anchor in zip(*(c.to_pylist() for c in some), strict=True)]
            if rows:
                anchors, ids, since, texts = zip(*rows, strict=True)
                yield pa.record_batch({"anchor": pa.array(anchors, pa.int64()), "doc_id": pa.array(ids, batch.column("doc_id").type),
                                       "since": pa.array(since, pa.int64()), "content": pa.array(texts, pa.binary())})

    pieces = (docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(cut, f"anchor long, doc_id {kind}, since long, content binary")
              .repartition("anchor").sortWithinPartitions("anchor"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settle(table: pa.Table) -> pa.RecordBatch:
            ids, since = table.column("doc_id").combine_chunks(), table.column("since").to_numpy()
            owner, within = repeated(table.column("content").to_pylist(), np.array(ids.to_pylist()), since)
            order = np.lexsort((within, owner))
            owner, within = owner[order], within[order]
            new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)])[:len(owner)]
            last = np.concatenate([new[1:], [True]])[:len(owner)]
            since = since[owner] + within
            return pa.record_batch({"doc_id": ids.take(pa.array(owner[new])), "since": pa.array(since[new]), "upto": pa.array(since[last] + LENGTH)})

        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            anchors, at = table.column("anchor").to_numpy(), 0
            while at + TOGETHER < len(table):
                # All stretches of an anchor are compared together; the last one may go on.
                to = int(np.searchsorted(anchors, anchors[at + TOGETHER]))
                if to == at:
                    to = int(np.searchsorted(anchors, anchors[at], "right"))
                    if to == len(table):
                        break
                yield settle(table.slice(at, to - at))
                at = to
            held = table.slice(at).to_batches()
        if held:
            yield settle(pa.Table.from_batches(held))

    return pieces.mapInArrow(transform, f"doc_id {kind}, since long, upto long")


def compare_singly(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The same as ``compare`` for stretches around very common anchors. Each passage is
    known by a digest of 128 bits.

    A task remembers where it first met each of the last ``KNOWN`` passages. Later places of
    these are repeated for certain and are passed on as runs, under keys of their own, so
    the copies of a common passage don't meet in one task."""
    kind = dict(docs.dtypes)["doc_id"]
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("since", "number")).alias("wanted"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda content: hashlib.blake2b(content, digest_size=16).digest()
        first: dict[bytes, tuple] = {}
        for batch in parts(batches, most=1 << 20):
            ids = batch.column("doc_id")
            for at, (doc, text, some) in enumerate(zip(ids.to_pylist(), batch.column("text"), batch.column("wanted"), strict=True)):
                raw, some = text.as_buffer().to_pybytes(), some.values.flatten()
                places = np.concatenate([np.arange(a, a + n) for a, n in sorted(zip(*(c.to_pylist() for c in some), strict=True))])
                for k in range(0, len(places), CHUNK):
                    since, sure, keys = [], [], []
                    for place in places[k:k + CHUNK].tolist():
                        passage = digest(raw[place:place + LENGTH])
                        if first.setdefault(passage, (doc, place)) >= (doc, place):
                            first[passage] = doc, place
                            since.append(place)
                            sure.append(0)
                            keys.append(passage)
                        elif since and sure[-1] and since[-1] + sure[-1] == place:
                            sure[-1] += 1
                        else:
                            since.append(place)
                            sure.append(1)
                            keys.append(digest(f"{doc} {place}".encode()))
                    if len(first) > KNOWN:
                        first.clear()
                    high, low = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2).T.copy()
                    yield pa.record_batch({"doc_id": ids.take(pa.array(np.full(len(since), at))), "since": pa.array(since, pa.int64()),
                                           "sure": pa.array(sure, pa.int32()), "high": pa.array(high), "low": pa.array(low)})

    passages = docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(digests, f"doc_id {kind}, since long, sure int, high long, low long")
    turn = F.row_number().over(Window.partitionBy("high", "low").orderBy("doc_id", "since"))
    later = passages.withColumn("turn", turn).where("turn > 1 or sure > 0")
    return later.select("doc_id", "since", (F.col("since") + F.greatest("sure", F.lit(1)) - 1 + LENGTH).alias("upto"))


def without_repeats(docs: DataFrame, hot: int = 20_000) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, the remaining text ``kept`` (binary, as a cut may
    part a character), ``n_bytes, n_removed`` and ``n_spans``, the number of removed runs.

    A byte goes if it lies in a passage of 100 bytes that also starts earlier: in a smaller
    ``doc_id``, or before it in the same text. All passages are judged on the given texts.
    Null texts are empty and texts below 100 bytes stay whole. Rows that repeat a document
    are one document, and each gets its answer.
    Passages around anchors of more than ``hot`` stretches are compared one by one.
    """
    given = docs.select("doc_id", "text")
    if not docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        docs = stored(given.dropDuplicates(["doc_id"]), "single-documents")
    dealt = deal(docs)
    same = Window.partitionBy("anchor", "digest").orderBy("doc_id", "since")
    all_of = Window.partitionBy("anchor")
    judged = (dealt.withColumn("later", (F.row_number().over(same) > 1) | (F.col("state") == 2))
              .withColumn("differ", F.min("digest").over(all_of) != F.max("digest").over(all_of))
              .withColumn("hot", F.count(F.lit(1)).over(all_of) > hot)
              .where("later or differ or state = 1").select("doc_id", "since", "number", "anchor", "later", "hot"))
    judged = stored(judged, "stretches")
    settled = judged.where("later").select("doc_id", "since", (F.col("since") + F.col("number") - 1 + LENGTH).alias("upto"))
    found = settled.unionByName(compare(judged.where("not later and not hot"), docs))
    common = judged.where("not later and hot")
    if not common.isEmpty():
        found = found.unionByName(compare_singly(common, docs))
    runs = found.groupBy("doc_id").agg(F.collect_list(F.struct("since", "upto")).alias("runs"))
    joined = given.join(runs, "doc_id", "left")
    kind = dict(docs.dtypes)["doc_id"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, most=4 << 20):
            out = []
            for text, some in zip(batch.column("text"), batch.column("runs"), strict=True):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, at, spans = [], 0, 0
                for a, b in sorted(zip(*(c.to_pylist() for c in some.values.flatten()), strict=True)) if some.is_valid else ():
                    if a > at or not spans:
                        kept.append(raw[at:a])
                        spans += 1
                    at = max(at, b)
                kept = b"".join([*kept, raw[at:]])
                out.append((kept, len(raw), len(raw) - len(kept), spans))
            kept, n_bytes, n_removed, n_spans = zip(*out, strict=True)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(n_bytes, pa.int64()),
                                   "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64())})

    return joined.mapInArrow(remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
