"""Quality rules from line frequencies across documents.

A line that many different documents of one host share is boilerplate: a menu, a
notice, a licence. Such lines are removed, and a document that keeps too little text
of its own is rejected. Before that, plain rules reject texts that are too short or
repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import parts, stored

SYMBOLS = "#*$%&|<>"
NOT_NORMAL = re.compile(r"[\W\d_]+")
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that the text holds at least twice."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    at = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    n = len(ids)
    pairs = at[:-1] * n + at[1:]
    if n >= 1 << 20:  # n ** 3 would not fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + at[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(words) - 2 + k] |= twice
    return int(inside.sum())


def measure(text: str) -> list[int]:
    """The plain measures of a text."""
    raw = text.encode()
    words = raw.split()
    seen: set[str] = set()
    copies = 0
    for line in text.split("\n"):
        if line.encode().split():
            copies += line in seen
            seen.add(line)
    symbols = sum(map(raw.count, SYMBOLS.encode()))
    return [len(words), len(text) - sum(map(raw.count, SPACES)), symbols, copies, repeated_words(words)]


def hashed_lines(text: str, host: int) -> list[dict[str, int]]:
    """Place and hash of each line that can be boilerplate in ``host``. Lines are compared without
    case, digits and punctuation; a line of nothing else never is."""
    normal = ((at, NOT_NORMAL.sub(" ", line.lower()).strip()) for at, line in enumerate(text.split("\n")))
    return [{"at": at, "hash": xxhash.xxh64_intdigest(line, host) >> 1} for at, line in normal if line]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, host, digest, text``: hashes of the host, and of host and text. A null host is one too."""
    host = F.xxhash64(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    return docs.select("doc_id", host.alias("host"), F.xxhash64(host, F.coalesce("text", F.lit(""))).alias("digest"), "text")


def version(digest: str) -> Column:
    """Half a digest: enough to tell apart the texts of one ``doc_id``."""
    return F.shiftright(digest, 32).cast("int").alias("version")


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of every row of ``docs``, and its ``lines`` with place and hash."""
    inputs = keyed(docs)
    schema = f"doc_id {dict(inputs.dtypes)['doc_id']}, digest long, lines array<struct<at: int, hash: long>>"
    line = pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            hosts = (host % (1 << 64) for host in batch.column("host").to_pylist())
            lines = [hashed_lines(t or "", host) for t, host in zip(batch.column("text").to_pylist(), hosts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(lines, line)], names=["doc_id", "digest", "lines"])

    return inputs.mapInArrow(run, schema)


def measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measures of its whole text, the ``text`` without
    the lines whose places are in ``removed``, and ``n_left``, the words in it. Null texts count as empty."""
    inputs = docs.select("doc_id", "text", "removed")
    schema = f"doc_id {dict(inputs.dtypes)['doc_id']}, " + ", ".join(f"{m} long" for m in MEASURES) + ", n_left long, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = batch.column("text").to_pylist()
            numbers = np.array([measure(t or "") for t in texts], np.int64).reshape(-1, len(MEASURES))
            left = []
            for text, removed in zip(texts, batch.column("removed").to_pylist(), strict=True):
                gone = set(removed or ())
                left.append("\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone) if gone else text)
            n_left = [n if new is old else len(new.encode().split()) for n, new, old in zip(numbers[:, 0].tolist(), left, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(numbers[:, i]) for i in range(len(MEASURES))), pa.array(n_left, pa.int64()), pa.array(left, pa.string())],
                names=["doc_id", *MEASURES, "n_left", "text"])

    return inputs.mapInArrow(run, schema)


def quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, line_limit: int = 20,
            min_left: float = 0.3) -> DataFrame:
    """The verdict on every row of ``docs``: ``doc_id``, the measures, ``base_failed``, ``text``
    without boilerplate lines, ``n_left`` (its words) and ``kept``.

    A line is boilerplate in a host (``source``; null is a host too) if more than
    ``line_limit`` different documents there hold it; exact copies count as one document.
    A document is depleted if less than ``min_left`` of its words remain. Repeated rows are
    judged alike.
    """
    lines = stored(line_hashes(docs), "line-hashes").select("doc_id", "digest", F.inline("lines"))
    common = (lines.select("digest", "hash").distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > line_limit).select("hash"))
    removed = (lines.select("doc_id", version("digest"), "at", "hash").join(common, "hash", "left_semi")
               .groupBy("doc_id", "version").agg(F.collect_set("at").alias("removed")))
    whole = keyed(docs).select("doc_id", version("digest"), "text").alias("whole")
    same = [F.col(f"whole.{c}").eqNullSafe(F.col(f"cut.{c}")) for c in ("doc_id", "version")]
    judged = measures(whole.join(removed.alias("cut"), same, "left").select("whole.doc_id", "text", "removed"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_left") >= min_left * F.col("n_words")))
