"""Web archives (WARC files) of pages, and one index over all of them.

Pages with equal payloads are stored once: the others refer to the first. Reading the
archives back gives one index run for each file, sorted by URL key and time. The runs are
cut at common places and merged range by range with a tree of losers, so the whole index is
in order and shows the history of captures of every URL.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.ordering import with_position
from folio.llm.texts import parts, stored

BREAK = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VOLUME = 64 << 20  # bytes
CHUNK = 16 << 10
GZIP = 31  # window bits of a gzip member
SAMPLED = 1_000
IN_RANGE = 100_000
SORTED_BY = ["key", "date", "page_id", "path", "offset"]
CAPTURE = [("key", "string"), ("date", "string"), ("page_id", "string"), ("path", "string"), ("offset", "long"), ("length", "long"), ("url", "string"),
           ("type", "string"), ("refers_to", "string"), ("digest", "string"), ("payload_bytes", "long")]
ENTRIES = f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in CAPTURE)}>>"


def url_key(url: str | None) -> str:
    """The URL in lower case with its host turned around, without scheme, ``www.``, the usual
    ports and the fragment, so that a site's pages stand together. Null and broken URLs
    keep what they have."""
    url = (url or "").lower()
    try:
        cut = urlsplit(url)
        host, port = (cut.hostname or "").removeprefix("www."), cut.port
    except ValueError:
        return url
    if not host:
        return url
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{place}){cut.path or '/'}" + (f"?{cut.query}" if cut.query else "")


def one_line(value: str) -> str:
    """A header value: blanks and control characters are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else quote(c, safe="") for c in value)


def record(page_id: str, url: str | None, date: str, digest: str, refers_to: str | None, payload: bytes) -> bytes:
    """A WARC record. A revisit ends after the page's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(page_id, safe='')}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {one_line(url)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>"]
    return "\r\n".join(lines).encode() + BREAK + block + BREAK


def packed(data: bytes) -> bytes:
    """A record as a gzip member of its own, by which readers can start at any record. It ends
    with a zero byte: where its size would end otherwise, an empty member follows."""
    zipped = zlib.compress(data, 6, GZIP)
    return zipped if zipped.endswith(b"\0") else zipped + zlib.compress(b"", 6, GZIP)


def unpacked(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Each gzip member in ``data``: where it starts and ends, and what it holds."""
    at = 0
    while at < len(data):
        start, member, held = at, zlib.decompressobj(GZIP), []
        while not member.eof:
            if at >= len(data):
                raise ValueError(f"record cut short at {start}")
            held.append(member.decompress(data[at:at + CHUNK]))
            at += CHUNK
        at = min(at, len(data)) - len(member.unused_data)
        yield start, at, b"".join(held)


def first_copies(pages: DataFrame, least: int) -> DataFrame:
    """``page_id, digest, refers_to`` for pages whose payload of at least ``least`` bytes another
    page with a smaller ``page_id`` has too."""
    long = pages.where(F.octet_length("payload") >= least).select("page_id", "digest")
    firsts = stored(long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-payloads")
    # At most a thousand payloads can have more than a thousandth of the copies each.
    often = F.col("n") * 1_000 > (firsts.agg(F.sum("n")).first()[0] or 0)
    common, others = firsts.where(often).drop("n"), firsts.where(~often).drop("n")
    rare = long.join(F.broadcast(common), "digest", "left_anti").join(others, "digest")
    return long.join(F.broadcast(common), "digest").unionByName(rare).where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str, date: str, least: int = 100) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) into WARC files of about
    64 MB under ``folder``.

    ``date`` is the time of the capture, such as ``2024-05-01T00:00:00Z``, or the name of a
    column with it, where null is written as 1970. Null texts are empty pages. Rows that repeat a ``page_id`` with the same
    text are records of the same kind. A null URL is left out of the record.
    """
    when = F.coalesce(F.col(date), F.lit("1970-01-01T00:00:00Z")) if date in pages.columns else F.lit(date)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", when.alias("date"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows = rows.join(first_copies(rows, least), ["page_id", "digest"], "left")
    texts = [F.col(c).cast("string").alias(c) for c in ("page_id", "url", "date", "digest", "refers_to")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in parts(batches, "payload"):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "date", "digest", "refers_to", "payload")]
            records, volumes = [], []
            for page_id, *row in zip(*columns, strict=True):
                records.append(packed(record(page_id or "", *row))[:-1])
                volumes.append(written // VOLUME)
                written += len(records[-1])
            yield pa.record_batch({"volume": pa.array(volumes, pa.int64()), "record": pa.array(records, pa.binary())})

    records = rows.select(*texts, "payload").mapInArrow(run, "volume long, record binary")
    # Spark writes a text's bytes as they are, and the zero byte that each record ends with.
    records.select("volume", F.col("record").cast("string")).write.partitionBy("volume").option("lineSep", "\0").text(folder)


def captures(path: str, data: bytes) -> Iterator[tuple]:
    """The records of one file, in the order of ``CAPTURE``. A payload that doesn't match its
    digest is an error."""
    for at, following, record in unpacked(memoryview(data)):
        if not record:  # an empty member
            continue
        body = record.index(BREAK) + len(BREAK)
        header = dict(line.split(": ", 1) for line in record[:body].decode().strip().split("\r\n")[1:])
        page = record.index(BREAK, body) + len(BREAK)
        length = int(record[body:page].rsplit(b"Content-Length: ", 1)[1])
        digest = header["WARC-Payload-Digest"].removeprefix("sha256:")
        name = lambda field: unquote(header[field][len("<urn:page:"):-1]) if field in header else None
        kind, url = header["WARC-Type"], header.get("WARC-Target-URI")
        if kind == "response" and hashlib.sha256(memoryview(record)[page:page + length]).hexdigest() != digest:
            raise ValueError(f"damaged record at {at} of {path}")
        yield (url_key(url), header["WARC-Date"], name("WARC-Record-ID"), path, at, following - at, url, kind, name("WARC-Refers-To"), digest, length)


def entries(found: list[list[tuple]]) -> pa.Array:
    kinds = {"string": pa.string(), "long": pa.int64()}
    flat = [row for run in found for row in run]
    columns = list(zip(*flat, strict=True)) or [()] * len(CAPTURE)
    values = pa.StructArray.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, CAPTURE, strict=True)], [name for name, _ in CAPTURE])
    ends = [0]
    for run in found:
        ends.append(ends[-1] + len(run))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """``entries`` of each archive file under ``folder``, sorted by URL key, time and page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                yield pa.record_batch({"entries": entries([sorted(captures(path, content.as_py()), key=lambda row: row[:5])])})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.where("length > 0").select("path", "content").mapInArrow(run, f"entries {ENTRIES}")


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All items of sorted lists in order. Each inner node of the tree keeps the list that lost
    there, so one path from a leaf to the root finds the next winner."""
    size = len(runs)
    left = [iter(run) for run in runs]
    heads = [(0, first) if (first := next(run, None)) is not None else (1,) for run in left]
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node:2 * node + 2], key=heads.__getitem__)
    winner = winners[1] if size > 1 else 0
    while size and heads[winner] != (1,):
        yield heads[winner][1]
        item = next(left[winner], None)
        heads[winner] = (1,) if item is None else (0, item)
        node = (winner + size) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def borders(runs: DataFrame, in_range: int, sampled: int) -> list[tuple]:
    """Entries that cut the merged index into ranges of about ``in_range`` captures. Each run
    gives one of ``sampled`` entries; of all these in order, every so many is a border."""
    places = F.sequence(F.lit(1), F.size("entries"), F.lit(sampled))
    sample = runs.where(F.size("entries") > 0).select(F.explode(F.transform(places, lambda i: F.element_at("entries", i.cast("int")))).alias("e")).select("e.*")
    numbered = with_position(sample.select(*SORTED_BY), [F.col(c) for c in SORTED_BY], "place")
    return sorted(tuple(r) for r in numbered.where(F.col("place") % max(1, in_range // sampled) == 0).select(*SORTED_BY).collect())


def merge_runs(runs: DataFrame, in_range: int = IN_RANGE, sampled: int = SAMPLED) -> DataFrame:
    """All captures of sorted index runs: ``range`` and ``place`` order them by URL key, time and
    page over the whole index. One URL's captures may lie in several ranges.

    The ranges' borders, one for ``in_range`` captures, are held by Spark's driver.
    """
    spark = runs.sparkSession
    cuts = spark.sparkContext.broadcast(borders(runs, in_range, sampled))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (r for b in batches for r in b.column("entries").to_pylist()):
            segments: dict[int, list[tuple]] = {}
            for entry in run:
                row = tuple(entry.values())
                segments.setdefault(bisect_right(cuts.value, row[:5]), []).append(row)
            if segments:
                yield pa.record_batch({"range": pa.array(list(segments), pa.int64()), "entries": entries(list(segments.values()))})

    def merge(table: pa.Table) -> pa.Table:
        segments = [[tuple(e.values()) for e in run] for run in table.column("entries").to_pylist()]
        rows = list(merged([[(row[:5], row) for row in run] for run in segments]))
        found = entries([[row for _, row in rows]]).values
        return pa.table([pa.array([table.column("range")[0].as_py()] * len(rows), pa.int64()), pa.array(range(len(rows)), pa.int64()), *found.flatten()],
                        names=["range", "place", *(name for name, _ in CAPTURE)])

    schema = ", ".join(["range long", "place long", *(f"{name} {kind}" for name, kind in CAPTURE)])
    return runs.mapInArrow(cut, f"range long, entries {ENTRIES}").groupBy("range").applyInArrow(merge, schema)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The merged index of all archives under ``folder``; see ``merge_runs``. Every payload is
    checked against its digest on the way. ``page_id`` and ``refers_to`` are text."""
    return merge_runs(stored(index_runs(spark, folder), "index-runs"))


def payloads(spark: SparkSession, folder: str, captured: DataFrame) -> DataFrame:
    """``captured`` (rows of the index of ``folder``) with the ``payload`` of each response, cut out
    of its file by its place. Revisits are left out: their payload is that of ``refers_to``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "content")
    found = captured.where("type = 'response'").join(files, "path")
    kept = found.select(*captured.columns, F.expr("substring(content, cast(offset + 1 as int), cast(length as int))").alias("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [zlib.decompress(raw, GZIP)[:-len(BREAK)][-n:] if n else b"" for raw, n in
                     zip(batch.column("payload").to_pylist(), batch.column("payload_bytes").to_pylist(), strict=True)]
            yield batch.set_column(batch.schema.get_field_index("payload"), "payload", pa.array(pages, pa.binary()))

    return kept.mapInArrow(run, kept.schema)
