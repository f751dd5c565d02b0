"""WARC archives of captured pages, and their index merged from the sorted runs of the files."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexigeo.llm.distribute import stored
from lexigeo.session import new_work_dir
from lexigeo.sources.tables import read_table

LEAST_REVISITED = 1000
#: Files are read whole; with so few records, one reaches the reader's limit of 2 GB only if pages have 2 MB each when packed.
RECORDS_PER_FILE = 1_000
CRLF = "\r\n"
FIRST_CAPTURE = 1_735_689_600  # 2025-01-01T00:00:00Z, for pages without a capture time
INDEX = ("url_key string, captured string, id long, run string, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long")


def write_archives(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one WARC 1.1 record per page into gzipped files under ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISITED`` bytes, that with the
    largest id is stored as a response and the others as revisits of it.  A record
    ends with two line ends, which is the separator between lines of Spark's text
    writer, so archives go to any file system that Spark can write.  A null payload is
    empty; white space in a URL is percent-encoded, a null URL left out.  A page without
    an id is always a response, and so is each row that repeats the response's id.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = rows.where(F.octet_length("html") >= LEAST_REVISITED).select("id", "digest")
    first = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = large.join(first, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct()
    url = F.regexp_replace("url", r"\s", "%20")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    again = F.col("refers_to").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(
            F.timestamp_seconds(FIRST_CAPTURE + F.coalesce("id", F.lit(0)) % 1_000_000_000), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws(CRLF, *headers), F.lit(CRLF * 2), block)
    (rows.join(revisits, ["id", "digest"], "left").select(record.alias("value")).write
     .option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str) -> str:
    """A URL with its host reversed, so that the pages of a domain sort together."""
    host, slash, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an unzipped archive, one record in memory at a time."""
    while archive.readline():
        headers = {}
        while line := archive.readline().decode("utf-8").removesuffix(CRLF):
            name, value = line.split(": ", 1)
            headers[name] = value
        yield headers, archive.read(int(headers["Content-Length"]))
        archive.read(len(CRLF) * 2)


def _capture_id(name: str | None) -> int | None:
    value = (name or "none").rstrip(">").rpartition(":")[2]
    return None if value == "none" else int(value)


def _run_of_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index of each archive file, sorted by URL key, capture time and id."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for headers, block in records(gzip.open(pa.BufferReader(content.as_buffer()))):
                payload = block[block.index(b"\r\n\r\n") + 4 :]
                revisit = headers["WARC-Type"] == "revisit"
                digest = hashlib.sha1(payload).hexdigest()
                if not revisit and headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                rows.append((url_key(headers.get("WARC-Target-URI", "")), headers["WARC-Date"],
                             _capture_id(headers["WARC-Record-ID"]), path, headers["WARC-Type"],
                             None if revisit else len(payload), headers["WARC-Payload-Digest"][5:],
                             _capture_id(headers.get("WARC-Refers-To"))))
            yield _index_batch(sorted(rows, key=_order))


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    kinds = {"url_key": text, "captured": text, "id": number, "run": text, "record_type": text,
             "payload_bytes": number, "payload_digest": text, "refers_to": number}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.record_batch({k: pa.array(c, t) for (k, t), c in zip(kinds.items(), columns)})


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so a row costs log2(k) comparisons."""
    k = len(runs)
    streams = [iter(run) for run in runs]
    heads: list = [next(s, None) for s in streams]
    keys = [None if h is None else _order(h) for h in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and keys[a] <= keys[b]

    loser = [-1] * max(k, 1)
    winner = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if beats(a, b) else (b, a)
    best = winner[1] if k > 1 else 0
    while k and keys[best] is not None:
        yield heads[best]
        heads[best] = next(streams[best], None)
        keys[best] = None if heads[best] is None else _order(heads[best])
        node = (best + k) // 2
        while node:
            if beats(loser[node], best):
                loser[node], best = best, loser[node]
            node //= 2


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of URL keys: the parts of all runs that fall into it, merged in order."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(row[3], []).append(row)
    out = []
    for row in merge_runs(list(runs.values())):
        out.append(row)
        if len(out) == 10_000:
            yield _index_batch(out)
            out = []
    yield _index_batch(out)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives under ``path``, ordered by URL key, capture time and id.

    Each file gives one sorted run.  The runs are cut at common key bounds, and each range is
    merged by a task of its own; its parts of a run are sent in order, and since a
    shuffle need not keep it, they are put in order before they are read.  A URL with very many captures may
    span ranges.  A revisit's payload length is that of the response it refers to, or null if that lies elsewhere.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = stored(files.mapInArrow(_run_of_file, INDEX), "capture-runs")
    sizes = runs.where("record_type = 'response'").groupBy(F.col("id").alias("refers_to"), "payload_digest").agg(
        F.max("payload_bytes").alias("_bytes"))
    found = runs.where("refers_to is not null").join(sizes, ["refers_to", "payload_digest"], "left").select(
        "url_key", "captured", "id", "run", "record_type", F.col("_bytes").alias("payload_bytes"), "payload_digest", "refers_to")
    whole = runs.where("refers_to is null").unionByName(found)
    order = ["url_key", "captured", "id"]
    return whole.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInArrow(_merged, INDEX)


def archived_pages(spark, data_dir):
    """Archive all pages, read the archives back and list what they hold."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_capture_index(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
