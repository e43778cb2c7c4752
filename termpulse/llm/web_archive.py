"""Web archives of individually compressed records that share a dictionary.

Each archive file starts with a skippable Zstandard frame that holds a
dictionary built from its own first records. Every record follows as a frame of
its own, compressed with that dictionary, so a single record can be read from
its offset and small pages still compress well. A page whose content was
archived under another page is written as a revisit that refers to it.

Tasks write whole files to the cluster's shared folder: first under a name of
the attempt, then renamed, so a task that runs again replaces its own file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termpulse.llm.folders import file_system
from termpulse.llm.tables import join_counted, written
from termpulse.session import new_run_dir

#: First bytes of the frame with the dictionary, as the WARC Zstandard specification has them.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Bytes of records that a dictionary is built from.
SAMPLE_BYTES = 2 << 20
#: Bytes from which on a new archive file begins.
ARCHIVE_BYTES = 32 << 20
#: Smaller contents are always archived in full.
MIN_REVISIT_BYTES = 100
SUFFIX = ".warc.zst"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "archive string, record_offset long, record_bytes long"
)


def record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``first`` with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%~") if url else f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes) -> tuple[int, int, str, str, int | None]:
    """Page, size and digest of the full payload, record type and the page that it refers to."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if int(fields["Content-Length"]) != len(block) - 4:
        raise ValueError(f"record {fields['WARC-Record-ID']} has another length than it says")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    page = int(fields["WARC-Record-ID"][10:-1])
    if kind == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        return page, size, digest, kind, int(fields["WARC-Refers-To"][10:-1])
    if (found := hashlib.sha256(payload).hexdigest()) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} has another payload than it was written with")
    return page, len(payload), found, kind, None


def compress(records: list[bytes], dictionary: zstandard.ZstdCompressionDict | None) -> bytes:
    compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_content_size=True)
    return b"".join(map(compressor.compress, records))


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they are too few or too small for one."""
    if sum(map(len, records)) < 8 * 1024 or len(records) < 8:
        return None
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records, k=256, d=8)
    except zstandard.ZstdError:  # too little in common
        return None


def archives(records: Iterator[bytes]) -> Iterator[bytes]:
    """Contents of archive files that hold the records in order."""
    sample: list[bytes] = []
    parts: list[bytes] = []
    dictionary, started, size = None, False, 0

    def start() -> None:
        nonlocal dictionary, started, size
        dictionary, started = build_dictionary(sample), True
        if dictionary:
            content = dictionary.as_bytes()
            parts.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        parts.append(compress(sample, dictionary))
        size = sum(map(len, parts))
        sample.clear()

    for one in records:
        if not started:
            sample.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                start()
            continue
        parts.append(compress([one], dictionary))
        size += len(parts[-1])
        if size >= ARCHIVE_BYTES:
            yield b"".join(parts)
            parts.clear()
            started, size = False, 0
    if sample:
        start()
    if parts:
        yield b"".join(parts)


def read_archive(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed size and content of each record of an archive file."""
    view, at, dictionary = memoryview(content), 0, None
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", view, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(bytes(view[8:at]))
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(view):
        start, frame, parts = at, decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at : at + (16 << 10)]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield start, at - start, b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Archive every page (``page_id, url, html``) under ``folder``, which all executors must share.

    Null html counts as empty. Of pages with equal content of at least
    ``MIN_REVISIT_BYTES``, the one with the smallest id is archived in full and
    the others as revisits. Rows that repeat a page are written as often.
    """
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    copied = (
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("digest", "first")
    )
    rows = join_counted(rows, written(copied, "copied-pages"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        task = TaskContext.get()
        pages_ = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))
        records = (record(i, url, text.encode(), digest, first, date) for i, url, text, digest, first in pages_)
        names = []
        for n, content in enumerate(archives(records)):
            name = f"part-{task.partitionId():06d}-{n:04d}{SUFFIX}"
            attempt = posixpath.join(path, f".{name}.{task.taskAttemptId()}")
            with fs.open_output_stream(attempt) as out:
                out.write(content)
            fs.move(attempt, posixpath.join(path, name))
            names.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["name"])

    rows.mapInArrow(write, "name string").write.format("noop").mode("append").save()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives under ``folder``, each decompressed and checked against its digest."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in schema.split(", ")]
        kinds = [pa.string() if column.endswith("string") else pa.int64() for column in schema.split(", ")]
        for batch in batches:
            for path, content in zip(*batch.columns):
                name = posixpath.basename(path.as_py())
                rows = [(*parse_record(text), name, at, size) for at, size, text in read_archive(content.as_py())]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = INDEX
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder)
    return files.select("path", "content").mapInArrow(parse, schema)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive the pages and return the index of what the archives hold."""
    folder = folder or new_run_dir(pages.sparkSession, "web-archive")
    write_archives(pages, folder)
    return read_index(pages.sparkSession, folder)
