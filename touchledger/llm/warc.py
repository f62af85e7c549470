"""WARC archives: writing them, and mending those compressed as one stream.

A ``.warc.gz`` file should hold every record as a gzip member of its own, so
that a reader can jump to any record.  Many tools compress the whole file as
one stream instead, which must be read from the start.  :func:`normalise`
inflates such a file once, piece by piece, writes every record as its own
member, and puts an index of offsets beside it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.files import each_file, new_file, new_folder, open_file
from touchledger.sources.sinks import ensure_checkpoint_dir

# Payloads shorter than this are stored again rather than referred to.
LEAST_REVISITED = 1000

_SALTS = 16
_PIECE = 1 << 18
_NO_PAGE = 1 << 64


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_PAGE if page_id is None else page_id % _NO_PAGE)}>"


def _page_of(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return None if number == _NO_PAGE else number - _NO_PAGE if number >= 1 << 63 else number


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One ``response`` record, or, with ``refers_to``, a ``revisit`` that leaves the payload out.

    The block is the HTTP response; a revisit keeps its header, so the
    payload's length stays known.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.insert(-1, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.insert(-1, f"WARC-Refers-To: {_record_id(refers_to)}")
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of every record of an uncompressed archive, one record in memory at a time."""
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            piece = stream.read(_PIECE)
            if not piece:
                if held.strip():
                    raise ValueError("the archive ends within a record's header")
                return
            held += piece
        fields = _fields(held[:end])
        size = end + 4 + int(fields["content-length"]) + 4
        if len(held) < size:
            held += stream.read(size - len(held))
        if len(held) < size:
            raise ValueError("the archive ends within a record")
        yield fields, held[:size]
        held = held[size:]


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Rewrite one compressed archive with a gzip member per record; the number of records.

    ``index`` gets a line per record: offset and length of its member, then its id.
    """
    at = records = 0
    with gzip.GzipFile(fileobj=source) as whole:
        for fields, record in split_records(whole):
            member = gzip.compress(record, 6, mtime=0)
            target.write(member)
            index.write(f"{at} {len(member)} {fields['warc-record-id']}\n".encode())
            at += len(member)
            records += 1
    return records


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """``archive, index, records`` of the mended copy of every archive (column ``archive``), written to ``folder``.

    The copies are written when this is called.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                with open_file(path) as source, new_file(folder, ".warc.gz") as (name, target), new_file(folder, ".idx") as (beside, index):
                    records = normalise(source, target, index)
                yield pd.DataFrame({"archive": [name], "index": [beside], "records": [records]})

    return each_file(archives.select("archive"), rewrite, "archive string, index string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of mended archives, found by their index.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    A response's length and digest are those of the payload read; a revisit's
    come from its header.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, beside in zip(batch["archive"], batch["index"], strict=True):
                rows = []
                with open_file(path) as archive, open_file(beside) as index:
                    for line in index.read().decode().splitlines():
                        offset, size, record_id = line.split(" ", 2)
                        archive.seek(int(offset))
                        record = zlib.decompress(archive.read(int(size)), 31)
                        fields, _ = next(split_records(io.BytesIO(record)))
                        block = record[record.index(b"\r\n\r\n") + 4 : -4]
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind = fields["warc-type"]
                        if kind == "response":
                            length, digest, other = len(payload), hashlib.sha1(payload).hexdigest(), None
                        else:
                            length = int(_fields(http)["content-length"])
                            digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                            other = _page_of(fields["warc-refers-to"])
                        rows.append((_page_of(record_id), length, digest, kind, other))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)

    return each_file(archives, read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least: int = LEAST_REVISITED) -> DataFrame:
    """``archive`` path of every archive written from ``page_id, url, html``, each compressed as one stream.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest id holds the payload and the others revisit it.  A null ``html``
    is an empty payload; a page without an id is stored without one.  An id that
    comes with several payloads has a record for each.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    held = pages.select(F.col("page_id").cast("long"), "url", body.alias("payload"))
    held = held.withColumn("digest", F.when(F.length("payload") >= least, F.sha1("payload")))
    long_ones = held.where("digest is not null").select("page_id", "digest")
    copies = long_ones.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A payload may be shared by a large part of all pages: spread it over several join keys.
    copies = copies.select("digest", "last", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    marked = long_ones.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int")).join(copies, ["digest", "salt"])
    revisits = marked.where("page_id < last").select("page_id", "digest", "last").distinct()
    records = held.join(revisits, ["page_id", "digest"], "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        whole = zlib.compressobj(1, wbits=31)
        with new_file(folder, ".warc.gz") as (path, out):
            batch = first
            while batch is not None:
                for page, url, payload, last in zip(batch["page_id"], batch["url"], batch["payload"], batch["last"], strict=True):
                    record = record_bytes(None if pd.isna(page) else int(page), url, payload, None if pd.isna(last) else int(last), date)
                    out.write(whole.compress(record))
                batch = next(batches, None)
            out.write(whole.flush())
        yield pd.DataFrame({"archive": [path]})

    # Ids as text: a column with nulls would pass through floating point.
    texts = records.select(F.col("page_id").cast("string"), "url", "payload", F.col("last").cast("string"))
    return texts.mapInPandas(write, "archive string").checkpoint()


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives, mend them, and read every record back."""
    ensure_checkpoint_dir(pages.sparkSession)
    folder = new_folder(pages.sparkSession, "archives")
    return read_archives(normalise_archives(write_archives(pages, f"{folder}/whole"), f"{folder}/records"))
