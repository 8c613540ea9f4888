"""Web archives: write pages as WARC records and read them back.

Each record is a gzip member of its own.  Pages with a payload that another
page already has become ``revisit`` records, which name that page and carry
the payload's headers but not the payload.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm import store
from clicktrail.session import fresh_dir, stored

PIECE = 1 << 16
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31


def record(page: str, url: str | None, payload: bytes, first: str | None) -> Iterator[bytes]:
    """The gzip member of a page's record: a revisit of page ``first``, or a response where that is null."""
    digest = sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = [http] if first is not None else [http, payload]
    block = sha256()
    for part in body:
        block.update(part)
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page}')}>",
        "WARC-Date": DATE,
        # Signs that could end the header line are escaped.
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Page-ID": page,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{block.hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(sum(map(len, body))),
    }
    if first is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{first}')}>"}
        fields["WARC-Refers-To-Page-ID"] = first
    pack = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    yield pack.compress("WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n")
    for part in body:
        for a in range(0, len(part), PIECE):
            yield pack.compress(part[a : a + PIECE])
    yield pack.compress(b"\r\n\r\n") + pack.flush()


class Archive:
    """Reads the records of an archive one after the other, holding a piece of one at a time."""

    def __init__(self, file):
        self.file, self.packed, self.plain, self.member = file, b"", b"", None

    def fill(self) -> bool:
        """Decompress some more of this record; false at its end."""
        while not self.member.eof:
            if not self.packed:
                self.packed = self.file.read(PIECE)
                if not self.packed:
                    raise ValueError("the archive ends inside a record")
            found = self.member.decompress(self.packed, PIECE)
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if found:
                self.plain += found
                return True
        return False

    def headers(self) -> tuple[str, dict[str, str], int]:
        """First line, fields and size of a header that ends in an empty line."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                raise ValueError("a header has no end")
        first, *lines = self.plain[:end].decode().split("\r\n")
        self.plain = self.plain[end + 4 :]
        return first, {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}, end + 4

    def content(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.plain and not self.fill():
                raise ValueError("a record is shorter than its content length")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece

    def records(self) -> Iterator[tuple[dict[str, str], dict[str, str], int]]:
        """WARC fields, HTTP fields and bytes of payload of every record, its digests verified."""
        while self.packed or (piece := self.file.read(PIECE)):
            self.packed = self.packed or piece
            self.member, self.plain = zlib.decompressobj(GZIP), b""
            version, fields, _ = self.headers()
            if not version.startswith("WARC/"):
                raise ValueError("not a WARC record")
            length = int(fields["content-length"])
            while len(self.plain) < length and b"\r\n\r\n" not in self.plain and self.fill():
                pass
            head = self.plain[: self.plain.find(b"\r\n\r\n") + 4]
            _, http, size = self.headers()
            block, payload = sha256(head), sha256()
            for part in self.content(length - size):
                block.update(part)
                payload.update(part)
            if b"".join(self.content(4)) != b"\r\n\r\n" or self.plain or self.fill():
                raise ValueError("a record is longer than its content length")
            if fields["warc-block-digest"] != f"sha256:{block.hexdigest()}" or (
                fields["warc-type"] == "response" and fields["warc-payload-digest"] != f"sha256:{payload.hexdigest()}"
            ):
                raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
            yield fields, http, length - size


def write_archives(pages: DataFrame, min_revisit_bytes: int = 100) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); returns ``path`` and ``records`` of each file.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the smallest ``page_id`` is a response and the others revisit it;
    rows that repeat the smallest id are responses too.  A null ``page_id``
    is never the smallest, unless all are null: then all are responses.  A
    null ``html`` is an empty payload.  Files go to a new folder below the
    session's shared folder.
    """
    folder = fresh_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha2(payload.cast("binary"), 256))
    # Stored: the copies of one page may then be split over tasks in the join.
    firsts = stored(
        pages.where(F.octet_length(payload) >= min_revisit_bytes)
        .groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 AND first IS NOT NULL").select("digest", "first"),
        "first_pages",
    )
    rows = pages.select("page_id", "url", payload.alias("html"), digest.alias("digest")).join(firsts, "digest", "left")
    revisited = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file, count = None, None, 0
        for batch in batches:
            if file is None and len(batch):
                path, file = store.create(folder, f"part-{TaskContext.get().partitionId():06d}", ".warc.gz")
            for page, url, html, first in zip(batch["page"], batch["url"], batch["html"], batch["first"]):
                for piece in record(page or "", url, html.encode("utf-8", "replace"), first):
                    file.write(piece)
            count += len(batch)
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    return stored(
        rows.select(F.col("page_id").cast("string").alias("page"), "url", "html", revisited.cast("string").alias("first"))
        .mapInPandas(write, "path string, records long"),
        "archive_manifest",
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``path``.

    Size and digest are those of the full payload, also where the record
    revisits it.  A damaged record raises an error.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "path"]
        for batch in batches:
            for path in batch["path"]:
                with store.read(path) as file:
                    rows = [
                        (
                            int(fields["warc-page-id"]) if fields["warc-page-id"] else None,
                            int(http["content-length"]),
                            fields["warc-payload-digest"].removeprefix("sha256:"),
                            fields["warc-type"],
                            int(first) if (first := fields.get("warc-refers-to-page-id")) else None,
                            path,
                        )
                        for fields, http, _ in Archive(file).records()
                    ]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return files.select("path").repartition(max(1, files.count()), "path").mapInPandas(
        scan, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, path string"
    )
