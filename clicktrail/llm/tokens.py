"""Token ids in compact binary files.

A file holds the ids of many documents, one after the other.  Ids are cut into
blocks of fixed size; each block is transposed into planes, either one for
each of the four bytes of an id or one for each of its 32 bits, and every
plane is compressed with zstandard by itself.  High planes are almost constant
and vanish.  An index of chunks at the end allows reading any block alone.

Layout: the blocks' planes; the document ids and lengths; then the index as
JSON, its size as a little-endian 32-bit number, and ``MAGIC``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm import store
from clicktrail.llm.batches import portions
from clicktrail.llm.encoding import encoder
from clicktrail.session import fresh_dir, stored

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 18
PLANES = {"byte": 4, "bit": 32}
END_ID = 0


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The planes of a block of unsigned 32-bit ids, lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "bit":
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [np.packbits(p, bitorder="little").tobytes() for p in table.T]
    return [p.tobytes() for p in table.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of a block again."""
    table = np.array([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=count, bitorder="little"), axis=0, bitorder="little")
    return np.ascontiguousarray(table.T).view("<u4").reshape(-1)


class Writer:
    """Writes one file of ids."""

    def __init__(self, file, kind: str = "byte", block_ids: int = BLOCK_IDS):
        self.file, self.kind, self.block_ids = file, kind, block_ids
        self.pack, self.at, self.chunks = zstandard.ZstdCompressor(level=3).compress, 0, []
        self.waiting: list[np.ndarray] = []
        self.ids, self.lengths, self.held, self.total = [], [], 0, 0

    def add(self, doc_ids: Sequence[int | None], lengths: Sequence[int], ids: np.ndarray) -> None:
        """Append documents, whose ids follow each other."""
        self.ids.extend(doc_ids)
        self.lengths.extend(lengths)
        self.waiting.append(ids)
        self.held, self.total = self.held + len(ids), self.total + len(ids)
        if self.held >= self.block_ids:
            ready = np.concatenate(self.waiting)
            cut = len(ready) - len(ready) % self.block_ids
            for a in range(0, cut, self.block_ids):
                self.block(ready[a : a + self.block_ids])
            self.waiting, self.held = [ready[cut:]], len(ready) - cut

    def put(self, data: bytes) -> int:
        """Compress and write; returns the size."""
        packed = self.pack(data)
        self.file.write(packed)
        self.at += len(packed)
        return len(packed)

    def block(self, ids: np.ndarray) -> None:
        """Write one block and note it in the index."""
        at = self.at
        self.chunks.append({"at": at, "ids": len(ids), "planes": [self.put(p) for p in to_planes(ids, self.kind)]})

    def close(self) -> None:
        """Write what is left and the index."""
        if self.held:
            self.block(np.concatenate(self.waiting))
        table = {
            "at": self.at,
            "ids": self.put(np.array([i or 0 for i in self.ids], "<i8").tobytes()),
            "nulls": self.put(np.array([i is None for i in self.ids], np.uint8).tobytes()),
            "lengths": self.put(np.array(self.lengths, "<i8").tobytes()),
        }
        index = json.dumps({"chunks": self.chunks, "documents": table}).encode()
        self.file.write(index + len(index).to_bytes(4, "little") + MAGIC)
        self.file.close()


class Reader:
    """Reads a file of ids."""

    def __init__(self, file):
        self.file = file
        tail = self.span(file.size() - 12, 12)
        if tail[4:] != MAGIC:
            raise ValueError("not a file of token ids")
        size = int.from_bytes(tail[:4], "little")
        self.index = json.loads(self.span(file.size() - 12 - size, size))

    def span(self, at: int, size: int) -> bytes:
        """Bytes of the file."""
        self.file.seek(at)
        return self.file.read(size)

    def chunk(self, number: int) -> np.ndarray:
        """The ids of one block."""
        entry = self.index["chunks"][number]
        return from_planes(self.unpack(entry["at"], entry["planes"]), entry["ids"])

    def unpack(self, at: int, sizes: list[int]) -> list[bytes]:
        """Decompress pieces that follow each other from ``at`` on."""
        data, out, start = self.span(at, sum(sizes)), [], 0
        for size in sizes:
            out.append(zstandard.ZstdDecompressor().decompress(data[start : start + size]))
            start += size
        return out

    def documents(self) -> Iterator[tuple[int | None, Iterator[np.ndarray], int]]:
        """Each document's id, the pieces of its ids, which must be used before the next, and their number."""
        table = self.index["documents"]
        ids, nulls, lengths = self.unpack(table["at"], [table[k] for k in ("ids", "nulls", "lengths")])
        number, rest = 0, np.empty(0, "<u4")

        def pieces(count: int) -> Iterator[np.ndarray]:
            nonlocal number, rest
            while count:
                if not len(rest):
                    rest, number = self.chunk(number), number + 1
                yield rest[:count]
                count, rest = count - min(count, len(rest)), rest[count:]

        for doc_id, null, length in zip(np.frombuffer(ids, "<i8"), nulls, np.frombuffer(lengths, "<i8")):
            yield None if null else int(doc_id), pieces(int(length)), int(length)


def write_token_files(docs: DataFrame, tokenizer_json: str, planes: str = "byte", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode all documents, an end id after each, and write the ids in ascending order of ``doc_id``.

    ``tokenizer_json`` is the content of a tokenizer file.  Null texts are
    empty; a null ``doc_id`` comes first, and rows that share an id are in the
    order of their texts' hashes.  Files go to a new folder below the
    session's shared folder.  Returns one row per file: ``part`` (its place),
    ``path``, ``documents`` and ``ids``.
    """
    folder = fresh_dir(docs.sparkSession, "token_files")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, part = encoder(sent.value).encode, None, TaskContext.get().partitionId()
        for batch in batches:
            if writer is None:
                path, file = store.create(folder, f"part-{part:06d}", ".ids")
                writer = Writer(file, planes, block_ids)
            first = 0
            for texts in portions(batch.column("text"), most_bytes=4_000_000):
                ids, ends = encode(texts)
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                writer.add(doc_ids, np.diff(ends, prepend=0) + 1, np.insert(ids, ends, END_ID))
                first += len(texts)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [path], "documents": [len(writer.ids)], "ids": [writer.total]}
            )

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
    return stored(
        ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, "part long, path string, documents long, ids long"),
        "token_manifest",
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files hold: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``path`` of every document.

    ``start`` counts the ids of all documents before it, in all files.  The
    checksum covers the ids as little-endian unsigned 32-bit integers.  Only
    the list of files, one row each, is ordered in one task.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            start, rows = file_row["first"], []
            with store.read(file_row["path"]) as file:
                for doc_id, pieces, length in Reader(file).documents():
                    check = 0
                    for piece in pieces:
                        check = crc32(piece.tobytes(), check)
                    rows.append({"doc_id": doc_id, "start": start, "n_tokens": length, "ids_crc32": check, "path": file_row["path"]})
                    start += length
            yield pa.RecordBatch.from_pylist(rows, held)

    numbers = [pa.field(n, pa.int64()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")]
    held = pa.schema([*numbers, pa.field("path", pa.string())])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        scan, "doc_id long, start long, n_tokens long, ids_crc32 long, path string"
    )
