"""Token files with directly addressable codes.

An id is split into 8-bit chunks.  Level 0 holds the lowest chunk of every id;
a continuation bitmap marks the ids that go on, and level 1 holds the next
chunk of just those, and so on.  A rank directory gives the number of marks
before every block of 512, so the place of a chunk on the next level, and with
it any single token, is found without decoding its neighbours.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.chunked_tokenizer import slices, tokenizer, vocabulary
from civicflow.llm.shared_files import new_name, open_new, open_random
from civicflow.session import cut_lineage, work_dir

MAGIC = b"TOKDAC01"
BLOCK = 512
POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)
#: A file is closed after this many ids, so a task's memory is bounded; a document stays in one file.
FILE_IDS = 2_000_000


def pack(ids: np.ndarray) -> bytes:
    """The levels of ``ids`` (unsigned 32-bit): chunks, continuation bitmap and rank directory of each."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(np.concatenate([more, np.zeros(-len(more) % BLOCK, bool)]), bitorder="little")
        before = np.concatenate([[0], np.cumsum(POPCOUNT[bits].reshape(-1, BLOCK // 8).sum(1, dtype=np.uint64))])
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes()
                      + bits.tobytes() + before.astype("<u8").tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return struct.pack("<B", len(levels)) + b"".join(levels)


class TokenFile:
    """Random access to the ids and documents of one file."""

    def __init__(self, stream):
        assert stream.read(8) == MAGIC, "not a token file"
        self.stream = stream
        n_docs, = struct.unpack("<Q", stream.read(8))
        self.offsets = np.frombuffer(stream.read(8 * (n_docs + 1)), "<u8").astype(np.int64)
        count, at, self.levels = stream.read(1)[0], stream.tell(), []
        for _ in range(count):
            stream.seek(at)
            n, = struct.unpack("<Q", stream.read(8))
            blocks = -(-n // BLOCK)
            bits = at + 8 + n
            ranks = bits + blocks * BLOCK // 8
            self.levels.append((at + 8, bits, ranks))
            at = ranks + 8 * (blocks + 1)

    def _read(self, at: int, size: int, kind=np.uint8) -> np.ndarray:
        self.stream.seek(at)
        return np.frombuffer(self.stream.read(size * np.dtype(kind).itemsize), kind)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop`` (exclusive), reading only their own chunks."""
        out, places, shift = np.zeros(stop - start, np.uint32), np.arange(stop - start), 0
        for chunks, bits, ranks in self.levels:
            if stop <= start:
                break
            out[places] |= self._read(chunks + start, stop - start).astype(np.uint32) << shift
            block = start // BLOCK
            span = self._read(bits + block * BLOCK // 8, -(-stop // 8) - block * BLOCK // 8)
            marks = np.unpackbits(span, bitorder="little")[:stop - block * BLOCK].astype(bool)
            skip = start - block * BLOCK
            start = int(self._read(ranks + 8 * block, 1, "<u8")[0]) + int(marks[:skip].sum())
            places = places[marks[skip:]]
            stop, shift = start + len(places), shift + 8
        return out

    def document(self, nth: int) -> np.ndarray:
        return self.ids(int(self.offsets[nth]), int(self.offsets[nth + 1]))


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every text's ids, each closed by ``end_id``, in ascending order of id.

    Returns one row per file, in order of ``task`` and ``nth``: its ``path``,
    the ``doc_ids`` in it and ``n_ids``.  Texts are encoded after sorting, so
    only text moves.  Rows with equal ids stand next to each other; a missing
    text is empty and has the end id alone.
    """
    spark = docs.sparkSession
    spec = vocabulary(spark, vocabulary_path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.selectExpr(f"`{id_col}` AS doc_id", f"coalesce(`{text_col}`, '') AS body")
    end = np.uint32(end_id).tobytes()

    def write(nth: int, ids: list, codes: list[bytes]) -> pa.RecordBatch:
        path = new_name(folder, ".tok")
        offsets = np.cumsum([0, *(len(c) // 4 for c in codes)]).astype("<u8")
        with open_new(path) as out:
            out.write(MAGIC + struct.pack("<Q", len(codes)) + offsets.tobytes())
            out.write(pack(np.frombuffer(b"".join(codes), "<u4")))
        return pa.RecordBatch.from_pylist(
            [{"task": TaskContext.get().partitionId(), "nth": nth, "path": path, "doc_ids": ids,
              "n_ids": int(offsets[-1])}],
            pa.schema([("task", pa.int32()), ("nth", pa.int32()), ("path", pa.string()),
                       ("doc_ids", pa.list_(id_type[0])), ("n_ids", pa.int64())]))

    id_type = [pa.int64()]

    def run(batches) -> Iterator[pa.RecordBatch]:
        own, ids, codes, size, nth = tokenizer(spec), [], [], 0, 0
        for batch in batches:
            id_type[0] = batch.schema.field("doc_id").type
            for part in slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("body").to_pylist()):
                    codes.append(own.encode(text) + end)
                    ids.append(doc_id)
                    size += len(codes[-1]) // 4
                    if size >= FILE_IDS:
                        yield write(nth, ids, codes)
                        ids, codes, size, nth = [], [], 0, nth + 1
        if ids:
            yield write(nth, ids, codes)

    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(
        run, f"task int, nth int, path string, doc_ids array<{kind}>, n_ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    earlier = lambda order: F.coalesce(F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_task = files.groupBy("task").agg(F.sum("n_ids").alias("n_ids")).select("task", earlier(Window.orderBy("task")).alias("before"))
    sizes = files.select("task", "path", earlier(Window.partitionBy("task").orderBy("nth")).alias("within")).join(
        by_task, "task").select("path", (F.col("before") + F.col("within")).alias("first"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = files.select("path", "doc_ids").join(sizes, "path").repartition(parts)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nth in range(batch.num_rows):
                with open_random(batch.column("path")[nth].as_py()) as stream:
                    file = TokenFile(stream)
                    first, n = batch.column("first")[nth].as_py(), len(file.offsets) - 1
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_ids")[nth].values,
                        pa.array(file.offsets[:-1] + first), pa.array(np.diff(file.offsets)),
                        pa.array([zlib.crc32(file.document(i).astype("<u4").tobytes()) for i in range(n)], pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, vocabulary_path: str, end_id: int = 1) -> DataFrame:
    """Write all documents to token files and return what reading them back gives."""
    folder = work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, vocabulary_path, folder, end_id))
