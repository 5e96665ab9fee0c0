"""Packing token pieces into as few fixed-length sequences as possible.

Lengths lie between 1 and the sequence length, so the whole corpus is
described by how often each length occurs.  Sequences are completed around the
largest length left: a branch-and-bound search enumerates fillings of the
remaining room, largest lengths first, keeps the best-fitting one as incumbent
and leaves branches that cannot waste less.  A filling is used as often as the
counts allow, so the plan stays small however many documents there are.  Each
piece then finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.byte_pairs import ranked_coder
from civicflow.llm.chunked_tokenizer import slices, vocabulary
from civicflow.session import cut_lineage

#: Fillings looked at for one sequence; the incumbent is used after that.
SEARCH_NODES = 2000


def best_filling(room: int, counts: np.ndarray) -> list[int]:
    """Lengths, largest first, that fill ``room`` with the least waste.

    ``counts[s]`` pieces of length ``s`` are left.  Each step takes a run of
    equal lengths, the longest first, so the search is never deeper than the
    number of different lengths in a filling.  A branch is left when all the
    shorter pieces together can't waste less than the incumbent; of equals the
    first, with the larger lengths, stays.
    """
    best, least, nodes = [], room, 0
    behind = np.cumsum(counts * np.arange(len(counts))).tolist()  # sum of all pieces up to each length

    def runs(room: int, top: int):
        for size in np.flatnonzero(counts[:min(room, top) + 1])[::-1].tolist():
            for many in range(min(room // size, int(counts[size])), 0, -1):
                yield size, many

    chosen, branches = [], [(room, runs(room, room))]
    while branches and least and nodes < SEARCH_NODES:
        room, steps = branches[-1]
        step = next(steps, None)
        if step is None:
            branches.pop()
            del chosen[-1:]
            continue
        size, many = step
        left = room - size * many
        if left < least:
            best, least = [*chosen, step], left
        if left - behind[min(left, size - 1)] < least:
            nodes += 1
            chosen.append(step)
            branches.append((left, runs(left, size - 1)))
    return [size for size, many in best for _ in range(many)]


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used, for ``counts[s]`` pieces of each length ``s``."""
    left, length, plan = counts.copy(), len(counts) - 1, []
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        filling = [largest, *best_filling(length - largest, left)]
        left[largest] += 1
        sizes, need = np.unique(filling, return_counts=True)
        times = int((left[sizes] // need).min())
        left[sizes] -= need * times
        plan.append((filling, times))
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """By length: first number, first sequence and offset of each run of places."""
    slots, taken, first = {}, {}, 0
    for filling, times in plan:
        offset = 0
        for size in filling:
            slots.setdefault(size, []).append((taken.get(size, 0), first, offset))
            taken[size] = taken.get(size, 0) + times
            offset += size
        first += times
    return {size: np.array(runs, np.int64) for size, runs in slots.items()}


def token_pieces(docs: DataFrame, vocabulary_path: str, end_id: int, length: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``length`` ids, each document closed by ``end_id``.

    Only longer documents are cut; their first piece is the shorter one.
    ``task`` and ``nth`` number the pieces of each length within a task.
    """
    spec = vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.selectExpr(f"`{id_col}` AS doc_id", f"coalesce(`{text_col}`, '') AS body")
    end = np.uint32(end_id).tobytes()

    def run(batches):
        own, seen, task = ranked_coder(spec), np.zeros(length + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch):
                owner, out = [], []
                for row, text in enumerate(part.column("body").to_pylist()):
                    codes = own.encode(text).astype("<u4").tobytes() + end
                    n = len(codes) // 4
                    stops = range((n - 1) % length + 1, n + 1, length)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - length) if piece else 0
                        owner.append(row)
                        out.append((piece, start, stop - start, zlib.crc32(codes[4 * start:4 * stop]), task, seen[stop - start]))
                        seen[stop - start] += 1
                columns = list(zip(*out)) or [()] * 6
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner, pa.int64())),
                     *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return cut_lineage(rows.mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"))


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 2, length: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sequence and offset of every piece of every document.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Sequences have no gaps.  A missing or
    empty text is one piece with the end id; repeated rows are packed each.
    """
    pieces = token_pieces(docs, vocabulary_path, end_id, length, id_col, text_col)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(length + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length at most
        counts[row["length"]] = row["n"]
    slots = _slots(plan_sequences(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(size), 2), np.int64)
        for value, rows in size.groupby(size).indices.items():
            runs, own = slots[value], number.to_numpy()[rows]
            at = runs[np.searchsorted(runs[:, 0], own, "right") - 1]
            out[rows] = np.stack([at[:, 1] + own - at[:, 0], at[:, 2]], 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    placed = pieces.join(firsts, ["length", "task"]).withColumn("at", place("length", F.col("first") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
