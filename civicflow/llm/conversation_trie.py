"""The tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node, named by a 128-bit digest of
its turns.  Nodes are dealt into shards, each a set of whole subtrees.  A shard
gives its nodes slots by a minimal perfect hash of their digests, scatters
their counts into flat arrays and adds them up through an array of parents'
slots, deepest nodes first.  A slot counts only if the digest stored there is
the one looked up.

A beginning that very many conversations share would make one shard of most of
the tree.  Nodes with too many turns beneath them therefore stand above the
shards: what their subtrees add up to is summed by parent first, and then these
few nodes are added up alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.shingles import mix
from civicflow.session import cut_lineage

#: Turns that a subtree may hold at least before it is split over several shards.
LEAST_SPLIT = 10_000
#: Nodes that a task adds up at once; subtrees are never divided.
CHUNK = 500_000

WORD = r"[^\x20\x09-\x0D]+"
SUMS = ["n_children", "n_leaves", "saved_tokens"]


class Slots:
    """A minimal perfect hash: every digest of a set gets its own slot from 0 on.

    Digests that hash to a place of their own take it; the others try again in
    the next, smaller round.
    """

    def __init__(self, digests: np.ndarray):
        self.rounds, self.digests, taken = [], np.zeros_like(digests), 0
        left = digests
        while len(left):
            size = len(left) * 5 // 4 + 1
            at = self._places(left, len(self.rounds), size)
            alone = np.bincount(at, minlength=size) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.rounds.append(slots)
            taken += int(alone.sum())
            found = slots[at]
            self.digests[found[found >= 0]] = left[found >= 0]
            left = left[found < 0]

    @staticmethod
    def _places(digests: np.ndarray, nth: int, size: int) -> np.ndarray:
        return ((mix(digests[:, 0], 2 * nth) ^ mix(digests[:, 1], 2 * nth + 1)) % np.uint64(size)).astype(np.int64)

    def of(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those outside the set."""
        out = np.full(len(digests), -1)
        for nth, slots in enumerate(self.rounds):
            without = np.flatnonzero(out < 0)
            out[without] = slots[self._places(digests[without], nth, len(slots))]
        known = out >= 0
        known[known] = (self.digests[out[known]] == digests[known]).all(axis=1)
        return np.where(known, out, -1)


def add_up(nodes: pa.Table) -> pa.Table:
    """Nodes of whole subtrees with their sums over those subtrees and the first conversation of each parent.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come in with what nodes
    outside the table add.
    """
    column = lambda name: nodes.column(name).to_numpy()
    digests, parents = (np.stack([column(p + c) for c in "ab"], 1).view(np.uint64) for p in ("", "parent_"))
    slots = Slots(digests)
    own, parent = slots.of(digests), slots.of(parents)
    parent[column("depth") == 0] = -1
    flat = {}
    for name in ("conv_id", "depth", *SUMS):
        flat[name] = np.zeros(len(own), np.int64)
        flat[name][own] = column(name)
    parent_slot = np.full(len(own), -1)
    parent_slot[own] = parent
    inner = parent_slot >= 0
    flat["n_children"] += np.bincount(parent_slot[inner], minlength=len(own))
    flat["n_leaves"][flat["n_children"] == 0] = 1
    order = np.argsort(flat["depth"], kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(flat["depth"][order])) + 1)
    for level in reversed(levels):
        level = level[inner[level]]
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(flat[name], parent_slot[level], flat[name][level])
    out = nodes.drop_columns(SUMS)
    for name in SUMS:
        out = out.append_column(name, pa.array(flat[name][own]))
    return out.append_column("parent_conv_id", pa.array(flat["conv_id"][parent], mask=parent < 0))


def _add_up_shards(nodes: DataFrame) -> DataFrame:
    """:func:`add_up` over partitions sorted by ``shard``, some whole shards at a time."""
    columns = ["a", "b", "parent_a", "parent_b", "depth", "conv_id", "n_convs", *SUMS]

    def run(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < CHUNK:
                continue
            table = pa.Table.from_batches(held)
            shard = table.column("shard").to_numpy()
            whole = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on
            if whole:
                yield from add_up(table.slice(0, whole).select(columns)).to_batches()
                held = table.slice(whole).to_batches()
        if held and sum(b.num_rows for b in held):
            yield from add_up(pa.Table.from_batches(held).select(columns)).to_batches()

    return nodes.mapInArrow(run, ", ".join(f"{c} long" for c in [*columns, "parent_conv_id"]))


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """``a``, ``b`` and SHA-256 of the ascending, comma-joined ids of the conversations that end there.

    Ids are joined where a distributed sort puts them; only the joined lists of
    a node meet in one task, which hashes them as they pass.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def joined(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            lists = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(lists)],
                                             ["a", "b", "first", "ids"])

    def hashed(batches) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        a, b, sha = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())],
                                          ["a", "b", "ends_sha256"])

    lists = ends.select("a", "b", "conv_id").repartitionByRange(parts, "a", "b", "conv_id").sortWithinPartitions(
        "a", "b", "conv_id").mapInArrow(joined, "a long, b long, first long, ids string")
    return lists.repartition(parts, "a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        hashed, "a long, b long, ends_sha256 string")


def _beginnings(turns: DataFrame) -> DataFrame:
    """A row per conversation and depth: digests of the beginning and of the one before, words of its last text.

    Only hashes of the texts are sorted by conversation.  ``left`` counts the
    turns from this one to the conversation's end.
    """
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"),
        F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    placed = slim.select("conv_id", "x", "y", "words", F.row_number().over(in_order).cast("long").alias("depth"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = {"a": F.xxhash64("depth", "x"), "b": F.xxhash64("depth", "y")}
    whole = placed.withColumns({c: F.bit_xor(own).over(so_far) for c, own in sides.items()}).withColumn(
        "left", F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth") + 1)
    return whole.select("conv_id", "depth", "a", "b", "words", "left",
                        *[F.col(c).bitwiseXOR(own).alias(f"parent_{c}") for c, own in sides.items()])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may list ids (``conv_id``) that have no turns.  Turns go by ``turn``, missing
    ones first, equal ones by a hash of their content; a missing role or text is
    empty.  Rows without a conversation id are left out; other columns are
    ignored; without conversations there is no node.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (words that need not be read again when each
    beginning is processed once, over the subtree) and ``ends_sha256`` (of the
    ids of the conversations that end at the node).
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(_beginnings(turns))
    top = {"a": F.lit(0), "b": F.lit(0), "parent_a": F.lit(0), "parent_b": F.lit(0), "depth": F.lit(0), "words": F.lit(0)}
    ids = rows.where("depth = 1").select("conv_id", "left")
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        ids = known.join(ids, "conv_id", "full_outer").fillna(0, ["left"])
    starts = ids.select("conv_id", "left", *[value.cast("long").alias(c) for c, value in top.items()])
    nodes = cut_lineage(rows.unionByName(starts).groupBy("a", "b").agg(
        *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "depth", "conv_id")],
        F.count("*").alias("n_convs"), F.sum("left").alias("beneath"),
        ((F.count("*") - 1) * F.min("words")).alias("saved_tokens"),
    ).withColumns({"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")}))

    most = max(LEAST_SPLIT, rows.count() // (4 * parts))
    above = (F.col("beneath") > most) | (F.col("depth") == 0)
    upper, lower = cut_lineage(nodes.where(above)), nodes.where(~above)
    # A subtree's nodes share the path of their smallest member, so it names the subtree's top for all of them.
    tops = rows.join(upper.select("a", "b"), ["a", "b"], "left_anti").groupBy("conv_id").agg(
        F.min_by(F.struct("a", "b"), "depth").alias("top"))
    shards = lower.join(tops, "conv_id").withColumn("shard", F.xxhash64("top")).repartition(parts, "shard").sortWithinPartitions("shard")
    summed = cut_lineage(_add_up_shards(shards))

    given = summed.where("parent_conv_id IS NULL").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
    fed = upper.join(given, ["a", "b"], "left").fillna(0, ["more_children", "more_leaves", "more_tokens"]).withColumns({
        "n_children": F.col("more_children"), "n_leaves": F.col("more_leaves"),
        "saved_tokens": F.col("saved_tokens") + F.col("more_tokens"), "shard": F.lit(0).cast("long")})
    upper_summed = cut_lineage(_add_up_shards(fed.repartition(1)))  # at most 4 * parts nodes of each depth

    parents = upper_summed.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("upper_conv_id"))
    linked = summed.join(parents, ["parent_a", "parent_b"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id")).drop("upper_conv_id")
    ends = rows.where("left = 1").select("a", "b", "conv_id").unionByName(starts.where("left = 0").select("a", "b", "conv_id"))
    return linked.unionByName(upper_summed).join(_hashed_ends(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *SUMS,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
