"""Documents linked by the Jaccard similarity of their word shingles.

Two sets with a similarity of at least ``t`` share a member among the first
``n - ceil(t n) + 1`` of each under any one order of all members.  Three such
orders filter the candidates: an order that puts frequent shingles last finds
them, and a pair's first members under two further orders, which are kept with
each set's name, must overlap as well before texts are fetched to verify it.

Which shingles are frequent is found round by round: a shingle shared by more
than ``FREQUENT`` sets moves to the end of the order, and only the documents
that had it among their first members take part again.  Known frequent
shingles are kept in a bitmap of fixed size.  A false hit merely moves a
shingle to the end for everyone, which is an order as good as any.

Groups are never expanded into all pairs.  Their members are first compared
with a few of them, which are all members of a small group.  After linked
documents have been merged, only pairs from different components of the larger
groups are left to compare: first the closest pair of any two components that
meet, and once those have merged too, all pairs that are still apart.  Before texts are fetched for a pair, parity
bitmaps of both sets, a few bytes long, must be close enough: they never
differ in more bits than the sets differ in members.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.blocks import remove, stored
from civicflow.llm.chunked_tokenizer import slices
from civicflow.llm.components import connected
from civicflow.llm.shingles import mix, shingle_sets
from civicflow.session import cut_lineage

FREQUENT = 200
ROUNDS = 3
BITMAP_BITS = 1 << 24
ORDERS = (1, 2)  # salts of the further orders
HEADS = 8  # members of a group with which all its members are compared first
BLOCK = 256  # members compared at once afterwards
LEAST_BYTES = 64  # of a bitmap, and what it is folded to for those comparisons


class Bitmap:
    """A set of 64-bit hashes in a fixed number of bits: no misses, some false hits."""

    def __init__(self, words: np.ndarray | None = None):
        self.words = np.zeros(BITMAP_BITS // 64, np.uint64) if words is None else words

    @classmethod
    def of(cls, hashes: DataFrame) -> "Bitmap":
        """The bitmap of a one-column frame of longs; at most ``BITMAP_BITS / 64`` rows reach the driver."""
        place = F.col(hashes.columns[0]).bitwiseAND(BITMAP_BITS - 1)
        found = hashes.select(
            F.shiftright(place, 6).alias("word"),
            F.expr(f"shiftleft(1L, cast({hashes.columns[0]} & 63 AS int))").alias("bit"),
        ).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
        out = cls()
        out.words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
        return out

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(BITMAP_BITS - 1)
        return (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _node(members: np.ndarray) -> int:
    """The signed 64-bit name of a set."""
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity(members: np.ndarray) -> bytes:
    """A bitmap of at least two bits a member; each member flips one."""
    bits = max(8 * LEAST_BYTES, 1 << (2 * len(members) - 1).bit_length())
    flips = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """In how many members two sets differ at least, from their bitmaps; the longer one is folded."""
    x, y = sorted((a, b), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)))
    return int(np.bitwise_count(x ^ y).sum())


def prefix_size(n: int, percent: int) -> int:
    """How many first members suffice so that two similar sets share one of them."""
    return n + percent * n // -100 + 1


def first_members(members: np.ndarray, percent: int) -> bytes:
    """The first members of a set under each of the further orders, by half of their bits."""
    k = prefix_size(len(members), percent)
    return b"".join((np.partition(mix(members, salt), k - 1)[:k] >> np.uint64(32)).astype("<u4").tobytes() for salt in ORDERS)


def orders_agree(a: bytes, b: bytes) -> bool:
    """Whether two sets may share one of their first members under every further order."""
    both = zip(*(np.frombuffer(side, "<u4").reshape(len(ORDERS), -1) for side in (a, b)))
    return all(np.isin(x, y).any() for x, y in both)


def _prefix(members: np.ndarray, frequent: Bitmap, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first members with the frequent ones last, and which of them are frequent."""
    late = frequent.has(members)
    order = np.concatenate([members[~late], members[late]])[:prefix_size(len(members), percent)]
    return order, np.arange(len(order)) >= len(members) - late.sum()


def document_sets(docs: DataFrame, percent: int) -> DataFrame:
    """The ids and hashes of ``docs``, ``n_shingles``, ``node`` (name of the set, null if empty), its bitmap and first members."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("body").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("doc_key"), part.column("text_key"), pa.array(map(len, sets), pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array(map(parity, sets), pa.binary()),
                    pa.array([first_members(s, percent) if len(s) else None for s in sets], pa.binary()),
                ], ["doc_id", "doc_key", "text_key", "n_shingles", "node", "marks", "firsts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.withColumn("text_key", F.xxhash64("body")).mapInArrow(
        run, f"doc_id {kind}, doc_key long, text_key long, n_shingles long, node long, marks binary, firsts binary"), "sets")


def _postings(docs: DataFrame, percent: int, before: Bitmap | None, frequent: Bitmap, last: bool) -> DataFrame:
    """(``token``, ``node``, ``known``) for the first members of the sets that take part in this round.

    Equal sets of a run of rows count once.  Before the last round, a shingle
    that is already frequent within the run leaves as one row without a node.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((before.words if before else None, frequent.words))

    def run(batches):
        old, new = (None if w is None else Bitmap(w) for w in shared.value)
        for batch in batches:
            for part in slices(batch, 2000):
                tokens, nodes, known = [], [], []
                for name, members in {_node(s): s for s in shingle_sets(part.column("body").to_pylist()) if len(s)}.items():
                    if old is not None:
                        first, late = _prefix(members, old, percent)
                        if not (new.has(first) & ~late).any():
                            continue
                    first, late = _prefix(members, new, percent)
                    tokens.append(first)
                    known.append(late)
                    nodes.append(np.full(len(first), name))
                if not tokens:
                    continue
                tokens, nodes, known = map(np.concatenate, (tokens, nodes, known))
                valid = np.ones(len(tokens), bool)
                if not last:
                    values, at, counts = np.unique(tokens, return_inverse=True, return_counts=True)
                    many = (counts > FREQUENT)[at] & ~known
                    keep = ~many
                    marks = values[counts > FREQUENT]
                    marks = marks[~new.has(marks)]
                    valid = np.concatenate([np.ones(keep.sum(), bool), np.zeros(len(marks), bool)])
                    tokens = np.concatenate([tokens[keep], marks])
                    nodes = np.concatenate([nodes[keep], np.zeros(len(marks), np.int64)])
                    known = np.concatenate([known[keep], np.zeros(len(marks), bool)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.view(np.int64)), pa.array(nodes, mask=~valid), pa.array(known)],
                    ["token", "node", "known"])

    return docs.select("body").mapInArrow(run, "token long, node long, known boolean")


def _repeated(postings: DataFrame) -> DataFrame:
    """The postings whose token has another posting or no node; most tokens stand alone and go here."""
    parts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        held, met = None, False  # the last row so far, and whether its token came before it
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            token = table.column("token").to_numpy()
            same = token[1:] == token[:-1]
            keep = np.concatenate([[met], same]) | np.concatenate([same, [False]]) | table.column("node").is_null().to_numpy()
            met = bool(keep[-1])
            held = batch.slice(batch.num_rows - 1)
            yield from table.slice(0, len(token) - 1).filter(pa.array(keep[:-1])).to_batches()
        if held is not None and met:
            yield held

    return postings.repartition(parts, "token").sortWithinPartitions("token").mapInArrow(
        run, "token long, node long, known boolean")


def candidate_groups(docs: DataFrame, percent: int) -> DataFrame:
    """(``token``, ``node``, ``n``, the members of the token): any two similar sets share a token here."""
    before, frequent, groups, rounds = None, Bitmap(), [], []
    for nth in range(ROUNDS):
        last = nth == ROUNDS - 1
        found = stored(_repeated(_postings(docs, percent, before, frequent, last)), "postings")
        rounds.append(found)
        if last:
            groups.append(found.select("token", "node"))
            break
        many = cut_lineage(
            found.where(~F.col("known")).groupBy("token")
            .agg(F.count("*").alias("n"), F.max(F.col("node").isNull()).alias("local"))
            .where((F.col("n") > FREQUENT) | F.col("local")).select("token"))
        groups.append(found.join(many, "token", "left_anti").select("token", "node"))
        new = Bitmap.of(many)
        if not new.words.any():
            break
        before, frequent = frequent, Bitmap(frequent.words | new.words)
    out = groups[0]
    for more in groups[1:]:
        out = out.unionByName(more)
    out = stored(out.distinct(), "postings")
    remove(*rounds)
    # Near copies share many tokens; of tokens with the same members one is enough.
    alike = out.groupBy("token").agg(
        F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"x{k}") for k in range(2)])
    one = alike.where(F.col("n") > 1).groupBy("n", "x0", "x1").agg(F.min("token").alias("token"))
    groups = cut_lineage(out.join(one.select("token", "n"), "token"))
    remove(out)
    return groups


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have the similarity."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that are similar; only texts that a pair needs are read in full.

    A pair first has to share first members under all further orders.
    """
    @F.pandas_udf("boolean")
    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([orders_agree(x, y) for x, y in zip(a, b)], dtype=bool)

    one, other = (nodes.select(F.col("node").alias(c), F.col("firsts").alias(f"{c}_firsts")) for c in "ab")
    pairs = cut_lineage(pairs.join(one, "a").join(other, "b").where(agree("a_firsts", "b_firsts")).select("a", "b"))
    named = cut_lineage(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
        .select("node", "doc_key"))
    wanted = docs.sparkSession.sparkContext.broadcast(Bitmap.of(named.select("doc_key")).words)

    def run(batches):
        bitmap = Bitmap(wanted.value)
        for batch in batches:
            batch = batch.filter(pa.array(bitmap.has(batch.column("doc_key").to_numpy().view(np.uint64))))
            for part in slices(batch):
                members = shingle_sets(part.column("body").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_key"), pa.array(map(_node, members), pa.int64()),
                    pa.array([m.tobytes() for m in members], pa.binary())], ["doc_key", "node", "members"])

    members = stored(
        docs.select("doc_key", "body").mapInArrow(run, "doc_key long, node long, members binary")
        .join(named, ["doc_key", "node"]).select("node", "members"), "members")

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(a, b)], dtype=bool)

    one, other = (members.select(F.col("node").alias(c), F.col("members").alias(f"{c}_members")) for c in "ab")
    links = stored(pairs.join(one, "a").join(other, "b").where(check("a_members", "b_members")).select("a", "b").distinct(), "links")
    remove(members)
    return links


def _blocks(members: DataFrame, *fields: str) -> DataFrame:
    """Groups of ``token`` dealt into blocks of about ``BLOCK`` members, so that no task holds a whole group."""
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK))
    return members.groupBy("token", block.alias("block")).agg(F.collect_list(F.struct(*fields)).alias("members"))


def _first_pairs(groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of each member with the heads of its groups, where sizes and bitmaps allow the similarity."""
    sized = cut_lineage(groups.join(nodes.select("node", "size"), "node"))
    member = F.struct("node", "size")
    heads = sized.groupBy("token").agg(F.array_distinct(F.concat(
        F.collect_list(F.when(F.col("n") <= HEADS, member)),
        F.array(*[F.min_by(member, F.xxhash64("node", F.lit(k))) for k in range(HEADS)]))).alias("heads"))
    met = _blocks(sized, "node", "size").join(heads, "token").select(F.explode("members").alias("x"), "heads").select(
        "x", F.explode("heads").alias("y"))
    pairs = met.where(
        (F.col("x.node") != F.col("y.node"))
        & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([least_difference(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) <= most
                          for x, y, most in zip(a, b, sizes * (100 - percent) // (100 + percent))], dtype=bool)

    one, other = (nodes.select(F.col("node").alias(c), F.col("size").alias(f"{c}_size"), F.col("marks").alias(f"{c}_marks"))
                  for c in "ab")
    return cut_lineage(cut_lineage(pairs).join(one, "a").join(other, "b").where(
        near("a_marks", "b_marks", F.col("a_size") + F.col("b_size"))).select("a", "b"))


def _close(met: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) from different parts whose sizes and bitmaps allow the similarity.

    Each row of ``met`` holds two arrays of members; all their pairs are
    compared in place.  With ``closest``, a task gives only the closest pair of
    any two parts that it meets.
    """
    def fields(side: pa.ListScalar):
        values = side.values
        marks = [np.frombuffer(m.as_buffer(), np.uint64) for m in values.field("marks")]
        folded = np.stack([np.bitwise_xor.reduce(m.reshape(-1, LEAST_BYTES // 8)) for m in marks])
        return *(values.field(f).to_numpy() for f in ("node", "size", "part")), marks, folded

    def near_pairs(a, b):
        """Differences and positions of the pairs whose sizes and folded bitmaps allow the similarity."""
        (_, a_size, a_part, a_marks, x), (_, b_size, b_part, b_marks, y) = a, b
        most = (a_size[:, None] + b_size) * (100 - percent) // (100 + percent)
        apart = np.bitwise_count(x[:, None] ^ y).sum(2, dtype=np.int64)
        near = (apart <= most) & (100 * np.minimum(a_size[:, None], b_size) >= percent * np.maximum(a_size[:, None], b_size))
        i, j = np.nonzero(near & (a_part[:, None] != b_part))
        if closest:  # one pair of each two parts
            order = np.argsort(apart[i, j], kind="stable")
            i, j = i[order], j[order]
            parts = np.sort(np.stack([a_part[i], b_part[j]], 1), axis=1)
            one = np.unique(parts, axis=0, return_index=True)[1]
            i, j = i[one], j[one]
        for k, n in zip(i.tolist(), j.tolist()):
            if len(a_marks[k]) == len(b_marks[n]) == LEAST_BYTES // 8 or least_difference(a_marks[k], b_marks[n]) <= most[k, n]:
                yield int(apart[k, n]), k, n

    def run(batches):
        best: dict[tuple[int, int], tuple[int, int, int]] = {}  # by pair of parts, or by pair of nodes

        def found():
            pairs = np.array(sorted({(min(a, b), max(a, b)) for _, a, b in best.values()}), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            for one, other in zip(batch.column("a"), batch.column("b")):
                a, b = fields(one), fields(other)
                for apart, i, j in near_pairs(a, b):
                    nodes = int(a[0][i]), int(b[0][j])
                    key = tuple(sorted((int(a[2][i]), int(b[2][j])) if closest else nodes))
                    if key not in best or apart < best[key][0]:
                        best[key] = apart, *nodes
                if len(best) > 1_000_000:
                    yield found()
                    best.clear()
        yield found()

    return cut_lineage(met.mapInArrow(run, "a long, b long").distinct())


def _apart(groups: DataFrame, nodes: DataFrame, links: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs to verify from those members of the larger groups that ``links`` have not brought together."""
    part = F.coalesce("component", "node").alias("part")
    labelled = cut_lineage(groups.where(F.col("n") > HEADS).join(connected(links), "node", "left").select("token", "n", "node", part))
    mixed = labelled.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    # The blocks repeat a bitmap for every group of its set, so they are compared as they come and never stored.
    # A group of one block has no other to meet and is not moved again.
    members = labelled.join(cut_lineage(mixed.select("token")), "token").join(nodes.drop("firsts"), "node")
    whole, dealt = (_blocks(members.where(size), "node", "size", "part", "marks")
                    for size in (F.col("n") <= BLOCK, F.col("n") > BLOCK))
    met = dealt.alias("a").join(dealt.alias("b"), F.expr("a.token = b.token AND a.block <= b.block"))
    return _close(whole.select(F.col("members").alias("a"), F.col("members").alias("b")).unionByName(
        met.select(F.col("a.members").alias("a"), F.col("b.members").alias("b"))), percent, closest)


def _components(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles`` and ``part`` (component, null without words) of every row."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(F.col(f"`{id_col}`")).alias("doc_key"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body"))
    sets = document_sets(rows, percent)
    nodes = stored(sets.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("marks").alias("marks"), F.first("firsts").alias("firsts"),
        F.min("doc_key").alias("doc_key")), "nodes")
    named = stored(sets.select("doc_id", "text_key", "n_shingles", "node"), "sets")
    remove(sets)
    groups = candidate_groups(rows, percent)

    tried = _first_pairs(groups, nodes, percent)
    links = _verified(tried, rows, nodes, percent)
    written = [nodes, named, links]

    for closest in (True, False):
        rest = stored(_apart(groups, nodes, links, percent, closest).join(tried, ["a", "b"], "left_anti"), "pairs")
        written.append(rest)
        if rest.isEmpty() and not closest:
            break
        more = _verified(rest, rows, nodes, percent)
        written.append(more)
        links, tried = links.unionByName(more), tried.unionByName(rest)

    part = F.coalesce("component", "node").alias("part")
    found = cut_lineage(named.join(connected(links), "node", "left").select("doc_id", "text_key", "n_shingles", part))
    remove(*written)
    return found


def linked_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every row.

    Two documents link when ``100 * intersection >= percent * union`` holds for
    their shingle sets.  A document without words links with nothing.  Repeated
    rows link with each other; a missing id takes part, and names no component
    that has another one.
    """
    named = _components(docs, id_col, text_col, percent)
    firsts = cut_lineage(named.where(F.col("part").isNotNull()).groupBy("part").agg(F.min("doc_id").alias("first_id")))
    return named.join(firsts, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One document of each group of near copies, and all documents without words.

    The smallest id stays, and of its texts the one with the smallest hash; a
    missing id gives way to any other.  Rows equal in id and text count as one
    document, of which one row stays.
    """
    named = _components(docs, id_col, text_col, percent).where(F.col("part").isNotNull())
    each = named.groupBy("part", "doc_id", "text_key").agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    firsts = each.groupBy("part").agg(F.min(place).alias("first"))
    marked = cut_lineage(each.join(firsts, "part").select("doc_id", "text_key", "n", (place == F.col("first")).alias("stays")))

    def among(pairs: DataFrame):
        return docs[f"`{id_col}`"].eqNullSafe(pairs["doc_id"]) & (
            F.xxhash64(F.coalesce(docs[f"`{text_col}`"], F.lit(""))) == pairs["text_key"])

    gone, repeated = marked.where("NOT stays"), marked.where("stays AND n > 1")
    if repeated.isEmpty():
        return docs.join(gone, among(gone), "left_anti")
    several = marked.where("NOT stays OR n > 1")
    return docs.join(several, among(several), "left_anti").unionByName(
        docs.join(repeated, among(repeated), "left_semi").dropDuplicates([id_col, text_col]))
