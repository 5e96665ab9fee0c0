"""How the tokens of two vocabularies line up in the same texts.

Both vocabularies cut the same bytes.  Where a token of each ends at the same
byte, the text has a joint cut: the two tokens are linked, and everything since
the cut before forms a group.  One state vector holds a pair of pointers for
every document of a run; each step compares the ends under all pointers at
once, moves the pointers that are behind, notes links and drops the documents
that are finished.  A long document takes part as several stretches, so that
the number of steps does not grow with its length.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicflow.llm.blocks import batch_of, by_size, run_names
from civicflow.llm.byte_pairs import ranked_coder
from civicflow.llm.chunked_tokenizer import byte_symbols, vocabulary
from civicflow.session import cut_lineage

RUN_BYTES = 3 << 20
STRETCH = 256  # tokens of the first vocabulary that one pair of pointers walks


class TokenBytes:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array(list(map(len, tokens)), np.int64)

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class BytePairSide:
    """A byte-level vocabulary; texts get a blank in front and special tokens count as plain text."""

    def __init__(self, spec):
        self.coder = ranked_coder(spec)
        symbols, loaded = byte_symbols(), json.loads(spec.value)
        ids = loaded["model"]["vocab"] | {t["content"]: t["id"] for t in loaded["added_tokens"]}
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(symbols[c] for c in token)
        self.bytes = TokenBytes(tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coder.encode(" " + t, special=False).tolist() for t in texts]


class PieceSide:
    """A vocabulary of pieces, which puts the blank in front by itself."""

    def __init__(self, spec):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec.value)
        single = regex.compile(r"<0x([0-9A-F]{2})>")
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        self.bytes = TokenBytes([
            bytes.fromhex(single.fullmatch(p)[1]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


_sides: dict[tuple, tuple[BytePairSide, PieceSide, list[str]]] = {}


def _both(byte_pairs, pieces) -> tuple[BytePairSide, PieceSide, list[str]]:
    """The worker's two vocabularies and their ids as text with each mark that can follow, built once per process."""
    key = hash(byte_pairs.value), hash(pieces.value)
    if key not in _sides:
        _sides.clear()
        a, b = BytePairSide(byte_pairs), PieceSide(pieces)
        many = max(len(a.bytes.tokens), len(b.bytes.tokens))
        _sides[key] = a, b, [f"{i}{mark}" for i in range(many) for mark in ",|;"]
    return _sides[key]


def joint_ends(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and of B that end at the same byte, in order.

    ``a_ends`` and ``b_ends`` are the ends of all tokens of a run of documents
    laid end to end; ``firsts`` are the documents' first tokens in A.
    """
    i = np.unique(np.concatenate([firsts, np.arange(0, len(a_ends), STRETCH)]))
    i = i[i < len(a_ends)]
    stop = np.append(i[1:], len(a_ends))
    j = np.searchsorted(b_ends, np.where(i > 0, a_ends[i - 1], 0), "right")
    links = [(i[:0], j[:0])]
    while len(i):
        a, b = a_ends[i], b_ends[j]
        same = a == b
        links.append((i[same], j[same]))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        i, j, stop = i[going], j[going], stop[going]
    i, j = (np.concatenate(side) for side in zip(*links))
    order = np.argsort(i)
    return i[order], j[order]


def _align(bodies: list[str], a_side: BytePairSide, b_side: PieceSide, names: list[str]) -> dict:
    """Per text: numbers of tokens and links, and the groups as text; and the pairs of all links in order."""
    coded = [(a, b) if body and a_side.bytes.joined(a) == b_side.bytes.joined(b) == b" " + body.encode() else ([], [])
             for body, a, b in zip(bodies, a_side.encode(bodies), b_side.encode(bodies))]
    sizes = np.array([(len(a), len(b)) for a, b in coded], np.int64).reshape(-1, 2)
    a_ids, b_ids = (np.fromiter((i for pair in coded for i in pair[side]), np.int64, sizes[:, side].sum()) for side in (0, 1))
    stops = np.cumsum(sizes, axis=0)
    i, j = joint_ends(np.cumsum(a_side.bytes.lengths[a_ids]), np.cumsum(b_side.bytes.lengths[b_ids]), stops[:, 0] - sizes[:, 0])

    # Groups in order: the tokens of A since the cut before, then those of B.  Each token's mark follows it.
    a_marks, b_marks = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_marks[i], b_marks[j] = 1, 2
    a_place = np.arange(len(a_ids)) + np.repeat(np.append(0, j + 1)[:-1], np.diff(i, prepend=-1))
    b_place = np.arange(len(b_ids)) + np.repeat(i + 1, np.diff(j, prepend=-1))
    labels = np.zeros(len(a_ids) + len(b_ids), np.int64)
    labels[a_place], labels[b_place] = 3 * a_ids + a_marks, 3 * b_ids + b_marks
    total = stops.sum(axis=1)
    groups = ["".join(map(names.__getitem__, labels[end - size:end].tolist()))[:-1] for end, size in zip(total, sizes.sum(axis=1))]
    per_text = np.diff(np.searchsorted(i, stops[:, 0]), prepend=0)
    return {"sizes": sizes, "groups": groups, "links": per_text, "pairs": a_ids[i] << 32 | b_ids[j]}


def _piece_model(spark: SparkSession, path: str):
    """The piece vocabulary, read once and broadcast; such a file holds under a MB whatever the data."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def align_tokens(docs: DataFrame, byte_pair_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The alignment of every text, and how often each pair of tokens is linked.

    The first frame has a row per document: ``doc_id``, ``n_a``, ``n_b``
    (tokens), ``n_groups``, ``groups_sha256`` (SHA-256 of ``a1,a2|b1;a3|b2``:
    ids of both sides, group by group; empty without tokens), ``run`` and ``links`` (positions of the links'
    pairs among the distinct pairs of the run, as packed integers).  The second
    has ``run``, ``pair`` (id of A times 2^32 plus id of B) and ``n`` for every
    distinct pair of a run.  Missing and empty texts have no tokens, nor have
    texts that one of the vocabularies does not give back byte by byte.
    Repeated rows and rows without an id stay as they are.
    """
    spark = docs.sparkSession
    specs = vocabulary(spark, byte_pair_path), _piece_model(spark, piece_path)
    rows = docs.selectExpr(f"`{id_col}` AS doc_id", f"coalesce(`{text_col}`, '') AS body")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"run long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, "
              "pair long, n long")
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        sides, names = _both(*specs), run_names()
        for batch in batches:
            for part in by_size(batch, "body", RUN_BYTES):
                name, found = next(names), _align(part.column("body").to_pylist(), *sides)
                pairs, at, counts = np.unique(found["pairs"], return_inverse=True, return_counts=True)
                at = at.astype(np.min_scalar_type(len(pairs)))
                links = [x.tobytes() for x in np.split(at, np.cumsum(found["links"])[:-1])]
                yield batch_of(fields, {
                    "run": np.full(part.num_rows, name), "doc_id": part.column("doc_id"),
                    "n_a": found["sizes"][:, 0], "n_b": found["sizes"][:, 1], "n_groups": found["links"],
                    "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]],
                    "links": links})
                yield batch_of(fields, {"run": np.full(len(pairs), name), "pair": pairs, "n": counts})

    found = cut_lineage(rows.mapInArrow(run, schema))
    return (found.where("pair IS NULL").drop("pair", "n"), found.where("pair IS NOT NULL").select("run", "pair", "n"))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``pair``, ``count`` (links of the whole corpus) and ``best`` (no other token of A is linked more often with its B)."""
    counts = cut_lineage(pairs.groupBy("pair").agg(F.sum("n").alias("count")))
    piece = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = counts.groupBy(piece.alias("b")).agg(F.max("count").alias("highest"))  # a row per token of B at most
    return counts.join(highest, piece == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_alignments(docs: DataFrame, byte_pair_path: str, piece_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every document's alignment with two sums over its links: ``n_best`` and ``count_sum``.

    ``n_best`` counts links whose pair is the corpus-wide most frequent one of
    its token of B, ties included; ``count_sum`` adds up how often each link's
    pair is linked in the whole corpus.  See :func:`align_tokens` for the rest.
    """
    aligned, pairs = align_tokens(docs, byte_pair_path, piece_path, id_col, text_col)
    valued = pairs.join(pair_counts(pairs), "pair").select(F.col("run").alias("of_run"), "pair", "count", "best")
    kind = aligned.schema["doc_id"].dataType.simpleString()

    def add_up(texts: pa.Table, values: pa.Table) -> pa.Table:
        values = values.sort_by("pair")
        count, best = (values.column(c).to_numpy() for c in ("count", "best"))
        at = [np.frombuffer(x, np.min_scalar_type(len(count))) for x in texts.column("links").to_pylist()]
        return pa.table({
            **{c: texts.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")},
            "n_links": pa.array([len(x) for x in at], pa.int64()),
            "n_best": pa.array([int(best[x].sum()) for x in at], pa.int64()),
            "count_sum": pa.array([int(count[x].sum()) for x in at], pa.int64()),
            "groups_sha256": texts.column("groups_sha256")})

    return aligned.groupBy("run").cogroup(valued.groupBy("of_run")).applyInArrow(
        add_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
