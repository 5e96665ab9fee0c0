"""How probable texts are under a byte model learned from a corpus, by context-tree weighting.

Every byte is eight yes-or-no decisions, each with its own tree of contexts:
the 0, 1, 2 ... bytes before it.  A node estimates its decision from its counts
(Krichevsky-Trofimov), and the tree's probability is a mixture over all ways to
cut it: each node weighs its own estimate against its children's, by how well
they explain the corpus.  Weights are summed up from the longest contexts to
the empty one and predictions are mixed on the way back.  A context that the
corpus never showed adds nothing to the mixture.

The counts stay distributed tables, which grow with the corpus, so their joins
are told to sort and merge instead of sending one side to every executor.  A text's probability is the product over
its runs of ``depth + 1`` bytes, so the values of a run's distinct byte
sequences are looked up once for many texts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicflow.llm.blocks import batch_of, by_size, in_large_parts, run_names, stored
from civicflow.llm.shingles import hashed_words

DEPTH = 5
#: Stands for the end of a text and for what lies before its start; UTF-8 never holds this byte.
END = b"\xff"
RUN_BYTES = 64 << 20
SLICE_BYTES = 2 << 20


def byte_sequences(bodies: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and each text's end, it and the ``depth`` bytes before, as one number; and sizes."""
    gap = END * depth
    raw = np.frombuffer(gap + gap.join(bodies) + gap, np.uint8)
    sizes = np.array([len(b) + 1 for b in bodies], np.int64)
    number = np.zeros(len(raw) - depth, np.int64)
    for k in range(depth + 1):
        number = number << 8 | raw[k:len(number) + k]
    return number[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * (depth - 1), sizes)], sizes


def _tally(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their weights."""
    at, distinct = pd.factorize(keys)
    return distinct, np.bincount(at, weights, len(distinct)).astype(np.int64)


def _log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 8 on."""
    z = x + 8
    shift = F.lit(1.0)
    for k in range(8):
        shift = shift * (x + k)
    series = 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5)
    return (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + series - F.ln(shift)


def _estimate(no: Column, yes: Column) -> Column:
    """Log-probability that the estimator gives to a sequence with so many noes and yeses."""
    return _log_gamma(no + 0.5) + _log_gamma(yes + 0.5) - _log_gamma(no + yes + 1.0) - math.log(math.pi)


def sequence_scores(sequences: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``key`` and ``value``: log10 of the probability of a sequence's last byte after the others.

    ``sequences`` has ``key`` (``depth + 1`` bytes as one number) and ``n``, how
    often the corpus holds it; sequences to be scored but not learned have 0.
    """
    step, byte = F.col("step"), F.col("key").bitwiseAND(255)
    # A decision is named by the context and the bits of the byte decided so far, after a leading 1.
    so_far = F.expr("shiftleft(1L, step) | shiftright(key & 255, 8 - step)")
    decisions = sequences.select("key", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("step")).select(
        "key", "n", (F.col("key") - byte).bitwiseOR(so_far).alias("node"), F.expr("shiftright(key & 255, 7 - step) & 1").alias("bit"))
    yes, own = F.col("bit") * F.col("n"), _estimate(F.col("no"), F.col("yes"))
    # What can be worked out from the counts again is not stored.
    tree = [stored(decisions.groupBy("node").agg(F.sum(F.col("n") - yes).alias("no"), F.sum(yes).alias("yes")), "contexts").withColumns(
        {"total": own, "share": F.lit(1.0)})]
    for level in range(depth - 1, -1, -1):
        nearer = F.col("node").bitwiseAND((1 << 8 * (level + 1)) - 1)
        merged = tree[-1].groupBy(nearer.alias("node")).agg(
            F.sum("no").alias("no"), F.sum("yes").alias("yes"), F.sum("total").alias("below")).withColumn("own", own)
        high = F.greatest("own", "below")
        total = high + F.ln(F.exp(F.col("own") - high) + F.exp(F.col("below") - high)) - math.log(2)
        tree.append(stored(merged.select("node", "no", "yes", total.alias("total")), "contexts").withColumn(
            "share", F.exp(own - math.log(2) - F.col("total"))))

    # mixed: share-weighted estimates of the shorter contexts; rest: the weight left for longer ones.
    chance = (F.col("yes") + 0.5) / (F.col("no") + F.col("yes") + 1)
    above = None
    for level, nodes in enumerate(reversed(tree)):
        if above is None:
            met = nodes.withColumns({"mixed": F.lit(0.0), "rest": F.lit(1.0), "before": F.lit(0.5)})
        else:
            nearer = F.col("node").bitwiseAND((1 << 8 * level) - 1)
            met = nodes.withColumn("nearer", nearer).join(above.hint("merge"), "nearer")
        known = F.col("no") + F.col("yes") > 0
        above = met.select(
            F.col("node").alias("nearer"),
            (F.col("mixed") + F.col("rest") * F.col("share") * chance).alias("mixed"),
            (F.col("rest") * (1 - F.col("share"))).alias("rest"),
            F.when(known, F.col("mixed") + F.col("rest") * chance).otherwise(F.col("before")).alias("before"))
    final = above.select(F.col("nearer").alias("node"), F.col("before").alias("p"))
    chosen = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return stored(decisions.join(final.hint("merge"), "node").groupBy("key").agg(F.sum(F.log10(chosen)).alias("value")), "sequences")


def _read_runs(rows: DataFrame, depth: int) -> DataFrame:
    """Texts by run, and each run's distinct words and byte sequences with how often they are to be learned."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"run long, doc_id {kind}, learned boolean, body binary, word boolean, key long, n long"
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def listed(name: int, seen: dict[bool, list]):
        for word, parts in seen.items():
            keys, n = _tally(*map(np.concatenate, zip(*parts)))
            yield batch_of(fields, {"run": np.full(len(keys), name), "word": np.full(len(keys), word), "key": keys, "n": n})

    def run(batches):
        names = run_names()
        name, size, seen = next(names), 0, {False: [], True: []}
        for batch in batches:
            for part in by_size(batch, "body", SLICE_BYTES):
                if size > RUN_BYTES:
                    yield from listed(name, seen)
                    name, size, seen = next(names), 0, {False: [], True: []}
                bodies = [t.encode().lower() for t in part.column("body").to_pylist()]
                learned = part.column("learned").to_numpy(zero_copy_only=False).astype(float)
                yield batch_of(fields, {"run": np.full(len(bodies), name), "doc_id": part.column("doc_id"),
                                        "learned": part.column("learned"), "body": bodies})
                sequences, sizes = byte_sequences(bodies, depth)
                words, lasts = hashed_words(bodies)
                seen[False].append(_tally(sequences, np.repeat(learned, sizes)))
                seen[True].append(_tally(words.view(np.int64), np.repeat(learned, np.diff(lasts, prepend=0))))
                size += sum(map(len, bodies))
        if size or seen[False]:
            yield from listed(name, seen)

    return stored(in_large_parts(rows, "body", RUN_BYTES // 2).mapInArrow(run, schema), "text-runs")


def score_texts(docs: DataFrame, learned: Column, depth: int = DEPTH, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the ``learned`` ones, and under plain word counts.

    Returns ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known``
    (those that the learned texts hold), ``train_tokens``, ``base_score`` (word
    counts plus one) and ``score`` (context-tree weighting over bytes, the end
    included).  A-Z count as lower case.  A missing text is empty; repeated
    rows count and are scored each; a missing condition means not learned.
    Words are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body"))
    found = _read_runs(rows, depth)
    texts = found.where("key IS NULL").select("run", "doc_id", "learned", "body")
    keys = found.where("key IS NOT NULL").select("run", "word", "key", "n")
    counts = stored(keys.groupBy("word", "key").agg(F.sum("n").alias("n")), "key-counts")

    words = counts.where("word")
    ends = texts.where("learned").count()
    in_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, size = in_words + ends, in_words + ends + distinct + (ends > 0) + 1
    end_value = math.log10((ends + 1) / size)
    values = words.select("word", "key", F.log10((F.col("n") + 1) / F.lit(float(size))).alias("value"), (F.col("n") > 0).alias("known"))
    values = values.unionByName(sequence_scores(counts.where("NOT word").select("key", "n"), depth).select(
        F.lit(False).alias("word"), "key", "value", F.lit(False).alias("known")))
    valued = keys.join(values.hint("merge"), ["word", "key"]).select(F.col("run").alias("of_run"), "word", "key", "value", "known")
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def add_up(texts: pa.Table, values: pa.Table) -> pa.Table:
        of_word = values.column("word").to_numpy()
        key, value, known = (values.column(c).to_numpy() for c in ("key", "value", "known"))
        word_at, sequence_at = pd.Index(key[of_word]), pd.Index(key[~of_word])
        word_value, word_known, sequence_value = value[of_word], known[of_word], value[~of_word]
        out = []
        for batch in texts.combine_chunks().to_batches():
            for part in by_size(batch, "body", SLICE_BYTES):
                bodies = part.column("body").to_pylist()
                sequences, sizes = byte_sequences(bodies, depth)
                words, lasts = hashed_words(bodies)
                at, firsts = word_at.get_indexer(words.view(np.int64)), np.append(0, lasts[:-1])
                sums = lambda x: np.diff(np.append(0.0, np.cumsum(x))[np.append(firsts, lasts[-1])])
                out.append(batch_of(fields, {
                    "doc_id": part.column("doc_id"), "learned": part.column("learned"), "n_tokens": lasts - firsts + 1,
                    "n_known": sums(word_known[at]).astype(np.int64) + (ends > 0), "train_tokens": np.full(len(bodies), tokens),
                    "base_score": sums(word_value[at]) + end_value,
                    "score": np.add.reduceat(sequence_value[sequence_at.get_indexer(sequences)], np.cumsum(sizes) - sizes)}))
        return pa.Table.from_batches(out, fields)

    return texts.groupBy("run").cogroup(valued.groupBy("of_run")).applyInArrow(add_up, schema)
