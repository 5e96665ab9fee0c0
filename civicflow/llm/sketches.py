"""Threshold-scaled fingerprints of documents.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so its size follows the document's.  Fingerprints of parts merge by
union, and the share of a short document inside a far longer one can be
estimated as well as the likeness of two equals.  The least hash is always
kept, so a text with a word has a non-empty fingerprint.

Half of the hashes are kept: a text of ten shingles has none below the
threshold once in a thousand times.  As text, a fingerprint takes about 5.3
bytes for each different shingle, or 0.8 for each byte of an ordinary text.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.chunked_tokenizer import slices
from civicflow.llm.shingles import shingle_sets

FRACTION = 1 / 2
#: Key ranges dealt to each shuffle partition.
RANGES = 4


def _below(shingles: np.ndarray, fraction: float) -> int:
    """How many hashes of a sorted set lie below the threshold."""
    return int(np.searchsorted(shingles, np.uint64(int(fraction * 2**64))))


def sketch(shingles: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """The hashes of a sorted set that lie below the threshold, and always the least one."""
    return shingles[:max(1, _below(shingles, fraction))]


def merge(a: np.ndarray, b: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """The fingerprint of two texts taken together (as sets of shingles)."""
    return sketch(np.union1d(a, b), fraction)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]))
    return int((both[1:] == both[:-1]).sum())


def containment(a: np.ndarray, b: np.ndarray, fraction: float = FRACTION) -> float | None:
    """Estimated share of ``a``'s shingles that ``b`` also has.

    Only hashes below the threshold count, as a longer text lacks the others
    whether it has the shingle or not; ``None`` if ``a`` has none there.
    """
    n = _below(a, fraction)
    return _common(a[:n], b) / n if n else None


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; two empty fingerprints are alike."""
    common = _common(a, b)
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def text_form(fingerprint: np.ndarray) -> str:
    """A fingerprint as text: Base64 of its sorted little-endian 64-bit hashes."""
    return base64.b64encode(fingerprint.astype("<u8").tobytes()).decode()


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents in ascending order of id, each key range followed by the first document after it.

    Ranges are cut at sampled quantiles of the ids.  Only the first document of
    each range is copied (``own`` is false there), and there are a fixed number
    of ranges for each shuffle partition, so the list of firsts is broadcast.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = RANGES * parts
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        # Missing ids come first, as in an ascending sort.
        known = ids.notna().to_numpy()
        out = np.zeros(len(ids), np.int32)
        out[known] = np.searchsorted(cuts, ids[known].to_numpy(np.int64), "right")
        return pd.Series(out)

    ranged = docs.withColumn("range", range_of("doc_id")).withColumn("tie", F.xxhash64("body"))
    ordered = Window.orderBy("range")  # over one row for each range
    firsts = ranged.groupBy("range").agg(F.min(F.struct("doc_id", "tie")).alias("first"))
    follow = firsts.select(
        F.coalesce(F.lag("range").over(ordered), F.max("range").over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"),
        F.col("first.doc_id").alias("first_id"), F.col("first.tie").alias("first_tie"))
    copies = ranged.join(F.broadcast(follow), F.col("doc_id").eqNullSafe(F.col("first_id"))
                         & (F.col("tie") == F.col("first_tie")))
    both = ranged.select("range", F.lit(True).alias("own"), "doc_id", "tie", "body").unionByName(
        copies.select(F.col("after").alias("range"), F.lit(False).alias("own"), "doc_id", "tie", "body"))
    return both.repartition(parts, "range").sortWithinPartitions("range", F.col("own").desc(), "doc_id", "tie")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness.

    The edited text has the last quarter of its code points replaced by as many
    from the start of the next document by id (all of it if shorter; the first
    document follows the last).  Returns ``doc_id`` (integer), ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.  A missing text is empty and has an empty fingerprint.
    """
    rows = docs.selectExpr(f"cast(`{id_col}` AS long) AS doc_id", f"coalesce(`{text_col}`, '') AS body")

    def run(batches):
        last = None  # range, own, id, text and fingerprint of the row before
        for batch in batches:
            for part in slices(batch):
                texts = part.column("body").to_pylist()
                new = list(zip(part.column("range").to_pylist(), part.column("own").to_pylist(),
                               part.column("doc_id").to_pylist(), texts, map(sketch, shingle_sets(texts))))
                chain = new if last is None else [last, *new]
                last = chain[-1]
                pairs = [(a, b) for a, b in zip(chain, chain[1:]) if a[1] and a[0] == b[0]]
                edited = [a[3][:len(a[3]) - len(a[3]) // 4] + b[3][:len(a[3]) // 4] for a, b in pairs]
                marks = list(map(sketch, shingle_sets(edited)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([a[2] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    pa.array([text_form(a[4]) for a, _ in pairs], pa.string()),
                    pa.array(list(map(text_form, marks)), pa.string()),
                    pa.array([likeness(a[4], m) for (a, _), m in zip(pairs, marks)], pa.float64()),
                    pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _in_order(rows).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
