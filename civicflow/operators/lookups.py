"""Dimension lookups with explicit NULL policies.

* ``lookup_exact``: plain equality; a NULL part never matches.
* ``lookup_null_safe``: NULL matches NULL.
* ``lookup_required``: a miss fails the job with an error naming the dimension.

When several dimension rows share the lookup key the greatest id wins, so a
lookup never multiplies rows.  Join strategy is left to the optimizer: adaptive
execution broadcasts a dimension only when its measured size is small and
otherwise sort-merges, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(dim: DataFrame, dim_keys: list[str], id_col: str, out: str) -> DataFrame:
    return dim.groupBy(*dim_keys).agg(F.max(id_col).alias(out))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    id_col: str,
    out: str | None = None,
    null_safe: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Left-join ``df`` to the greatest ``id_col`` of ``dim`` matching on ``on``.

    ``on`` maps a column of ``df`` to a column of ``dim``.  Adds ``out``
    (default ``id_col``); every input row appears exactly once.  With
    ``unique`` the caller guarantees one dimension row per key, which saves
    the reduction.
    """
    out = out or id_col
    dim_keys = list(on.values())
    renamed = {d: f"__d{i}" for i, d in enumerate(dim_keys)}
    reduced = dim.select(*dim_keys, F.col(id_col).alias(out)) if unique else _reduce(dim, dim_keys, id_col, out)
    reduced = reduced.select(*[F.col(d).alias(renamed[d]) for d in dim_keys], F.col(out))
    cond = None
    for left, right in on.items():
        lc, rc = df[left], reduced[renamed[right]]
        c = lc.eqNullSafe(rc) if null_safe else (lc == rc)
        cond = c if cond is None else cond & c
    joined = df.join(reduced, cond, "left")
    return joined.drop(*renamed.values())


def require(df: DataFrame, key_col: str, dimension: str) -> DataFrame:
    """Fail the job, naming ``dimension``, when any row has a NULL ``key_col``."""
    message = F.lit(f"missing required member in {dimension}")
    checked = F.when(F.col(key_col).isNull(), F.raise_error(message).cast("long")).otherwise(
        F.col(key_col)
    )
    return df.withColumn(key_col, checked)
