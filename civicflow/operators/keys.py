"""Dense surrogate keys and global row positions, computed without one-task windows.

Numbering members 0..n-1 in a global order is a classic single-partition
window.  Here the members are range-partitioned by the order (a distributed
sort), written once to the checkpoint directory so partition contents are
fixed, and each row's key is its partition's offset plus its position in the
partition.  The offsets are a table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import cut_lineage, stored_by

_POS = "__pos"
_RANK = "__rank"
_PART = "__part"
_OFFSET = "__offset"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total ``order``.

    ``order`` must make the order total (break ties on a unique column) for
    the positions to be reproducible.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.withColumn(_POS, F.monotonically_increasing_id())
    tagged = tagged.withColumn(_PART, F.shiftright(_POS, _ROW_BITS))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough for one task and for every executor.
    offsets = tagged.groupBy(_PART).count().select(_PART, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(_OFFSET))
    local = F.col(_POS).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(name, F.col(_OFFSET) + local)
    return numbered.select(*df.columns, name)


_MICROS_SHIFT = 10**17  # makes every representable timestamp's micros non-negative
_KEY_SPAN = 10**20  # room for any BIGINT shifted to be non-negative


def time_key_order(ts: Column, key: Column) -> Column:
    """One ``decimal(38,0)`` that orders rows like the pair (ts, key).

    A plain ``max``/``min`` over it runs as a hash aggregate, where the same
    over a struct needs a sort-based aggregate.
    """
    from civicflow.functions.time import ntz_to_micros

    def big(n: int) -> Column:
        return F.lit(str(n)).cast("decimal(38,0)")

    micros = ntz_to_micros(ts).cast("decimal(38,0)") + big(_MICROS_SHIFT)
    shifted_key = key.cast("decimal(38,0)") + big(2**63)
    return (micros * big(_KEY_SPAN) + shifted_key).cast("decimal(38,0)")


def number_groups(df: DataFrame, group: str, names: list[str], order: list[Column], name: str) -> dict[str, DataFrame]:
    """The rows of each of a few named groups, numbered 0.. in ``order`` by one sort of all of them."""
    ranked = stored_by(number_rows(df, [F.col(group), *order], _RANK), group)
    starts = {r[group]: r["start"] for r in ranked.groupBy(group).agg(F.min(_RANK).alias("start")).collect()}
    return {
        n: ranked.where(F.col(group) == n).withColumn(name, F.col(_RANK) - F.lit(starts.get(n, 0))).drop(_RANK)
        for n in names
    }


def number_members(
    rows: DataFrame,
    member_cols: list[str],
    first_seen: Column,
    key_name: str,
    ascending: bool = True,
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """Distinct members of ``rows`` numbered 0.. by first appearance.

    ``first_seen`` orders rows (for example the request key); a member's first
    appearance is its smallest (``ascending``) or largest value of it.  NULL
    members count as ordinary members.  ``extra_aggs`` are added to the member
    aggregation, for example the attribute value of the first row.
    """
    agg = F.min(first_seen) if ascending else F.max(first_seen)
    members = cut_lineage(
        rows.groupBy(*member_cols).agg(agg.alias("__first"), *(extra_aggs or []))
    )
    order = F.col("__first").asc() if ascending else F.col("__first").desc()
    tie = [F.col(c).asc_nulls_first() for c in member_cols]
    return number_rows(members, [order, *tie], key_name).drop("__first")
