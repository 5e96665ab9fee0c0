"""Nearest stored point within a distance, by a grid of cells instead of comparing all pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

#: Parts of the greatest distance that are searched first.  In a crowded area
#: most points are settled there, so its large cells are hardly compared.
STEPS = (1 / 64, 1 / 8, 1.0)
#: Cells are this much wider than the distance, so rounding never hides a neighbour.
SLACK = 1.0001


def _known(df: DataFrame) -> DataFrame:
    """Points with both coordinates, which must lie within 1e15 of the origin."""
    return df.where((F.abs("x") < 1e15) & (F.abs("y") < 1e15))


def nearest_points(points: DataFrame, stored: DataFrame, max_distance: float) -> DataFrame:
    """(``x``, ``y``, ``id``, ``distance``) for each distinct point with a stored one at most ``max_distance`` away.

    ``points`` has ``x`` and ``y``, ``stored`` also ``id``; the nearest wins,
    of equally near ones the greatest id.  Points lacking a coordinate (NULL or
    NaN) match nothing.
    """
    left = cut_lineage(_known(points.select("x", "y")).distinct())
    places = cut_lineage(_known(stored.select("x", "y", "id")).groupBy("x", "y").agg(F.max("id").alias("id")))
    found = []
    for step in STEPS:
        reach = max_distance * step
        cell = lambda c: F.floor(F.col(c) / (reach * SLACK))
        around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
        asked = left.withColumn("cx", around("x")).withColumn("cy", around("y"))
        held = places.select(cell("x").alias("cx"), cell("y").alias("cy"), F.col("x").alias("px"), F.col("y").alias("py"), "id")
        distance = F.sqrt(F.pow(F.col("x") - F.col("px"), 2) + F.pow(F.col("y") - F.col("py"), 2))
        best = cut_lineage(asked.join(held, ["cx", "cy"]).select("x", "y", distance.alias("distance"), "id").where(
            F.col("distance") <= reach).groupBy("x", "y").agg(
            F.min(F.struct("distance", -F.col("id"))).alias("best")).select(
            "x", "y", (-F.col("best.col2")).alias("id"), "best.distance"))
        found.append(best)
        left = left.join(best, ["x", "y"], "left_anti")
    return reduce(DataFrame.unionByName, found)
