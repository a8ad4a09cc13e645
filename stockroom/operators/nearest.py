"""The nearest suitable place on a sphere, found through a grid instead of comparing all pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root

EARTH_KM = 6371.0
#: Edges of grid cells, in radii; each search that finds nothing near goes on with the next.  The last spans the sphere.
CELLS = (1 / 128, 1 / 32, 1 / 8, 1 / 2, 2.0)

AXES = ("x", "y", "z")


def _on_sphere(rows: DataFrame) -> DataFrame:
    """Replace latitude and longitude by a point on the unit sphere, where distances need no special cases."""
    north, east = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return rows.withColumns(
        {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    )


def _distance(a: str, b: str) -> Column:
    """Kilometres along a great circle between two points of the unit sphere."""
    chord = F.sqrt(sum((F.col(f"{a}{i}") - F.col(f"{b}{i}")) ** 2 for i in AXES))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), chord / 2))


def nearest_match(
    seekers: DataFrame, places: DataFrame, keys: Sequence[str], fits: Column, place_id: str
) -> DataFrame:
    """Add to every seeker the nearest place with equal ``keys`` that ``fits``, and its distance in km.

    Both sides have ``latitude`` and ``longitude``; the other columns must differ in
    name apart from ``keys``.  Returns the seekers' columns, ``place_id`` (the
    smallest of equally near ones) and ``distance_km``; both are null if no place
    fits or a coordinate is missing.  Seekers must be distinct; those with a null
    elsewhere find nothing.  Seekers look at
    their own and the neighbouring cells of a grid; only those that found nothing
    as near as a cell is wide look again in a coarser one.
    """
    checkpoint_root(seekers.sparkSession)
    own = seekers.columns
    located = "latitude IS NOT NULL AND longitude IS NOT NULL"
    known = _on_sphere(places.where(located)).withColumnsRenamed({i: f"p{i}" for i in AXES})
    known = known.drop("latitude", "longitude").checkpoint()
    seekers = seekers.checkpoint()
    looking, found = _on_sphere(seekers.where(located)), []
    for width in CELLS:
        around = looking
        for i in AXES:
            cell = F.floor(F.col(i) / width)
            around = around.withColumn(f"cell {i}", F.explode(F.sequence(cell - 1, cell + 1)))
        cell_of_place = {f"cell {i}": F.floor(F.col(f"p{i}") / width) for i in AXES}
        near = around.join(known.withColumns(cell_of_place), [*keys, *cell_of_place]).where(fits)
        best = near.groupBy(*own).agg(F.min(F.struct(_distance("", "p").alias("km"), place_id)).alias("best"))
        # Whatever is nearer than a cell is wide lies in a neighbouring cell.
        settled = best.where(F.col("best.km") <= 2 * EARTH_KM * math.asin(min(1.0, width / 2))).checkpoint()
        found.append(settled)
        looking = looking.join(settled, own, "left_anti")
        if looking.isEmpty():
            break
    every = reduce(DataFrame.unionAll, found)
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in own]
    return seekers.alias("s").join(every.alias("t"), same, "left").select(
        *(F.col(f"s.{c}") for c in own), F.col(f"t.best.{place_id}"), F.col("t.best.km").alias("distance_km")
    )
