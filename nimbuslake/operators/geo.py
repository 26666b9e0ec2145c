"""Spatial queries over the place registry without comparing all pairs.

Points are placed on the sphere in 3-D kilometres and bucketed into a cubic
grid. Any two points whose straight-line (chord) distance is at most the cell
side lie in the same or adjacent cells, so candidates come from an equi-join
on the 27 neighbouring cells. Places sharing exact coordinates are collapsed
first, so a stack of duplicates does not multiply the candidate pairs."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.geo import EARTH_RADIUS_KM, chord_for_arc_km, haversine_km, unit_xyz_km, valid_coordinates
from nimbuslake.operators.components import connected_components
from nimbuslake.operators.dedup import distinct_rows

_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def coordinate_groups(locations: DataFrame) -> DataFrame:
    """Valid places collapsed by exact coordinates: smallest and second-smallest id and count."""
    valid = locations.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    g = valid.groupBy("latitude", "longitude").agg(
        F.min("location_id").alias("gid"), F.count(F.lit(1)).alias("n"))
    second = (valid.join(g.select("latitude", "longitude", "gid"), ["latitude", "longitude"])
              .where(F.col("location_id") != F.col("gid"))
              .groupBy("latitude", "longitude").agg(F.min("location_id").alias("second_id")))
    x, y, z = unit_xyz_km(F.col("latitude"), F.col("longitude"))
    return (g.join(second, ["latitude", "longitude"], "left")
            .withColumns({"x": x, "y": y, "z": z}))


def _cells(df: DataFrame, side: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(side)).cast("bigint").alias(f"c{c}") for c in ("x", "y", "z")]


def _neighbour_cells(side: float) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                               for a, b, c in _OFFSETS]))


def _candidates(queries: DataFrame, points: DataFrame, side: float) -> DataFrame:
    """Pairs (query group, point group) in adjacent cells of the given side."""
    q = queries.select("gid", "latitude", "longitude", "x", "y", "z", *_cells(queries, side))
    q = q.select("*", _neighbour_cells(side).alias("_o")).select(
        F.col("gid").alias("q_gid"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"),
        F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("z").alias("qz"),
        (F.col("cx") + F.col("_o.dx")).alias("cx"), (F.col("cy") + F.col("_o.dy")).alias("cy"),
        (F.col("cz") + F.col("_o.dz")).alias("cz"))
    p = points.select("gid", "latitude", "longitude", "x", "y", "z", *_cells(points, side))
    j = q.join(p, ["cx", "cy", "cz"]).where(F.col("gid") != F.col("q_gid"))
    chord = F.sqrt(F.pow(F.col("x") - F.col("qx"), 2) + F.pow(F.col("y") - F.col("qy"), 2)
                   + F.pow(F.col("z") - F.col("qz"), 2))
    return j.select("q_gid", "gid", chord.alias("chord"),
                    haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("latitude"), F.col("longitude")).alias("km"))


def nearest_groups(spark: SparkSession, groups: DataFrame) -> DataFrame:
    """For each coordinate group, the nearest other group (ties: smallest id).

    Grid levels double the cell side until every group is resolved: a best
    candidate within one cell side is certainly the nearest, because nothing
    closer can hide outside the adjacent cells. Each level's unresolved set is
    checkpointed, so the lineage stays short however many levels run."""
    n = max(groups.count(), 1)
    side = min(max(math.sqrt(4 * math.pi * EARTH_RADIUS_KM ** 2 / n) / 8, 0.5), 2 * EARTH_RADIUS_KM)
    pending = groups.select("gid", "latitude", "longitude", "x", "y", "z")
    found = []
    while True:
        cand = _candidates(pending, groups, side)
        best = cand.groupBy("q_gid").agg(F.min(F.struct("km", "gid", "chord")).alias("b"))
        last = side >= 2 * EARTH_RADIUS_KM
        ok = best if last else best.where(F.col("b.chord") <= side * (1 - 1e-9))
        found.append(ok.select(F.col("q_gid").alias("gid"), F.col("b.gid").alias("nearest_gid"),
                               F.col("b.km").alias("distance_km")))
        if last:
            break
        pending = pending.join(ok.select(F.col("q_gid").alias("gid")), "gid", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        side = min(side * 2, 2 * EARTH_RADIUS_KM)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def nearest_location(spark: SparkSession, locations: DataFrame) -> DataFrame:
    """Each valid place's nearest other valid place (ties: smallest id) and the distance."""
    valid = locations.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    groups = coordinate_groups(locations).checkpoint()
    near = nearest_groups(spark, groups)
    members = valid.join(groups.select("latitude", "longitude", "gid", "n", "second_id"), ["latitude", "longitude"])
    twin = F.when(F.col("n") > 1, F.struct(F.lit(0.0).alias("km"),
                                           F.when(F.col("location_id") == F.col("gid"), F.col("second_id"))
                                           .otherwise(F.col("gid")).alias("id")))
    other = F.when(F.col("nearest_gid").isNotNull(),
                   F.struct(F.col("distance_km").alias("km"), F.col("nearest_gid").alias("id")))
    j = members.join(near, "gid", "left").withColumn("_b", F.least(twin, other))
    return j.where(F.col("_b").isNotNull()).select(
        "location_id", F.col("_b.id").alias("nearest_id"), F.col("_b.km").alias("distance_km"))


def location_clusters(spark: SparkSession, locations: DataFrame, link_km: float = 50.0) -> DataFrame:
    """Clusters of valid places linked by chains of places at most ``link_km`` apart."""
    valid = locations.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    groups = coordinate_groups(locations).checkpoint()
    side = chord_for_arc_km(link_km) * (1 + 1e-9)
    cand = _candidates(groups, groups, side)
    edges = cand.where((F.col("km") <= link_km) & (F.col("q_gid") < F.col("gid"))).select(
        F.col("q_gid").alias("a"), F.col("gid").alias("b")).distinct()
    linked = connected_components(edges).withColumnRenamed("node", "gid")
    labels = groups.select("gid").join(linked, "gid", "left").select("gid", F.coalesce("component", "gid").alias("label"))
    members = valid.join(groups.select("latitude", "longitude", "gid"), ["latitude", "longitude"]).join(labels, "gid")
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "label").select("location_id", F.col("label").alias("component_id"), "component_size")


def k_nearest(spark: SparkSession, locations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` valid places nearest to each valid place (fewer, if there are no
    more), with their ``distance_km``; of equally far ones those with smaller ids.

    Places at the same coordinates share one list of ``k`` + 1, themselves
    included, and put no more than ``k`` + 1 of themselves into others' lists. A
    list is complete once it is full and its last entry lies within one cell
    side; the others go on with cells twice as wide. Each list is cut to its
    length before it is shuffled."""
    valid = locations.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    groups = coordinate_groups(locations).checkpoint()
    here = ["latitude", "longitude"]
    members = valid.join(groups.select(*here, "gid"), here).select("gid", "location_id").checkpoint()
    nth = F.row_number().over(Window.partitionBy("gid").orderBy("location_id"))
    listed = members.withColumn("_n", nth).where(F.col("_n") <= k + 1).select("gid", F.col("location_id").alias("neighbour_id")).checkpoint()
    n, widest = max(groups.count(), 1), 2 * EARTH_RADIUS_KM
    side = min(max(math.sqrt(4 * math.pi * EARTH_RADIUS_KM ** 2 / n) / 8, 0.5), widest)
    pending, lists = groups.select("gid", *here, "x", "y", "z"), []
    while True:
        own = pending.select(F.col("gid").alias("q_gid"), "gid", F.lit(0.0).alias("chord"), F.lit(0.0).alias("km"))
        near = _candidates(pending, groups, side).unionByName(own).join(listed, "gid")
        place = F.row_number().over(Window.partitionBy("q_gid").orderBy("km", "neighbour_id"))
        best = near.withColumn("_n", place).where(F.col("_n") <= k + 1).drop("gid").checkpoint()
        full = best.groupBy("q_gid").agg(F.count(F.lit(1)).alias("n"), F.max("chord").alias("chord"))
        if side < widest:
            full = full.where((F.col("n") == k + 1) & (F.col("chord") <= side * (1 - 1e-9)))
        lists.append(best.join(full.select("q_gid"), "q_gid", "left_semi"))
        pending = pending.join(full.select(F.col("q_gid").alias("gid")), "gid", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        side = min(side * 2, widest)
    found = reduce(DataFrame.unionByName, lists)
    others = members.join(found.withColumnRenamed("q_gid", "gid"), "gid").where("location_id <> neighbour_id")
    nth = F.row_number().over(Window.partitionBy("location_id").orderBy("km", "neighbour_id"))
    return others.withColumn("_n", nth).where(F.col("_n") <= k).select("location_id", "neighbour_id", F.col("km").alias("distance_km"))


def neighbour_temperatures(spark: SparkSession, obs: DataFrame, locations: DataFrame, k: int = 5, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each place's mean temperature per local day beside the plain mean of its
    ``k`` nearest places' means that day. A station that stands elsewhere than
    the registry says, or measures wrongly, differs day after day.

    A name stands for its valid registry row with the greatest id. Repeated
    observations count once."""
    valid = locations.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    places = valid.groupBy("name").agg(F.max(F.struct("location_id", "latitude", "longitude")).alias("r")).select("name", "r.*").checkpoint()
    names = places.select("location_id", "name")
    near = (k_nearest(spark, places, k).join(names, "location_id").select(F.col("name").alias("capital"), F.col("neighbour_id").alias("location_id"))
            .join(names, "location_id").select("capital", F.col("name").alias("neighbour")))
    temp = F.col("current.temp")
    timed = obs.where(F.col("current.dt").isNotNull() & temp.isNotNull() & ~F.isnan(temp)).join(
        names.select(F.col("name").alias("capital")), "capital", "left_semi")
    rows = distinct_rows(timed, ["capital", tm.local_day("current.dt", tz).alias("day"), temp.alias("temp")])
    days = rows.groupBy("capital", "day").agg(F.avg("temp").alias("avg_temp")).checkpoint()
    around = days.select(F.col("capital").alias("neighbour"), "day", F.col("avg_temp").alias("t")).join(near, "neighbour")
    means = around.groupBy("capital", "day").agg(F.count(F.lit(1)).alias("neighbours"), F.avg("t").alias("neighbour_temp"))
    return days.join(means, ["capital", "day"], "left").select(
        "capital", "day", "avg_temp", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_temp",
        (F.col("avg_temp") - F.col("neighbour_temp")).alias("difference"))
