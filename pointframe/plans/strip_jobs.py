"""Jobs over flight strips: buildings, height correction and overlaps."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.crs import reproject_by_column
from ..operators.components import components, follow
from ..operators.spatial import link_within
from ..operators.tiles import highest_around, map_tiles, mean_around
from ..session import materialize
from ..sources.las_sink import output_root
from ..sources.tables import SUPPORTED_CRS, finite, normalized_crs, read_table

KEY = ["strip_id", "point_index"]
ONE_GRID = ("epsg:26911", "epsg:32611")


def strip_points(spark: SparkSession, folder: str, systems=ONE_GRID, where=None) -> DataFrame:
    """Distinct points, with their system, of the strips whose system is among ``systems``."""
    strips = read_table(spark, folder, "strip_files").select("strip_id", normalized_crs("crs").alias("crs")).distinct()
    points = read_table(spark, folder, "strip_points")
    points = points.where(where) if where is not None else points
    return points.dropDuplicates(KEY).join(strips.where(F.col("crs").isin(*systems)), "strip_id")


def building_groups(spark: SparkSession, folder: str, distance: float = 5.0, out_dir: str | None = None) -> DataFrame:
    """One row per building: a largest set of building points linked by steps of at most ``distance`` metres.

    Every building point is written to ``<out_dir>/points`` with ``building``, which ``<out_dir>/buildings`` lists, too.
    """
    points = strip_points(spark, folder, where=(F.col("classification") == 6) & finite("x", "y", "z"))
    out = output_root(spark, "building_groups", out_dir)
    link_within(materialize(points), distance, out="building").write.parquet(os.path.join(out, "points"))
    limits = [f(c).alias(f"{n}_{c}") for c in "xy" for n, f in (("min", F.min), ("max", F.max))]
    first = F.min(F.struct(*KEY)).alias("first")
    # Summed up per strip first, so that a very large building is spread over tasks.
    per_strip = (
        spark.read.parquet(os.path.join(out, "points"))
        .groupBy("building", "strip_id")
        .agg(F.min("point_index").alias("point_index"), F.count("*").alias("points"), *limits, F.max("z").alias("max_z"))
    )
    again = [f(f"{n}_{c}").alias(f"{n}_{c}") for c in "xy" for n, f in (("min", F.min), ("max", F.max))]
    found = per_strip.groupBy("building").agg(
        first, F.sum("points").alias("points"), F.count("*").alias("strips"), *again, F.max("max_z").alias("max_z")
    )
    found.select("building", "first.*", *found.columns[2:]).write.parquet(os.path.join(out, "buildings"))
    return spark.read.parquet(os.path.join(out, "buildings")).drop("building")


def building_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return building_groups(spark, folder)


def agree(pairs: pd.DataFrame) -> pd.DataFrame:
    """Corrections that make the strips of one group agree best, from ``a, b, cells, rise`` (b above a, summed).

    They solve the least-squares equations by conjugate gradients: for each strip, its mismatches with all others add up
    to zero.
    """
    strips, at = np.unique(np.concatenate([pairs.a, pairs.b]), return_inverse=True)
    a, b = at[: len(pairs)], at[len(pairs) :]
    cells, rise, n = pairs.cells.to_numpy(float), pairs.rise.to_numpy(float), len(strips)
    total = lambda at_a, at_b: np.bincount(a, at_a, n) + np.bincount(b, at_b, n)
    apply = lambda c: total(cells * (c[a] - c[b]), cells * (c[b] - c[a]))
    weight = total(cells, cells)
    correction, left = np.zeros(n), total(rise, -rise)
    small = 1e-13 * np.abs(left).max(initial=0)
    scaled = left / weight
    step, size = scaled.copy(), left @ scaled
    for _ in range(20 * n):
        if np.abs(left).max() <= small:
            break
        pushed = apply(step)
        length = size / (step @ pushed)
        correction += length * step
        left -= length * pushed
        scaled = left / weight
        size, before = left @ scaled, size
        step = scaled + size / before * step
    return pd.DataFrame({"strip_id": strips, "correction": correction - correction.mean()})


def strip_corrections(ground: DataFrame, cell: float = 20.0) -> DataFrame:
    """``strip_id, shared_cells, correction`` from ground points, by their mean heights in square cells.

    One row per pair of overlapping strips is all that a group of connected strips brings to one task.
    """
    at = [F.floor(F.col(c) / cell).alias(f"c{c}") for c in "xy"]
    heights = ground.groupBy("strip_id", *at).agg(F.avg("z").alias("height"))
    heights = materialize(heights.withColumn("strips", F.count("*").over(Window.partitionBy("cx", "cy"))))
    shared = heights.where("strips > 1")
    one, other = (shared.select("cx", "cy", F.col("strip_id").alias(n), F.col("height").alias(f"height_{n}")) for n in "ab")
    pairs = materialize(
        one.join(other, ["cx", "cy"])
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("cells"), F.sum(F.col("height_b") - F.col("height_a")).alias("rise"))
    )
    groups = components(pairs).withColumnRenamed("node", "a")
    solved = pairs.join(groups, "a").groupBy("component").applyInPandas(
        lambda rows: agree(rows), "strip_id bigint, correction double"
    )
    counts = heights.groupBy("strip_id").agg(F.count_if(F.col("strips") > 1).alias("shared_cells"))
    return counts.join(solved, "strip_id", "left").select("strip_id", "shared_cells", F.coalesce("correction", F.lit(0.0)).alias("correction"))


def strip_height_adjustment(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One height correction per strip; the strips' points are written with corrected heights to ``<out_dir>/points``."""
    ground = strip_points(spark, folder, where=(F.col("classification") == 2) & finite("x", "y", "z"))
    found = materialize(strip_corrections(ground))
    out = os.path.join(output_root(spark, "strip_height_adjustment", out_dir), "points")
    every = strip_points(spark, folder).join(found.select("strip_id", "correction"), "strip_id", "left")
    every.withColumn("z", F.col("z") + F.coalesce("correction", F.lit(0.0))).drop("correction").write.parquet(out)
    return found


def strip_height_adjustment_job(spark: SparkSession, folder: str) -> DataFrame:
    return strip_height_adjustment(spark, folder)


def overlapping(rectangles: DataFrame, key: str) -> DataFrame:
    """Pairs ``a < b`` of rectangles that share an area, with the shared rectangle's bounds.

    A rectangle lies in the few cells of the grid that suits its size, and looks for others there and on all coarser
    grids in use, so neither its size nor that of others makes it cover many cells.
    """
    size = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"), F.lit(1.0))
    level = F.ceil(F.log2(size)).cast("int")
    sized = materialize(rectangles.where("max_x > min_x and max_y > min_y").withColumn("level", level))

    def cells(df: DataFrame) -> DataFrame:
        side = F.pow(F.lit(2.0), F.col("grid"))
        span = lambda c: F.explode(F.sequence(F.floor(F.col(f"min_{c}") / side), F.floor(F.col(f"max_{c}") / side)))
        return df.withColumn("cx", span("x")).withColumn("cy", span("y"))

    grids = sized.agg(F.collect_set("level").alias("grids"))  # one row, with at most a few dozen sizes
    home = cells(sized.withColumn("grid", F.col("level")))
    looking = cells(sized.join(F.broadcast(grids)).withColumn("grid", F.explode(F.filter("grids", lambda g: g >= F.col("level")))))
    limits = [f"{n}_{c}" for c in "xy" for n in ("min", "max")]
    one = looking.select("grid", "cx", "cy", F.struct(F.col(key).alias("id"), "level", *limits).alias("one"))
    other = home.select("grid", "cx", "cy", F.struct(F.col(key).alias("id"), "level", *limits).alias("other"))
    shared = [
        f(F.col(f"one.{n}_{c}"), F.col(f"other.{n}_{c}")).alias(f"{n}_{c}")
        for c in "xy"
        for n, f in (("min", F.greatest), ("max", F.least))
    ]
    ids = [f("one.id", "other.id").alias(n) for n, f in (("a", F.least), ("b", F.greatest))]
    pairs = one.join(other, ["grid", "cx", "cy"]).where("one.id <> other.id").select(*ids, *shared)
    return pairs.where("max_x > min_x and max_y > min_y").dropDuplicates(["a", "b"])


def overlap_between_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of strips whose bounds overlap, with the shared area and each strip's points inside it."""
    raw = strip_points(spark, folder, SUPPORTED_CRS, where=finite("x", "y")).select(*KEY, "x", "y", "crs")
    points = materialize(reproject_by_column(raw, "crs", "epsg:26911").select("strip_id", "x", "y").where(finite("x", "y")))
    limits = [f(c).alias(f"{n}_{c}") for c in "xy" for n, f in (("min", F.min), ("max", F.max))]
    pairs = materialize(overlapping(points.groupBy("strip_id").agg(*limits), "strip_id"))
    sides = pairs.withColumn("strip_id", F.explode(F.array("a", "b")))
    inside = F.col("x").between(F.col("min_x"), F.col("max_x")) & F.col("y").between(F.col("min_y"), F.col("max_y"))
    counts = points.join(sides, "strip_id").where(inside).groupBy("a", "b").agg(
        *(F.count_if(F.col("strip_id") == F.col(n)).alias(f"points_{n}") for n in "ab")
    )
    area = (F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))
    return pairs.join(counts, ["a", "b"], "left").select(
        F.col("a").alias("strip_a"),
        F.col("b").alias("strip_b"),
        area.alias("area"),
        *(F.coalesce(f"points_{n}", F.lit(0).cast("bigint")).alias(f"points_{n}") for n in "ab"),
    )


def points_in_millimetres(spark: SparkSession, folder: str, classes: list[int]) -> DataFrame:
    """Points of the given classes on the common grid, x and y in whole millimetres."""
    wanted = F.col("classification").isin(classes) & finite("x", "y", "z")
    raw = strip_points(spark, folder, SUPPORTED_CRS, where=wanted).select(*KEY, "x", "y", "z", "crs", "classification")
    points = reproject_by_column(raw, "crs", "epsg:26911").where(finite("x", "y"))
    return points.select(*KEY, *(F.rint(F.col(c) * 1000).alias(c) for c in "xy"), "z", "classification")


def smooth_ground_by_tiles_job(
    spark: SparkSession, folder: str, radius: float = 25.0, tile: float = 200.0, origin: tuple[float, float] = (0.0, 0.0)
) -> DataFrame:
    """Each ground point's mean height over all ground points within ``radius`` metres, from any strip."""
    smooth = map_tiles(
        points_in_millimetres(spark, folder, [2]), mean_around, tile * 1000, radius * 1000, KEY, ["neighbours", "smooth_z"],
        f_args=(radius * 1000,), origin=tuple(o * 1000 for o in origin),
    )
    return smooth.withColumn("neighbours", F.col("neighbours").cast("bigint"))


def tree_inventory(
    spark: SparkSession, folder: str, crown: float = 10.0, around: float = 25.0, tile: float = 200.0, out_dir: str | None = None
) -> DataFrame:
    """Single trees: every high-vegetation point climbs to the highest such point within ``crown`` metres, to the top.

    A tree's height is that of its top above the mean ground within ``around`` metres.  Every vegetation point is
    written to ``<out_dir>/points`` with its tree's top.
    """
    points = materialize(points_in_millimetres(spark, folder, [2, 5]))
    high = points.where("classification = 5")
    steps = map_tiles(
        high, highest_around, tile * 1000, crown * 1000, KEY, ["top_strip", "top_index"],
        f_args=(crown * 1000,), cols=("x", "y", "z", *KEY),
    )
    top = F.struct(F.col("top_strip").cast("bigint").alias("strip_id"), F.col("top_index").cast("bigint").alias("point_index"))
    climbed = follow(materialize(steps.select(F.struct(*KEY).alias("node"), top.alias("end"))))
    out = os.path.join(output_root(spark, "tree_inventory", out_dir), "points")
    climbed.select("node.*", F.col("end").alias("tree")).write.parquet(out)
    trees = spark.read.parquet(out).groupBy("tree").agg(F.count("*").alias("points")).select("tree.*", "points")
    tops = materialize(high.join(trees, KEY))
    both = points.where("classification = 2").withColumn("top", F.lit(0)).unionByName(
        tops.drop("points").withColumn("top", F.lit(1))
    )
    ground = map_tiles(
        both, mean_around, tile * 1000, around * 1000, KEY, ["n", "ground"], f_args=(around * 1000,), cols=("x", "y", "z", "top")
    )
    height = F.when(F.col("n") > 0, F.col("z") - F.col("ground"))
    metres = [(F.col(c) / 1000).alias(c) for c in "xy"]
    return tops.join(ground, KEY, "left").select(*KEY, *metres, "z", "points", height.alias("height"))


def tree_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return tree_inventory(spark, folder)
