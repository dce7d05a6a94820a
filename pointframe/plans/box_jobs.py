"""Clipping the cloud to areas of interest.

A point belongs to a box when it meets all six bounds (a null bound leaves
that side open).  Testing every point against every box would be a cross
join, so boxes are laid on square grids instead, each box on the grid whose
cells are about as large as the box: it then touches at most a few cells,
however large it is.  Open and very large sides end where the points end.
Every point computes its cell on each grid in use (at most 31), and an
equi-join on the cell followed by the exact six-bound test finds the pairs,
each exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.las_sink import output_root
from ..sources.tables import distinct_points, file_systems, read_boxes, read_files, read_points

KEY = ["file_id", "point_index"]
XYZ = ["x", "y", "z"]
BOUNDS = [f"{k}_{a}" for a in "xyz" for k in ("min", "max")]
#: Cells along the wider side of the finest grid, as a power of two.
FINEST = 30


def _inside() -> F.Column:
    cond = F.lit(True)
    for a in "xyz":
        cond = cond & (F.col(a) >= F.col(f"min_{a}")) & (F.col(a) <= F.col(f"max_{a}"))
    return cond


def xy_extent(points: DataFrame) -> tuple[float, float, float, float]:
    """Smallest and largest finite x, then y; zeros without any."""
    known = {a: F.when(F.abs(F.col(a)) < float("inf"), F.col(a)) for a in "xy"}
    row = points.agg(*[fn(known[a]) for a in "xy" for fn in (F.min, F.max)]).first()
    return tuple(v or 0.0 for v in row)


def clip_to_boxes(points: DataFrame, boxes: DataFrame, cell: float = 1000.0, extent=None) -> DataFrame:
    """Every (box, point) pair with the point inside the box.

    ``points`` needs ``x``, ``y``, ``z``; ``boxes`` needs ``box_id`` and the
    six bounds.  The result has the box id, every point column and nothing
    else.  ``cell`` is the width of the finest cells.  ``extent`` is what
    ``xy_extent`` gives for the points, or for more rows than those; without
    it the points are read once more to find it.
    """
    x0, x1, y0, y1 = extent or xy_extent(points)
    finest = max(cell, (x1 - x0) / 2**FINEST, (y1 - y0) / 2**FINEST)
    on_x = lambda v: F.least(F.greatest(v, F.lit(x0)), F.lit(x1)) - x0
    on_y = lambda v: F.least(F.greatest(v, F.lit(y0)), F.lit(y1)) - y0
    inf = float("inf")
    sides = {c: F.coalesce(F.col(c), F.lit(-inf if c.startswith("min") else inf)) for c in BOUNDS}
    width = F.greatest(on_x(F.col("max_x")) - on_x(F.col("min_x")), on_y(F.col("max_y")) - on_y(F.col("min_y")))
    size = finest * F.pow(F.lit(2.0), F.col("_grid"))
    cells = lambda at, a: F.sequence(F.floor(at(F.col(f"min_{a}")) / size), F.floor(at(F.col(f"max_{a}")) / size))
    placed = (
        boxes.select("box_id", *[sides[c].alias(c) for c in BOUNDS])
        # A box with a minimum above its maximum holds nothing.
        .where("min_x <= max_x and min_y <= max_y and min_z <= max_z")
        .withColumn("_grid", F.when(width <= finest, 0).otherwise(F.ceil(F.log2(width / finest))).cast("int"))
    )
    grids = sorted(r[0] for r in placed.select("_grid").distinct().collect())
    gridded = placed.withColumn("_cx", F.explode(cells(on_x, "x"))).withColumn("_cy", F.explode(cells(on_y, "y")))
    pts = points.where("x is not null and y is not null and z is not null").withColumn(
        "_grid", F.explode(F.array(*map(F.lit, grids)).cast("array<int>"))
    )
    pts = pts.withColumns({"_cx": F.floor(on_x(F.col("x")) / size), "_cy": F.floor(on_y(F.col("y")) / size)})
    return pts.join(gridded, ["_grid", "_cx", "_cy"]).where(_inside()).drop("_grid", "_cx", "_cy", *BOUNDS)


def grid_points(spark: SparkSession, folder: str, systems=("epsg:26911", "epsg:32611")) -> DataFrame:
    """Distinct points of files on the boxes' grid, in their own coordinates."""
    crs = file_systems(read_files(spark, folder)).where(F.col("crs").isin(*systems)).select("file_id")
    return distinct_points(read_points(spark, folder).select(*KEY, *XYZ)).join(crs, "file_id")


def clip_to_boxes_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every (box, point) pair, each box's points written as its own cloud and read back."""
    # Copies do not change the extent, so it comes from a plain scan.
    extent = xy_extent(read_points(spark, folder))
    pairs = clip_to_boxes(grid_points(spark, folder), read_boxes(spark, folder), extent=extent)
    pairs = pairs.select("box_id", *KEY, *XYZ)
    out = os.path.join(output_root(spark, "clip_to_boxes", out_dir), "boxes")
    write_box_clouds(pairs, out)
    return spark.read.schema(pairs.schema).parquet(out).select("box_id", *KEY, *XYZ)


def write_box_clouds(pairs: DataFrame, out_dir: str) -> None:
    """Write each box's points as its own cloud, one folder per box, in one pass."""
    pairs.write.partitionBy("box_id").parquet(out_dir)


def box_point_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Points inside each box; boxes with none report 0."""
    boxes = read_boxes(spark, folder)
    inside = clip_to_boxes(grid_points(spark, folder), boxes, extent=xy_extent(read_points(spark, folder)))
    counts = inside.groupBy("box_id").agg(F.count(F.lit(1)).alias("points"))
    return boxes.select("box_id", F.regexp_replace("name", r"^\s+|\s+$", "").alias("name")).join(
        counts, "box_id", "left"
    ).select("box_id", "name", F.coalesce("points", F.lit(0)).cast("long").alias("points"))


def density_grid_job(spark: SparkSession, folder: str, cell: float = 10.0) -> DataFrame:
    """Points per square cell of the UTM zone 11N grid, with contributing files and height range.

    Files already on that grid are counted in their own coordinates; each
    distinct point with finite x, y and z falls in exactly one cell.  Cells
    reached by more than one file show where flight strips overlap, and
    sparse cells show gaps.  One aggregate, combined map-side.
    """
    pts = grid_points(spark, folder)
    ok = F.lit(True)
    for a in XYZ:
        ok = ok & ~F.isnan(a) & (F.abs(F.col(a)) != float("inf"))
    cells = pts.where(ok).withColumns(
        {"cell_x": F.floor(F.col("x") / cell).cast("long"), "cell_y": F.floor(F.col("y") / cell).cast("long")}
    )
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("file_id").alias("files"),
        F.min("z").alias("min_z"),
        F.max("z").alias("max_z"),
    )


# SQL (DuckDB dialect) stating what the density grid returns.
DENSITY_GRID_SQL = """
WITH l AS (SELECT file_id, nullif(lower(trim(crs, ' \t')), '') AS crs FROM cloud_files
           QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY scanned_at DESC) = 1),
p AS (SELECT DISTINCT ON (file_id, point_index) * FROM cloud_points)
SELECT floor(x / 10e0)::bigint AS cell_x, floor(y / 10e0)::bigint AS cell_y, count(*) AS points,
       count(DISTINCT file_id) AS files, min(z) AS min_z, max(z) AS max_z
FROM p JOIN l USING (file_id)
WHERE l.crs IN ('epsg:26911', 'epsg:32611') AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
  AND NOT isinf(x) AND NOT isinf(y) AND NOT isinf(z)
GROUP BY ALL
"""
