"""Tasks of large shuffles get a bounded number of rows: more points mean more tasks."""

import pytest

from pointframe.operators import points
from pointframe.operators.numbering import number_globally
from pointframe.plans import point_jobs, write_jobs
from pointframe.sources import las, tables
from pointframe.sources.las import read_las


@pytest.fixture(scope="module")
def cloud(spark, tmp_path_factory):
    """2,000 points of two files, each stored twice."""
    at = str(tmp_path_factory.mktemp("cloud"))
    points = spark.range(4000).selectExpr(
        "id % 2 file_id", "id % 2000 div 2 point_index", "1D x", "2D y", "CAST(id % 7 AS double) z", "1 intensity",
        "1 return_number", "1 number_of_returns", "2 classification", "0D gps_time", "1 point_source_id",
    )
    points.write.parquet(f"{at}/cloud_points.parquet")
    return at


@pytest.mark.parametrize("job, rows", [
    (point_jobs.decimate_job, 800),
    (point_jobs.map_chunks_job, 2000),
    (point_jobs.run_stage_list_job, 0),
    (point_jobs.sigma_clip_noise_job, 0),
])
def test_chunks_are_spread_over_more_tasks(spark, cloud, monkeypatch, job, rows):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    out = job(spark, cloud, points_per_chunk=5)
    assert out.rdd.getNumPartitions() == 40
    if rows:
        assert out.count() == rows


def test_distinct_points_are_spread_over_more_tasks(spark, cloud, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    points = tables.distinct_points(tables.read_points(spark, cloud))
    assert points.rdd.getNumPartitions() == 40 and points.count() == 2000


def test_copies_without_a_position_count_once(spark):
    points = spark.createDataFrame([(1, None), (1, None), (None, 3), (None, 3), (1, 0)], "file_id long, point_index long")
    assert tables.distinct_points(points).count() == 3
    assert tables.distinct_points_by_chunk(points, 10).count() == 3


def test_numbered_points_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    rows = spark.range(4000).selectExpr("id % 2 file_id", "id div 2 point_index")
    out = number_globally(rows, bucket_size=50)
    assert out.rdd.getNumPartitions() == 40
    assert [r.global_id for r in out.orderBy("file_id", "point_index").collect()] == list(range(4000))


def test_numbering_shuffles_points_once(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    out = number_globally(spark.range(4000).selectExpr("id % 2 file_id", "id div 2 point_index"), bucket_size=50)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1 and "SortMergeJoin" not in plan.split("BroadcastHashJoin")[0]
    assert "BroadcastHashJoin" in plan


def test_large_chunks_are_decimated_run_by_run(spark):
    rows = spark.range(1000).selectExpr("id % 2 file_id", "id div 2 point_index", "id div 400 chunk_id", "id div 2 div 7 run")
    rows = rows.where("point_index % 5 != 3").unionByName(spark.sql("SELECT 0L file_id, NULL point_index, NULL chunk_id, NULL run"))
    key = lambda r: (r.file_id, r.point_index or -1)
    whole = sorted(points.decimate(rows, 3).collect(), key=key)
    assert sorted(points.decimate(rows, 3, run_col="run").collect(), key=key) == whole and len(whole) > 250


@pytest.mark.parametrize("run", [3, 1 << 19])
def test_written_points_do_not_depend_on_runs(spark, cloud, tmp_path, monkeypatch, run):
    """Chunks of 20 points in runs of 3, and in a single run."""
    monkeypatch.setattr(write_jobs, "RUN", run)
    spark.createDataFrame(
        [(i, "LASF", "1.2", 0, 20, "epsg:26911") for i in (0, 1)],
        "file_id long, signature string, version string, point_format int, record_length int, crs string",
    ).selectExpr("*", "timestamp'2025-01-01' scanned_at").write.parquet(f"{tmp_path}/cloud_files.parquet")
    rows = spark.read.parquet(f"{cloud}/cloud_points.parquet").selectExpr("* except (z)", "CAST(point_index % 7 AS double) z")
    rows.write.parquet(f"{tmp_path}/cloud_points.parquet")
    out = f"{tmp_path}/out"
    kept, report = write_jobs.reproject_shift_thin_write(spark, str(tmp_path), out_dir=out, points_per_chunk=20)
    wanted = []
    for file_id in (0, 1):
        for chunk in range(50):
            at = range(20 * chunk, 20 * chunk + 20)
            wanted += [(file_id, i) for i in [i for i in at if i % 7 >= 1][::3]]
    assert sorted((r.file_id, r.point_index) for r in kept.collect()) == wanted
    heights = [[r.z for r in read_las(spark, f"{out}/{f}.las").orderBy("point_id").collect()] for f in (0, 1)]
    assert heights == [[i % 7 + 2 for g, i in wanted if g == f] for f in (0, 1)]
    assert [r.output_points for r in report.orderBy("file_id").collect()] == [len(h) for h in heights]


def test_records_are_decoded_in_small_batches(tmp_path):
    count = 3 * las.RECORDS_AT_ONCE + 5
    (tmp_path / "a.las").write_bytes(bytes(20 * count))
    plan = {
        "path": f"file:{tmp_path}/a.las", "first": 0, "count": count, "record_length": 20, "compressed": False, "point_format": 0,
        "point_data_offset": 0, "point_start": 0, "chunk_start": 0, **{f"{k}_{a}": 1.0 for k in ("scale", "offset") for a in "xyz"},
    }
    sizes = [b.num_rows for b in las._decode_one(plan, 1000, records=True, attributes=True)]
    assert sum(sizes) == count and max(sizes) <= 1 << 16
