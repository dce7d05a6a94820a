"""LAS scan and writer against files built byte by byte here, plus round trips
and the failure cases: bad signature, truncation, LAZ without a codec,
integer overflow and existing targets."""

from __future__ import annotations

import os
import struct
import tempfile

import numpy as np
import pytest

from pointframe.sources.las import LasError, read_las, read_las_headers
from pointframe.sources.las_format import LasHeader, pack_header, parse_header
from pointframe.sources.las_sink import write_las_files


def hand_built_las(path, minor, fmt, reclen, ints, scale, offset, legacy_zero=False, vlr=b"", compressed=False):
    """LAS bytes assembled field by field from the public header layout."""
    header_size = {2: 227, 3: 235, 4: 375}[minor]
    n = len(ints)
    buf = bytearray(header_size)
    buf[0:4] = b"LASF"
    buf[24], buf[25] = 1, minor
    n_vlr = 1 if vlr else 0
    struct.pack_into("<HII", buf, 94, header_size, header_size + len(vlr), n_vlr)
    struct.pack_into("<BHI", buf, 104, fmt | (0x80 if compressed else 0), reclen, 0 if legacy_zero else n)
    struct.pack_into("<3d", buf, 131, *scale)
    struct.pack_into("<3d", buf, 155, *offset)
    if minor == 4:
        struct.pack_into("<Q", buf, 247, n)
    rec = bytearray(n * reclen)
    for i, (X, Y, Z) in enumerate(ints):
        struct.pack_into("<3i", rec, i * reclen, X, Y, Z)
        rec[i * reclen + 12 : (i + 1) * reclen] = bytes([0xAB]) * (reclen - 12)
    with open(path, "wb") as fh:
        fh.write(bytes(buf) + vlr + bytes(rec))


def some_vlr():
    body = b"made-up record for the test"
    return struct.pack("<H16sHH32s", 0, b"example", 1, len(body), b"") + body


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def scan(spark, path, **kw):
    return sorted((r.point_id, r.chunk_id, r.x, r.y, r.z) for r in read_las(spark, path, **kw).collect())


def test_scan_formats_extra_bytes_and_vlr(spark, folder):
    ints = [(-5, 10, 7), (0, 0, 0), (123456, -98765, 42)]
    cases = [(2, 0, 20), (2, 3, 40), (4, 6, 36)]
    for minor, fmt, reclen in cases:
        path = os.path.join(folder, f"f{fmt}.las")
        hand_built_las(path, minor, fmt, reclen, ints, (0.01, 0.01, 0.001), (1000.0, -50.0, 2.0),
                       legacy_zero=(minor == 4), vlr=some_vlr())
        got = scan(spark, path, points_per_chunk=2)
        expected = [(i, i // 2, X * 0.01 + 1000.0, Y * 0.01 - 50.0, Z * 0.001 + 2.0) for i, (X, Y, Z) in enumerate(ints)]
        assert len(got) == 3
        for g, e in zip(got, expected):
            assert g[:2] == e[:2]
            assert np.allclose(g[2:], e[2:], rtol=0, atol=1e-9)
        h = read_las_headers(spark, path).first()
        assert h.point_count == 3 and h.point_format == fmt and h.record_length == reclen and h.error is None


def test_scan_chunk_edges_and_empty_file(spark, folder):
    for n in (0, 1, 4, 5):
        path = os.path.join(folder, f"n{n}.las")
        hand_built_las(path, 2, 0, 20, [(i, i, i) for i in range(n)], (1.0, 1.0, 1.0), (0.0, 0.0, 0.0))
        got = scan(spark, path, points_per_chunk=4)
        assert [g[0] for g in got] == list(range(n))
        assert [g[1] for g in got] == [i // 4 for i in range(n)]


def test_directory_numbers_continue_across_files(spark, folder):
    hand_built_las(os.path.join(folder, "a.las"), 2, 0, 20, [(i, 0, 0) for i in range(5)], (1.0,) * 3, (0.0,) * 3)
    hand_built_las(os.path.join(folder, "b.las"), 2, 0, 20, [(i, 1, 0) for i in range(3)], (1.0,) * 3, (0.0,) * 3)
    rows = sorted((r.point_id, r.chunk_id, r.y) for r in read_las(spark, folder, points_per_chunk=2, continuous=True).collect())
    assert [r[0] for r in rows] == list(range(8))
    # a.las: chunks 0,0,1,1,2 ; b.las starts a new chunk 3: 3,3,4
    assert [r[1] for r in rows] == [0, 0, 1, 1, 2, 3, 3, 4]
    assert [r[2] for r in rows] == [0.0] * 5 + [1.0] * 3


def test_bad_signature_truncated_and_laz_fail_clearly(spark, folder):
    bad = os.path.join(folder, "bad.las")
    with open(bad, "wb") as fh:
        fh.write(b"LASD" + bytes(400))  # made-up junk for the test
    with pytest.raises(LasError, match="bad.las"):
        read_las(spark, bad)
    cut = os.path.join(folder, "cut.las")
    hand_built_las(cut, 2, 0, 20, [(1, 2, 3)] * 10, (1.0,) * 3, (0.0,) * 3)
    with open(cut, "r+b") as fh:
        fh.truncate(227 + 5 * 20)
    with pytest.raises(LasError, match="truncated"):
        read_las(spark, cut)
    laz = os.path.join(folder, "packed.laz")
    hand_built_las(laz, 2, 0, 20, [(1, 2, 3)], (1.0,) * 3, (0.0,) * 3, compressed=True)
    assert read_las_headers(spark, laz).first().compressed
    with pytest.raises(LasError, match="packed.laz"):
        read_las(spark, laz)


def test_uncompressed_content_named_laz_reads_as_las(spark, folder):
    path = os.path.join(folder, "plain.LAZ")
    hand_built_las(path, 2, 1, 28, [(7, 8, 9)], (1.0,) * 3, (0.0,) * 3)
    assert scan(spark, path) == [(0, 0, 7.0, 8.0, 9.0)]


def test_reject_small_chunks(spark, folder):
    with pytest.raises(ValueError):
        read_las(spark, folder, points_per_chunk=0)


def test_header_pack_parse_round_trip():
    h = LasHeader(version="1.4", point_format=6, record_length=30, point_count=5_000_000_000,
                  scale=(0.001, 0.001, 0.01), offset=(1.0, 2.0, 3.0), mins=(1, 2, 3), maxs=(4, 5, 6), crs="epsg:26911")
    back = parse_header(pack_header(h))
    assert back.point_count == 5_000_000_000 and back.legacy_point_count == 0
    assert back.crs == "epsg:26911" and back.scale == (0.001, 0.001, 0.01)
    assert back.mins == (1, 2, 3) and back.maxs == (4, 5, 6)


def write_points(spark, rows, headers, out, **kw):
    pts = spark.createDataFrame(rows, "file_id long, point_index long, x double, y double, z double")
    hdr = spark.createDataFrame(headers, "file_id long, target string, version string, point_format int, "
                                "scale_x double, scale_y double, scale_z double, "
                                "offset_x double, offset_y double, offset_z double")
    return write_las_files(spark, pts, hdr, out, **kw)


def test_writer_halves_to_even(spark, folder):
    rows = [(1, 0, 0.5, 1.5, 2.5), (1, 1, -0.5, -1.5, 3.5)]
    write_points(spark, rows, [(1, "h.las", "1.2", 0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0)], folder)
    back = read_las(spark, os.path.join(folder, "h.las")).orderBy("point_id").collect()
    assert [(r.x, r.y, r.z) for r in back] == [(0.0, 2.0, 2.0), (-0.0, -2.0, 4.0)]


def test_empty_input_writes_valid_empty_file(spark, folder):
    write_points(spark, [], [(9, "empty.las", "1.4", 6, 0.01, 0.01, 0.01, 0.0, 0.0, 0.0)], folder)
    h = read_las_headers(spark, os.path.join(folder, "empty.las")).first()
    assert h.point_count == 0 and h.error is None and h.version == "1.4"
    assert read_las(spark, os.path.join(folder, "empty.las")).count() == 0


def test_directory_name_order_with_spaces(spark, folder):
    sub = os.path.join(folder, "with space")
    os.makedirs(sub)
    hand_built_las(os.path.join(sub, "ä 1.las"), 2, 0, 20, [(1, 1, 1)], (1.0,) * 3, (0.0,) * 3)
    got = read_las(spark, sub).select("path", "x").collect()
    assert len(got) == 1 and got[0].x == 1.0


def test_head_reads_only_needed_ranges_and_counts(spark, folder):
    from pointframe.sources.las import head_las, las_point_count

    hand_built_las(os.path.join(folder, "big.las"), 2, 0, 20, [(i, 0, 0) for i in range(50)], (1.0,) * 3, (0.0,) * 3)
    hand_built_las(os.path.join(folder, "small.las"), 2, 0, 20, [(i, 1, 0) for i in range(3)], (1.0,) * 3, (0.0,) * 3)
    assert las_point_count(spark, folder) == 53
    head = head_las(spark, folder, n=5)
    assert sorted((r.y, r.point_id) for r in head.collect()) == [(0.0, i) for i in range(5)] + [(1.0, i) for i in range(3)]


def test_command_line_translate_and_refuse(spark, folder):
    from pointframe.cli import run

    src, dst = os.path.join(folder, "a.las"), os.path.join(folder, "b.las")
    hand_built_las(src, 2, 0, 20, [(i, 2 * i, 3 * i) for i in range(40)], (0.01,) * 3, (500000.0, 3800000.0, 0.0))
    out = run(spark, src, dst, ["translate=2,1,4", "decimate=2"], points_per_chunk=10)
    assert (out["input_points"], out["output_points"]) == (40, 20)
    back = read_las(spark, dst).orderBy("point_id").collect()
    assert abs(back[1].x - (500000.0 + 0.02 + 2)) < 1e-6 and abs(back[1].z - (0.06 + 4)) < 1e-6
    with pytest.raises(FileExistsError):
        run(spark, src, dst, ["translate=2,1,4"])
    with pytest.raises(ValueError):
        run(spark, src, os.path.join(folder, "c.las"), ["smooth=3"])


def test_las_data_source_matches_the_scan_job(spark, folder):
    from pointframe.sources.las_source import register_las_source

    hand_built_las(os.path.join(folder, "a.las"), 2, 0, 20, [(i, 0, 0) for i in range(7)], (1.0,) * 3, (0.0,) * 3)
    hand_built_las(os.path.join(folder, "b.las"), 4, 6, 30, [(i, 1, 0) for i in range(4)], (1.0,) * 3, (0.0,) * 3,
                   legacy_zero=True)
    register_las_source(spark)
    df = spark.read.format("las").option("points_per_chunk", 3).option("continuous", "true").load(folder)
    got = sorted((r.point_id, r.chunk_id, r.x, r.y) for r in df.collect())
    want = sorted((r.point_id, r.chunk_id, r.x, r.y) for r in read_las(spark, folder, points_per_chunk=3, continuous=True).collect())
    assert got == want and len(got) == 11
    assert df.where("y = 1").count() == 4
