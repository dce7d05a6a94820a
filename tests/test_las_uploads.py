"""Whole LAS files in a binary column: all attributes, exact copies, faults and declared systems."""

from __future__ import annotations

import os
import random
import struct

import pytest

from pointframe.plans import upload_jobs
from pointframe.sources import las_records
from pointframe.sources.las_crs import declared_system, key_codes, parse_text, text_codes
from pointframe.sources.las_format import HEADER_SIZE, MIN_RECORD_LENGTH

from .conftest import folder


def las_file(form: int, count: int, extra: int = 0, records: bytes = b"", tail: bytes = b"", seed: int = 0) -> bytes:
    """A made-up LAS file with random bytes as its records."""
    minor = 4 if form > 5 else 2
    size, length = HEADER_SIZE[minor], MIN_RECORD_LENGTH[form] + extra
    head = bytearray(size)
    head[:4], head[24], head[25] = b"LASF", 1, minor
    struct.pack_into("<HII", head, 94, size, size + len(records), 1 if records else 0)
    struct.pack_into("<BHI", head, 104, form, length, 0 if minor == 4 else count)
    struct.pack_into("<6d", head, 131, 0.01, 0.02, 0.5, 100.0, -5.0, 0.25)
    if minor == 4:
        struct.pack_into("<Q", head, 247, count)
    return bytes(head) + records + random.Random(seed).randbytes(count * length) + tail


def plain_record(data: bytes, form: int) -> tuple:
    """One record by the published layout, field by field."""
    x, y, z, intensity, flags = struct.unpack_from("<3iHB", data)
    x, y, z = x * 0.01 + 100.0, y * 0.02 - 5.0, z * 0.5 + 0.25
    if form < 6:
        code, _, _, source = struct.unpack_from("<BbBH", data, 15)
        returns, at = (flags % 8, flags // 8 % 8), 20
        code %= 32
    else:
        code, _, _, source = struct.unpack_from("<BBhH", data, 16)
        returns, at = (flags % 16, flags // 16), 22
    time, colours = None, (None, None, None)
    if form not in (0, 2):
        (time,), at = struct.unpack_from("<d", data, at), at + 8
    if form in (2, 3, 5, 7, 8, 10):
        colours = struct.unpack_from("<3H", data, at)
    return (x, y, z, intensity, *returns, code, source, time, *colours)


def test_every_format_with_extra_bytes(spark, scratch):
    files = {form * 10 + extra: las_file(form, 37, extra, seed=form) for form in range(11) for extra in (0, 5)}
    files[500] = las_file(3, 0)
    rows = [*files.items(), *list(files.items())[:5]]
    table = spark.createDataFrame([(k, v) for k, v in rows], "id bigint, content binary").repartition(3)
    want = {}
    for key, data in files.items():
        form, size = (key // 10, MIN_RECORD_LENGTH[key // 10] + key % 10) if key < 500 else (3, 34)
        start = struct.unpack_from("<I", data, 96)[0]
        for i in range((len(data) - start) // size):
            want[key, i] = plain_record(data[start + i * size :], form)
    got = las_records.read_records(table, "id", piece_bytes=300).collect()
    assert len(got) == len(want)
    for r in got:
        for a, b in zip(tuple(r)[2:], want[r.id, r.point_id]):
            assert a == b or (a != a and b != b) or abs(a - b) < 1e-6

    out = os.path.join(scratch, "whole-copies")
    report = {r.id: (r.target, r.bytes) for r in las_records.copy_files(table, "id", out).collect()}
    assert {k: open(t, "rb").read() for k, (t, _) in report.items()} == files
    assert sorted(os.listdir(out)) == sorted(f"{k}.las" for k in files)
    with pytest.raises(FileExistsError):
        las_records.copy_files(table, "id", out)
    assert las_records.copy_files(table, "id", out, overwrite=True).count() == len(files)


def test_unreadable_files_have_a_reason(spark):
    whole = las_file(1, 3)
    compressed = bytearray(whole)
    compressed[104] |= 0x80
    huge = bytearray(las_file(6, 1))
    huge[247:255] = b"\xff" * 8
    cases = {
        b"": "not a LAS file",
        b"LAS": "not a LAS file",
        b"PK" + whole: "not a LAS file",
        whole[:100]: "header cut short",
        las_file(6, 0)[:300]: "header cut short",
        whole[:-1]: "point data cut short",
        bytes(huge): "point data cut short",
        bytes(compressed): "compressed point data",
        whole[:104] + b"\x0b" + whole[105:]: "unknown point format",
        whole[:105] + b"\x05\x00" + whole[107:]: "records shorter than their format",
        whole: None,
        whole + b"more": None,
    }
    rows = [*enumerate(cases), (99, None)]
    table = spark.createDataFrame(rows, "id int, content binary")
    got = {r.id: r.reason for r in las_records.with_layout(table).collect()}
    assert got == {**dict(enumerate(cases.values())), 99: "not a LAS file"}
    assert {r.id for r in las_records.read_records(table, "id").collect()} == {10, 11}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_import_job(spark, scratch, name):
    out = os.path.join(scratch, f"import-{name}")
    got = upload_jobs.import_las_uploads(spark, folder(name), out)
    uploads = {r.upload_id: bytes(r.content) for r in spark.read.parquet(f"{folder(name)}/las_uploads.parquet").collect()}
    refused = {r.upload_id for r in spark.read.parquet(f"{out}/quarantine").collect()}
    copies = {int(f[:-4]): open(f"{out}/files/{f}", "rb").read() for f in os.listdir(f"{out}/files")}
    assert copies == {k: v for k, v in uploads.items() if k not in refused} and refused
    counts = {r.upload_id: r["count"] for r in got.groupBy("upload_id").count().collect()}
    head = lambda v: struct.unpack_from("<Q", v, 247)[0] if v[25] == 4 else struct.unpack_from("<I", v, 107)[0]
    assert counts == {k: head(v) for k, v in copies.items() if head(v)}


# Made-up systems; codes of parts differ from the system's own.
PART = 'GEOGCS["x],[(y", DATUM["d",AUTHORITY["EPSG","6269"]],AUTHORITY["EPSG","4269"]]'
LEVEL = 'VERT_CS["h ""one""",VERT_DATUM["v",2005,AUTHORITY["EPSG","5103"]],AUTHORITY["EPSG","5703"]]'


@pytest.mark.parametrize(
    "text, codes",
    [
        (f'PROJCS["p",{PART},UNIT["m",1,AUTHORITY["EPSG","9001"]],AUTHORITY["EPSG","26911"]]', (26911, None)),
        (f'PROJCS["p",{PART},UNIT["m",1,AUTHORITY["EPSG","9001"]]]', (None, None)),
        (f'COMPD_CS["a, b [m]",PROJCS["p",{PART}],\n  {LEVEL},AUTHORITY["EPSG","9999"]]', (None, 5703)),
        (f'COMPD_CS ["c",\n {PART} , {LEVEL}]', (4269, 5703)),
        ('PROJCRS["p",BASEGEOGCRS["g",ID["EPSG",4269]],CONVERSION["c",ID["EPSG",16011]],ID["EPSG",26911]]', (26911, None)),
        ('COMPOUNDCRS["c",GEOGCRS["g",ID["EPSG",4326,"v1"]],VERTCRS["h",ID["EPSG",5773]]]', (4326, 5773)),
        ('BOUNDCRS[SOURCECRS[PROJCRS["p",ID["EPSG",32611]]],TARGETCRS[GEOGCRS["g",ID["EPSG",4326]]]]', (32611, None)),
        ('PROJCS("p",AUTHORITY("EPSG","3857"))', (3857, None)),
        ('PROJCS["p",AUTHORITY["ESRI","102100"]]', (None, None)),
        ('PROJCS["p",AUTHORITY["EPSG","3857"]', (None, None)),
        ("", (None, None)),
        ("]", (None, None)),
    ],
)
def test_well_known_text(text, codes):
    assert text_codes(parse_text(text)) == codes


def keys(*pairs):
    return struct.pack(f"<{4 + 4 * len(pairs)}H", 1, 1, 0, len(pairs), *(w for k, v in pairs for w in (k, 0, 1, v)))


def test_geotiff_keys():
    assert key_codes(keys((1024, 1), (2048, 4269), (3072, 26911), (4096, 5703))) == (26911, 5703)
    assert key_codes(keys((1024, 1), (2048, 4269))) == (None, None)
    assert key_codes(keys((1024, 1), (2048, 4269), (3072, 32767))) == (None, None)
    assert key_codes(keys((1024, 2), (2048, 4326))) == (4326, None)
    assert key_codes(b"") == (None, None)


def test_system_in_either_record(spark):
    body = lambda number, data: struct.pack("<H16sHH32s", 0, b"LASF_Projection", number, len(data), b"") + data
    text = b'GEOGCS["g",AUTHORITY["EPSG","4326"]]\0'
    other = struct.pack("<H16sHH32s", 0, b"someone", 2112, 3, b"") + b"abc"
    geo, wkt = las_file(1, 2, records=body(34735, keys((3072, 3857)))), las_file(6, 2, records=body(2112, text))
    late = bytearray(las_file(6, 2, tail=struct.pack("<H16sHQ32s", 0, b"LASF_Projection", 2112, len(text), b"") + text))
    struct.pack_into("<QI", late, 235, len(late) - 60 - len(text), 1)
    rows = [(1, geo), (1, geo), (2, wkt), (3, las_file(1, 2, records=other)), (4, bytes(late)), (5, wkt[:-5]), (6, b"no"), (7, b"LASF"), (8, None)]
    got = las_records.reference_systems(spark.createDataFrame(rows, "id int, content binary"), "id").collect()
    none = (None, None, None)
    assert {r.id: tuple(r)[1:] for r in got} == {
        1: ("geotiff", 3857, None), 2: ("wkt", 4326, None), 3: none, 4: ("wkt", 4326, None), 5: ("wkt", 4326, None), 7: none
    }
    assert len(got) == 6
    assert declared_system(b"") == none
