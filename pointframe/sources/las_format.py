"""The LAS 1.0-1.4 public header layout, read and written with ``struct``.

All values are little-endian.  Only what the scan and the writer need is
decoded: version, point format and record length, counts, scale, offset,
bounds, and the coordinate system from a GeoTIFF key directory record.
"""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass, field

SIGNATURE = b"LASF"

# Minimum point record length in bytes of point data formats 0 to 10.
MIN_RECORD_LENGTH = (20, 28, 26, 34, 57, 63, 30, 36, 38, 59, 67)

# Header size by minor version: up to 1.2, 1.3, 1.4.
HEADER_SIZE = {0: 227, 1: 227, 2: 227, 3: 235, 4: 375}

VLR_HEADER_SIZE = 54
GEOKEY_USER = b"LASF_Projection"
GEOKEY_RECORD = 34735
COMPRESSION_BITS = 0xC0  # bit 7 marks LAZ; bit 6 was used by early writers

# GeoTIFF keys: model type, geographic system, projected system.
KEY_MODEL_TYPE = 1024
KEY_GEOGRAPHIC = 2048
KEY_PROJECTED = 3072


class LasError(ValueError):
    """A file that is not a readable LAS file."""


@dataclass
class LasHeader:
    version: str = "1.2"
    point_format: int = 0
    record_length: int = 20
    point_count: int = 0
    legacy_point_count: int = 0
    point_data_offset: int = 227
    header_size: int = 227
    vlr_count: int = 0
    compressed: bool = False
    scale: tuple = (0.01, 0.01, 0.01)
    offset: tuple = (0.0, 0.0, 0.0)
    mins: tuple = (0.0, 0.0, 0.0)
    maxs: tuple = (0.0, 0.0, 0.0)
    crs: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def minor(self) -> int:
        return int(self.version.split(".")[1])


def min_record_length(point_format: int) -> int:
    return MIN_RECORD_LENGTH[point_format]


def parse_header(buf: bytes, path: str = "<bytes>") -> LasHeader:
    """Decode a LAS header (and its key directory, if within ``buf``)."""
    if len(buf) < 4 or buf[:4] != SIGNATURE:
        raise LasError(f"{path}: not a LAS file (signature {bytes(buf[:4])!r}, expected b'LASF')")
    if len(buf) < 227:
        raise LasError(f"{path}: truncated header ({len(buf)} bytes)")
    major, minor = buf[24], buf[25]
    header_size, offset_points, n_vlr = struct.unpack_from("<HII", buf, 94)
    fmt_byte, record_length, legacy = struct.unpack_from("<BHI", buf, 104)
    scale = struct.unpack_from("<3d", buf, 131)
    offset = struct.unpack_from("<3d", buf, 155)
    max_x, min_x, max_y, min_y, max_z, min_z = struct.unpack_from("<6d", buf, 179)
    count = legacy
    if minor >= 4:
        if len(buf) < 255:
            raise LasError(f"{path}: truncated 1.4 header")
        count = struct.unpack_from("<Q", buf, 247)[0]
    fmt = fmt_byte & ~COMPRESSION_BITS & 0xFF
    h = LasHeader(
        version=f"{major}.{minor}",
        point_format=fmt,
        record_length=record_length,
        point_count=count,
        legacy_point_count=legacy,
        point_data_offset=offset_points,
        header_size=header_size,
        vlr_count=n_vlr,
        compressed=bool(fmt_byte & COMPRESSION_BITS),
        scale=scale,
        offset=offset,
        mins=(min_x, min_y, min_z),
        maxs=(max_x, max_y, max_z),
    )
    h.crs = _crs_from_vlrs(buf, header_size, n_vlr, offset_points)
    return h


def _crs_from_vlrs(buf: bytes, start: int, n_vlr: int, end: int) -> str | None:
    pos = start
    for _ in range(n_vlr):
        if pos + VLR_HEADER_SIZE > min(len(buf), end):
            return None
        user = buf[pos + 2 : pos + 18].rstrip(b"\0")
        record_id, length = struct.unpack_from("<HH", buf, pos + 18)
        body = pos + VLR_HEADER_SIZE
        if user == GEOKEY_USER and record_id == GEOKEY_RECORD and body + length <= len(buf):
            words = struct.unpack_from(f"<{length // 2}H", buf, body)
            n_keys = words[3]
            for k in range(n_keys):
                key, loc, _count, value = words[4 + 4 * k : 8 + 4 * k]
                if loc == 0 and key in (KEY_PROJECTED, KEY_GEOGRAPHIC):
                    return f"epsg:{value}"
        pos = body + length
    return None


def _geokey_vlr(crs: str | None) -> bytes:
    if not crs:
        return b""
    found = re.fullmatch(r"\s*epsg:(\d{1,5})\s*", crs, re.IGNORECASE)
    if not found or int(found[1]) > 0xFFFF:
        return b""  # a key holds 16 bits; other systems have no code to store
    code = int(found[1])
    geographic = code in (4326, 4269)
    keys = [(KEY_MODEL_TYPE, 0, 1, 2 if geographic else 1), (KEY_GEOGRAPHIC if geographic else KEY_PROJECTED, 0, 1, code)]
    words = [1, 1, 0, len(keys)] + [w for k in keys for w in k]
    body = struct.pack(f"<{len(words)}H", *words)
    head = struct.pack("<H16sHH32s", 0, GEOKEY_USER, GEOKEY_RECORD, len(body), b"coordinate system")
    return head + body


def pack_header(h: LasHeader, room: int = 0) -> bytes:
    """Encode ``h`` as a header followed by its variable-length records.

    ``point_data_offset`` and ``header_size`` are derived; the result is filled up to ``room`` bytes.
    Before version 1.4 a header has 32 bits for the count, so a file with more points becomes 1.4,
    whose legacy count is then 0.
    """
    if h.point_count > 0xFFFFFFFF and h.minor < 4:
        h.version = "1.4"
    minor = h.minor
    header_size = HEADER_SIZE[minor]
    vlr = _geokey_vlr(h.crs)
    offset_points = max(header_size + len(vlr), room)
    buf = bytearray(header_size)
    buf[0:4] = SIGNATURE
    buf[24], buf[25] = int(h.version.split(".")[0]), minor
    buf[26:58] = b"pointframe".ljust(32, b"\0")
    buf[58:90] = b"pointframe".ljust(32, b"\0")
    legacy = h.point_count if h.point_count <= 0xFFFFFFFF and h.point_format <= 5 else 0
    fmt_byte = h.point_format | (0x80 if h.compressed else 0)
    struct.pack_into("<HII", buf, 94, header_size, offset_points, 1 if vlr else 0)
    struct.pack_into("<BHI", buf, 104, fmt_byte, h.record_length, legacy)
    struct.pack_into("<3d", buf, 131, *h.scale)
    struct.pack_into("<3d", buf, 155, *h.offset)
    struct.pack_into(
        "<6d", buf, 179, h.maxs[0], h.mins[0], h.maxs[1], h.mins[1], h.maxs[2], h.mins[2]
    )
    if minor >= 4:
        struct.pack_into("<Q", buf, 247, h.point_count)
    h.header_size, h.point_data_offset, h.legacy_point_count = header_size, offset_points, legacy
    return (bytes(buf) + vlr).ljust(offset_points, b"\0")
