"""The coordinate system that a LAS file declares, from GeoTIFF keys or well-known text."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

OWNER, GEOTIFF_KEYS, WELL_KNOWN_TEXT = b"LASF_Projection", 34735, 2112
#: GeoTIFF keys: kind of system (2 is geographic), geographic, projected and height system.
MODEL, GEOGRAPHIC, PROJECTED, VERTICAL = 1024, 2048, 3072, 4096
#: Codes outside this range say that a system is undefined or described by its parts.
CODES = range(1024, 32767)

TOKEN = re.compile(r'"(?:[^"]|"")*"|[\[\]()]|[^\s\[\](),"]+')
COMPOUND = {"COMPD_CS", "COMPOUNDCRS"}
HEIGHT = {"VERT_CS", "VERTCS", "VERTCRS", "VERTICALCRS"}
WRAPPERS = {"BOUNDCRS", "SOURCECRS"}


def parse_text(text: str) -> list | None:
    """Well-known text as nested lists: a keyword, then its values and elements; null if brackets don't match."""
    top: list = []
    open_lists = [top]
    for token in TOKEN.findall(text):
        if token in "[(":
            if not open_lists[-1] or not isinstance(open_lists[-1][-1], str):
                return None
            element = [open_lists[-1].pop()]
            open_lists[-1].append(element)
            open_lists.append(element)
        elif token in "])":
            open_lists.pop()
            if not open_lists:
                return None
        else:
            open_lists[-1].append(token)
    return top[0] if len(open_lists) == 1 and top and isinstance(top[0], list) else None


def elements(element: list) -> list[list]:
    return [e for e in element[1:] if isinstance(e, list)]


def own_code(element: list) -> int | None:
    """The EPSG code of the element itself, not of anything inside it."""
    for part in elements(element):
        if part[0].upper() in ("AUTHORITY", "ID") and len(part) > 2 and isinstance(part[2], str):
            owner, code = part[1].strip('"').strip(), part[2].strip('"').strip()
            if owner.upper() == "EPSG" and code.isdecimal():
                return int(code)
    return None


def text_codes(element: list | None) -> tuple[int | None, int | None]:
    """The codes of the horizontal and of the height system."""
    if element is None:
        return None, None
    kind = element[0].upper()
    if kind in HEIGHT:
        return None, own_code(element)
    if kind in WRAPPERS:
        inner = [e for e in elements(element) if kind == "SOURCECRS" or e[0].upper() == "SOURCECRS"]
        return text_codes(inner[0] if inner else None)
    if kind in COMPOUND:
        found = [text_codes(e) for e in elements(element) if e[0].upper() not in ("AUTHORITY", "ID")]
        return tuple(next((codes[i] for codes in found if codes[i] is not None), None) for i in (0, 1))
    return own_code(element), None


def key_codes(body: bytes) -> tuple[int | None, int | None]:
    words = struct.unpack(f"<{len(body) // 2}H", body[: len(body) // 2 * 2])
    entries = [words[i : i + 4] for i in range(4, min(len(words) - 3, 4 + 4 * words[3]), 4)] if len(words) > 3 else []
    keys = {key: value for key, place, _, value in entries if place == 0}
    code = lambda key: keys[key] if keys.get(key) in CODES else None
    # A projected system's geographic key names only its base.
    geographic = keys.get(MODEL) == 2 or (MODEL not in keys and PROJECTED not in keys)
    return code(GEOGRAPHIC if geographic else PROJECTED), code(VERTICAL)


def variable_records(data: bytes, at: int, count: int, extended: bool) -> Iterator[tuple[bytes, int, bytes]]:
    """Owner, number and body of the records that follow the header, or the points if ``extended``."""
    size, length = (60, "<HQ") if extended else (54, "<HH")
    for _ in range(count):
        if at + size > len(data):
            return
        number, n = struct.unpack_from(length, data, at + 18)
        yield data[at + 2 : at + 18].rstrip(b"\0"), number, data[at + size : at + size + n]
        at += size + n


def declared_system(head: bytes, tail: bytes = b"") -> tuple[str | None, int | None, int | None]:
    """How the system is stored (``geotiff``, ``wkt`` or null), its EPSG code and that of its heights.

    ``head`` is the file up to its points, ``tail`` what follows them from the first extended record on.  Codes that
    the file doesn't state for the system itself are null.  If it has both forms, its header says which counts.
    """
    if len(head) < 227:
        return None, None, None
    start, _, count = struct.unpack_from("<HII", head, 94)
    found = list(variable_records(head, start, count, False))
    if head[25] >= 4 and len(head) >= 247:
        found += variable_records(tail, 0, struct.unpack_from("<I", head, 243)[0], True)
    bodies = {number: body for owner, number, body in reversed(found) if owner == OWNER}
    text_counts = head[6] & 16 or GEOTIFF_KEYS not in bodies
    if WELL_KNOWN_TEXT in bodies and text_counts:
        return "wkt", *text_codes(parse_text(bodies[WELL_KNOWN_TEXT].split(b"\0")[0].decode("utf-8", "replace")))
    return ("geotiff", *key_codes(bodies[GEOTIFF_KEYS])) if GEOTIFF_KEYS in bodies else (None, None, None)
