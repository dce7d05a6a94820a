"""Coordinate reprojection written once, evaluated by Spark or by NumPy.

Supported systems (named ``epsg:NNNN``, any case and padding):

* ``epsg:4326`` and ``epsg:4269``: geographic degrees in the authority's own
  axis order, latitude in x and longitude in y;
* ``epsg:26901`` to ``epsg:26923`` (NAD83 / UTM north, GRS80),
  ``epsg:32601`` to ``epsg:32660`` and ``epsg:32701`` to ``epsg:32760``
  (WGS 84 / UTM north and south);
* ``epsg:3857``: spherical Web Mercator on radius 6,378,137 m.

Datums are treated as equal, so NAD83 and WGS 84 grids of one zone are the
same grid and pass through unchanged.  Transverse Mercator uses Krüger's
series to sixth order in the third flattening (Karney 2011, "Transverse
Mercator with an accuracy of a few nanometers"), and the inverse solves for
latitude with Newton steps on the conformal latitude, so no projection
library is needed.  z always passes through unchanged.

The formulas are written against a tiny backend (``SparkMath`` or
``NumpyMath``) so that DataFrame columns and NumPy arrays share one
implementation.  On Spark, every intermediate quantity is bound to its own
column, which keeps the expression trees small.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

R_SPHERE = 6_378_137.0
GRS80 = (6_378_137.0, 1 / 298.257222101)
WGS84 = (6_378_137.0, 1 / 298.257223563)
K0 = 0.9996
FALSE_EASTING = 500_000.0
FALSE_NORTHING_SOUTH = 10_000_000.0


@dataclass(frozen=True)
class System:
    code: int
    kind: str  # "geographic", "utm" or "mercator"
    zone: int = 0
    south: bool = False
    ellipsoid: tuple = GRS80

    @property
    def name(self) -> str:
        return f"epsg:{self.code}"

    def same_grid(self, other: "System") -> bool:
        if self.kind != other.kind:
            return False
        if self.kind == "utm":
            return self.zone == other.zone and self.south == other.south
        return True


_CODE = re.compile(r"^\s*epsg:(\d+)\s*$", re.IGNORECASE)


def parse_crs(text: str) -> System:
    """Parse ``epsg:NNNN``; raise ValueError for anything not supported natively."""
    m = _CODE.match(text or "")
    if not m:
        raise ValueError(f"unsupported coordinate system {text!r}: expected 'epsg:<code>'")
    code = int(m.group(1))
    if code in (4326, 4269):
        return System(code, "geographic")
    if code == 3857:
        return System(code, "mercator")
    if 26901 <= code <= 26923:
        return System(code, "utm", zone=code - 26900, ellipsoid=GRS80)
    if 32601 <= code <= 32660:
        return System(code, "utm", zone=code - 32600, ellipsoid=WGS84)
    if 32701 <= code <= 32760:
        return System(code, "utm", zone=code - 32700, south=True, ellipsoid=WGS84)
    raise ValueError(f"unsupported coordinate system {text!r}")


def is_supported(text: str) -> bool:
    try:
        parse_crs(text)
        return True
    except ValueError:
        return False


# ---------------------------------------------------------------------------
# Krüger series coefficients, as polynomials in the third flattening n.
# alpha: conformal sphere to projection (forward); beta: the reverse.
# Each entry is a list of (coefficient, power of n), from Karney (2011), eq. 35-36.
_ALPHA = [
    [(1 / 2, 1), (-2 / 3, 2), (5 / 16, 3), (41 / 180, 4), (-127 / 288, 5), (7891 / 37800, 6)],
    [(13 / 48, 2), (-3 / 5, 3), (557 / 1440, 4), (281 / 630, 5), (-1983433 / 1935360, 6)],
    [(61 / 240, 3), (-103 / 140, 4), (15061 / 26880, 5), (167603 / 181440, 6)],
    [(49561 / 161280, 4), (-179 / 168, 5), (6601661 / 7257600, 6)],
    [(34729 / 80640, 5), (-3418889 / 1995840, 6)],
    [(212378941 / 319334400, 6)],
]
_BETA = [
    [(1 / 2, 1), (-2 / 3, 2), (37 / 96, 3), (-1 / 360, 4), (-81 / 512, 5), (96199 / 604800, 6)],
    [(1 / 48, 2), (1 / 15, 3), (-437 / 1440, 4), (46 / 105, 5), (-1118711 / 3870720, 6)],
    [(17 / 480, 3), (-37 / 840, 4), (-209 / 4480, 5), (5569 / 90720, 6)],
    [(4397 / 161280, 4), (-11 / 504, 5), (-830251 / 7257600, 6)],
    [(4583 / 161280, 5), (-108847 / 3991680, 6)],
    [(20648693 / 638668800, 6)],
]


@dataclass(frozen=True)
class _TM:
    a: float
    f: float
    lon0: float
    fn: float

    @property
    def n(self) -> float:
        return self.f / (2 - self.f)

    @property
    def e(self) -> float:
        return math.sqrt(self.f * (2 - self.f))

    @property
    def rect(self) -> float:
        """k0 times the rectifying radius A."""
        n = self.n
        return K0 * self.a / (1 + n) * (1 + n * n / 4 + n**4 / 64 + n**6 / 256)

    def coef(self, table) -> list:
        n = self.n
        return [sum(c * n**p for c, p in row) for row in table]


def _tm_for(system: System) -> _TM:
    a, f = system.ellipsoid
    lon0 = -183.0 + 6.0 * system.zone
    return _TM(a, f, lon0, FALSE_NORTHING_SOUTH if system.south else 0.0)


class NumpyMath:
    sin, cos, tan, atan, sinh, cosh, sqrt, exp, log = (
        np.sin, np.cos, np.tan, np.arctan, np.sinh, np.cosh, np.sqrt, np.exp, np.log,
    )
    atan2 = staticmethod(np.arctan2)
    atanh = staticmethod(np.arctanh)

    def bind(self, name, value):
        return value


class SparkMath:
    """Column backend: each bound quantity becomes a column of ``self.df``.

    ``guard`` (a Column) limits the work to the rows that need it; other rows
    get null in the helper columns, and CASE evaluation skips the formula.
    """

    sin, cos, tan, atan, sinh, cosh, sqrt, exp = (
        staticmethod(f) for f in (F.sin, F.cos, F.tan, F.atan, F.sinh, F.cosh, F.sqrt, F.exp)
    )
    atan2 = staticmethod(F.atan2)
    atanh = staticmethod(F.atanh)

    def __init__(self, df: DataFrame, prefix: str, guard: Column | None = None):
        self.df = df
        self.prefix = prefix
        self.guard = guard
        self.names: list[str] = []

    @staticmethod
    def log(c):
        return F.log(c)

    def bind(self, name, value):
        col = f"{self.prefix}{name}"
        if col in self.names:
            raise ValueError(f"helper column {col} bound twice")
        expr = value if self.guard is None else F.when(self.guard, value)
        self.df = self.df.withColumn(col, expr)
        self.names.append(col)
        return F.col(col)


_D2R = math.pi / 180.0
_R2D = 180.0 / math.pi


def tm_forward(m, tm: _TM, lat, lon):
    """Geographic degrees to transverse Mercator (easting, northing)."""
    alpha = tm.coef(_ALPHA)
    e = tm.e
    s = m.bind("s", m.sin(lat * _D2R))
    dl = m.bind("dl", (lon - tm.lon0) * _D2R)
    t = m.bind("t", m.sinh(m.atanh(s) - e * m.atanh(s * e)))
    xi1 = m.bind("xi1", m.atan2(t, m.cos(dl)))
    eta1 = m.bind("eta1", m.atanh(m.sin(dl) / m.sqrt(t * t + 1.0)))
    xi, eta = xi1, eta1
    for j, aj in enumerate(alpha, start=1):
        xi = xi + m.sin(xi1 * (2.0 * j)) * m.cosh(eta1 * (2.0 * j)) * aj
        eta = eta + m.cos(xi1 * (2.0 * j)) * m.sinh(eta1 * (2.0 * j)) * aj
    easting = m.bind("e", eta * tm.rect + FALSE_EASTING)
    northing = m.bind("n", xi * tm.rect + tm.fn)
    return easting, northing


def tm_inverse(m, tm: _TM, easting, northing, iterations: int = 3):
    """Transverse Mercator (easting, northing) to geographic degrees."""
    beta = tm.coef(_BETA)
    e = tm.e
    e2 = e * e
    inv = 1.0 / tm.rect
    xi = m.bind("ixi", (northing - tm.fn) * inv)
    eta = m.bind("ieta", (easting - FALSE_EASTING) * inv)
    xi1, eta1 = xi, eta
    for j, bj in enumerate(beta, start=1):
        xi1 = xi1 - m.sin(xi * (2.0 * j)) * m.cosh(eta * (2.0 * j)) * bj
        eta1 = eta1 - m.cos(xi * (2.0 * j)) * m.sinh(eta * (2.0 * j)) * bj
    xi1 = m.bind("ixi1", xi1)
    eta1 = m.bind("ieta1", eta1)
    sh = m.bind("ish", m.sinh(eta1))
    cx = m.bind("icx", m.cos(xi1))
    tau1 = m.bind("itaup", m.sin(xi1) / m.sqrt(sh * sh + cx * cx))
    lam = m.bind("ilam", m.atan2(sh, cx))
    tau = tau1
    for i in range(iterations):
        r = m.bind(f"ir{i}", m.sqrt(tau * tau + 1.0))
        sig = m.bind(f"isig{i}", m.sinh(m.atanh(tau / r * e) * e))
        taup = m.bind(f"itp{i}", tau * m.sqrt(sig * sig + 1.0) - sig * r)
        step = (tau1 - taup) / m.sqrt(taup * taup + 1.0) * (tau * tau * (1.0 - e2) + 1.0) / (r * (1.0 - e2))
        tau = m.bind(f"itau_{i}", tau + step)
    lat = m.bind("ilat", m.atan(tau) * _R2D)
    lon = m.bind("ilon", lam * _R2D + tm.lon0)
    return lat, lon


def mercator_forward(m, lat, lon):
    x = m.bind("mx", lon * (_D2R * R_SPHERE))
    y = m.bind("my", m.log(m.tan(lat * (_D2R / 2.0) + math.pi / 4.0)) * R_SPHERE)
    return x, y


def mercator_inverse(m, x, y):
    lon = m.bind("mlon", x * (_R2D / R_SPHERE))
    lat = m.bind("mlat", m.atan(m.sinh(y * (1.0 / R_SPHERE))) * _R2D)
    return lat, lon


def to_geographic(m, system: System, x, y):
    """(x, y) in ``system`` to (lat, lon) degrees."""
    if system.kind == "geographic":
        return x, y
    if system.kind == "mercator":
        return mercator_inverse(m, x, y)
    return tm_inverse(m, _tm_for(system), x, y)


def from_geographic(m, system: System, lat, lon):
    """(lat, lon) degrees to (x, y) in ``system``."""
    if system.kind == "geographic":
        return lat, lon
    if system.kind == "mercator":
        return mercator_forward(m, lat, lon)
    return tm_forward(m, _tm_for(system), lat, lon)


def transform_arrays(src: str, dst: str, x: np.ndarray, y: np.ndarray):
    """Reproject NumPy arrays from ``src`` to ``dst`` (authority axis order); half positions become NaN."""
    s, d = parse_crs(src), parse_crs(dst)
    half = np.isnan(x) | np.isnan(y)
    x, y = np.where(half, np.nan, x), np.where(half, np.nan, y)
    if s.same_grid(d):
        return x, y
    m = NumpyMath()
    with np.errstate(all="ignore"):
        lat, lon = to_geographic(m, s, x, y)
        return from_geographic(m, d, lat, lon)


# ---------------------------------------------------------------------------
# DataFrame entry points.

def _fence(df: DataFrame, cols) -> DataFrame:
    """Stop Catalyst from pushing later filters into the projection steps.

    Filters on reprojected columns would otherwise be rewritten in terms of the
    whole series and grow the plan by orders of magnitude.  A generator is a
    boundary that predicates on its output do not cross.
    """
    others = [c for c in df.columns if c not in cols]
    packed = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(packed)).select(*df.columns) if others or cols else df


def reproject_with_pyproj(df: DataFrame, from_crs: str, to_crs: str, x: str = "x", y: str = "y", always_xy: bool = False) -> DataFrame:
    """Reproject through the optional pyproj package, one transformer per task.

    For systems the column expressions do not cover.  Arrow batches are
    transformed in each partition without a shuffle; points pyproj cannot
    transform become infinite, as pyproj reports them.
    """
    try:
        import pyproj
    except ImportError as exc:
        raise ValueError(f"reprojection from {from_crs} to {to_crs} needs the optional pyproj package") from exc
    import pyarrow as pa
    import pyarrow.compute as pc

    # Fail while the plan is built, not in the tasks, for unknown systems.
    for name in (from_crs, to_crs):
        pyproj.CRS.from_user_input(name)
    names = list(df.columns)

    def run(batches):
        tr = pyproj.Transformer.from_crs(from_crs, to_crs, always_xy=always_xy)
        for batch in batches:
            xs = pc.fill_null(batch.column(x), np.nan).to_numpy(zero_copy_only=False)
            ys = pc.fill_null(batch.column(y), np.nan).to_numpy(zero_copy_only=False)
            ox, oy = tr.transform(xs, ys)
            cols = [batch.column(n) for n in names]
            cols[names.index(x)] = pa.array(np.asarray(ox, dtype=np.float64), mask=batch.column(x).is_null().to_numpy(zero_copy_only=False))
            cols[names.index(y)] = pa.array(np.asarray(oy, dtype=np.float64), mask=batch.column(y).is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.mapInArrow(run, df.schema)


def without_half_positions(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows that lack one coordinate lose both: half a position has no place in another system.

    A null on either side makes both null, a NaN makes both NaN.
    """
    lost = F.isnan(x) | F.isnan(y)
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.withColumns({c: F.when(both & lost, F.lit(float("nan"))).when(both, F.col(c)) for c in (x, y)})


def reproject(df: DataFrame, from_crs: str, to_crs: str, x: str = "x", y: str = "y", always_xy: bool = False) -> DataFrame:
    """Reproject the x and y columns from ``from_crs`` to ``to_crs``.

    Axis order follows each system's own definition (latitude first for
    geographic systems) unless ``always_xy`` is set, in which case geographic
    input and output put longitude in x.  Systems outside the native set go
    through pyproj when it is installed.
    """
    if not (is_supported(from_crs) and is_supported(to_crs)):
        return reproject_with_pyproj(without_half_positions(df, x, y), from_crs, to_crs, x, y, always_xy)
    s, d = parse_crs(from_crs), parse_crs(to_crs)
    if s.same_grid(d) and not always_xy:
        return without_half_positions(df, x, y)
    df = without_half_positions(df, x, y)
    m = SparkMath(df, "_crs_")
    xin, yin = F.col(x), F.col(y)
    if always_xy and s.kind == "geographic":
        xin, yin = yin, xin
    if s.same_grid(d):
        a, b = xin, yin
    else:
        lat, lon = to_geographic(m, s, xin, yin)
        a, b = from_geographic(m, d, lat, lon)
    if always_xy and d.kind == "geographic":
        a, b = b, a
    out = m.df.withColumns({"_crs_out_x": a, "_crs_out_y": b})
    out = out.withColumns({x: F.col("_crs_out_x"), y: F.col("_crs_out_y")}).drop(*m.names, "_crs_out_x", "_crs_out_y")
    return _fence(out, [x, y])


def reproject_by_column(
    df: DataFrame,
    crs_col: str,
    to_crs: str,
    systems=("epsg:26911", "epsg:32611", "epsg:3857", "epsg:4326"),
    x: str = "x",
    y: str = "y",
    lon_first: bool = False,
    per_part=None,
) -> DataFrame:
    """Reproject every row from the system named in ``crs_col`` to ``to_crs``.

    ``crs_col`` holds normalised names (see ``normalized_crs``); rows whose
    system is not among ``systems`` get null x and y, so callers filter them
    out first.  Rows already on the target grid pass through unchanged.

    Rows are split by source grid and each part gets the plain, unguarded
    formula for its own conversion; the parts are then put back together
    with a union.  The parts read the same upstream rows (Spark reuses the
    shared exchange), and each conversion stays a compact block of
    generated code.  ``per_part`` (a DataFrame function) is applied to every
    part before the union; per-file work such as a per-chunk window then
    keeps the partitioning of the input instead of shuffling the union.
    """
    d = parse_crs(to_crs)
    crs = F.col(crs_col)
    groups: dict = {}
    for name in systems:
        s = parse_crs(name)
        key = next((k for k in groups if parse_crs(k).same_grid(s)), name)
        groups.setdefault(key, []).append(name)
    parts = []
    for rep, names in groups.items():
        part = df.where(crs.isin(*names))
        s = parse_crs(rep)
        if s.same_grid(d):
            part = without_half_positions(part, x, y)
            if lon_first and d.kind == "geographic":
                part = part.withColumns({x: F.col(y), y: F.col(x)})
            parts.append(part)
        else:
            parts.append(reproject(part, rep, d.name, x, y, always_xy=lon_first and d.kind == "geographic"))
    other = df.where(~F.coalesce(crs.isin(*systems), F.lit(False))).withColumns(
        {x: F.lit(None).cast("double"), y: F.lit(None).cast("double")}
    )
    if per_part is not None:
        other, parts = per_part(other), [per_part(p) for p in parts]
    out = other
    for part in parts:
        out = out.unionByName(part)
    return out
