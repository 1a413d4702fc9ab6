"""Column builders: keys, WKT points, frame times, normalisation and intensity levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.schemas import CENTER_FRAME, FRAME_STEP_S, RADAR_EDGES, ZSCORE


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_key(report_id: str | Column, prefix: str = "S") -> Column:
    """Catalog id of a storm report: the prefix followed by the integer report id."""
    return F.concat(F.lit(prefix), _c(report_id).cast("long").cast("string"))


def wkt_point(lon: str | Column, lat: str | Column, min_length: int = 0) -> Column:
    """``Point(lon lat)``; NULL when a coordinate is NULL.

    Numbers print as their shortest round-trip decimal (``35.0``). With
    ``min_length`` set, a point whose text is shorter is blanked as well.
    """
    lo, la = _c(lon).cast("double"), _c(lat).cast("double")
    text = F.concat(F.lit("Point("), lo.cast("string"), F.lit(" "), la.cast("string"), F.lit(")"))
    point = F.when(lo.isNotNull() & la.isNotNull(), text)
    if min_length > 0:
        point = F.when(F.length(point) >= min_length, point)
    return point


def frame_offset_s(t: str | Column, step_s: int = FRAME_STEP_S, center: int = CENTER_FRAME) -> Column:
    """Seconds from the event time to frame ``t`` (frame ``center`` is at the event time)."""
    return _c(t) * step_s - center * step_s


def frame_time(time_utc: str | Column, t: str | Column, step_s: int = FRAME_STEP_S,
               center: int = CENTER_FRAME) -> Column:
    """Clock time of frame ``t``: ``time_utc + (step_s*t - step_s*center)`` seconds."""
    return F.timestamp_add("SECOND", frame_offset_s(t, step_s, center), _c(time_utc))


def zscore_pixels(pixels: str | Column, channel: str | Column | None = None,
                  shift: float | None = None, scale: float | None = None,
                  reverse: bool = False, constants: dict | None = None) -> Column:
    """``(x - shift) / scale`` on every value of an array (``z*scale + shift`` reversed).

    Constants are fixed per channel; give ``shift``/``scale`` directly or a
    ``channel`` (a name or a column) looked up in the constants.
    """
    table = constants or ZSCORE
    if shift is None or scale is None:
        if isinstance(channel, str):
            shift, scale = table[channel]
            sh, sc = F.lit(shift), F.lit(scale)
        else:
            names = list(table)
            sh = F.element_at(F.create_map(*[x for n in names for x in (F.lit(n), F.lit(table[n][0]))]), channel)
            sc = F.element_at(F.create_map(*[x for n in names for x in (F.lit(n), F.lit(table[n][1]))]), channel)
    else:
        sh, sc = F.lit(shift), F.lit(scale)
    if reverse:
        return F.transform(_c(pixels), lambda v: v.cast("double") * sc + sh)
    return F.transform(_c(pixels), lambda v: (v.cast("double") - sh) / sc)


def affine_pixels(pixels: str | Column, scale: float, offset: float = 0.0, reverse: bool = False) -> Column:
    """``(x - offset) * scale`` on every value; reversed ``z / scale + offset``. The factor multiplies."""
    if reverse:
        return F.transform(_c(pixels), lambda v: v.cast("double") / scale + offset)
    return F.transform(_c(pixels), lambda v: (v.cast("double") - offset) * scale)


def rescale_pixels(pixels: str | Column, reverse: bool = False) -> Column:
    """``[0, 255]`` to ``[-1, 1]`` by ``x / 127.5 - 1``; reversed ``(z + 1) * 127.5``."""
    if reverse:
        return F.transform(_c(pixels), lambda v: (v.cast("double") + 1.0) * 127.5)
    return F.transform(_c(pixels), lambda v: v.cast("double") / 127.5 - 1.0)


def level_of(value: str | Column, edges: Sequence[float] = RADAR_EDGES) -> Column:
    """Intensity class: the number of edges at or below the value (0 = under the scale)."""
    v = _c(value).cast("double")
    expr = None
    for i, e in enumerate(sorted(edges, reverse=True)):
        cond = v >= float(e)
        lvl = len(edges) - i
        expr = F.when(cond, lvl) if expr is None else expr.when(cond, lvl)
    return F.when(v.isNull() | F.isnan(v), F.lit(None)).otherwise(expr.otherwise(0)).cast("int")


def dense_counts(sparse: str | Column, size: int) -> Column:
    """An INT array of ``size`` cells, zeros elsewhere, from structs ``(c, n)``: the count ``n`` of cell ``c``.

    ``sparse`` is in ascending order of distinct cells; NULL stands for no counts at all.
    """
    s = _c(sparse)

    def with_gap(cell: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(s, i - 1)["c"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(0), cell["c"] - before - 1), F.array(cell["n"]))

    rest = F.array_repeat(F.lit(0), size - 1 - F.element_at(s, -1)["c"])
    return F.when(s.isNull(), F.array_repeat(F.lit(0), size)).otherwise(F.concat(F.flatten(F.transform(s, with_gap)), rest))
