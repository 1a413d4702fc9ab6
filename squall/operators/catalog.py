"""Catalog operators: row filters, event validity, channel completeness and report enrichment.

The catalog has one row per (event, channel) as delivered, with repeats. Every
per-event decision is a grouped aggregate over the small key columns, joined back
with a semi-join, so wide rows are not regrouped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import event_key, wkt_point
from squall.schemas import CATALOG_KEPT, CHANNELS, REPORT_KEPT, TRAIN_CUTOFF


# ------------------------------------------------------------------ row filters

def filter_time_range(df: DataFrame, start: str | None = None, end: str | None = None,
                      col: str = "time_utc") -> DataFrame:
    """Rows with ``start < time <= end``; a missing bound does not restrict."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) > F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("timestamp_ntz"))
    return df.where(cond)


def calendar_mask(hours: tuple[int, int] | None = None, years: Iterable[int] | None = None,
                  month_below: int | None = None, col: str = "time_utc") -> Column:
    """Calendar predicate: hour within an inclusive range, year in a set, month below a bound."""
    cond = F.lit(True)
    ts = F.col(col)
    if hours is not None:
        cond = cond & (F.hour(ts) >= hours[0]) & (F.hour(ts) <= hours[1])
    if years is not None:
        cond = cond & F.year(ts).isin(list(years))
    if month_below is not None:
        cond = cond & (F.month(ts) < month_below)
    return cond


def filter_catalog(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Any user predicate, as a Column or a SQL expression (kept visible to the optimizer)."""
    return df.where(predicate)


def filter_quality(df: DataFrame, max_missing: float = 0.0) -> DataFrame:
    """Rows whose ``pct_missing`` is at most ``max_missing``; NULL fails."""
    return df.where(F.coalesce(F.col("pct_missing") <= max_missing, F.lit(False)))


def filter_channels(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    return df.where(F.col("img_type").isin(list(channels)))


def filter_event_kind(df: DataFrame, prefix: str) -> DataFrame:
    """Storm (``S``) or random (``R``) events."""
    return df.where(F.col("id").startswith(prefix))


def lookup_event(df: DataFrame, event_id: str, channel: str | None = None) -> DataFrame:
    """Rows of one event, or of one of its channels; an equality filter the scan can use."""
    cond = F.col("id") == event_id
    if channel is not None:
        cond = cond & (F.col("img_type") == channel)
    return df.where(cond)


def split_label(col: str = "time_utc", cutoff: str = TRAIN_CUTOFF) -> Column:
    """'train' at or before the cutoff, 'test' after it (NULL time gives NULL)."""
    c = F.col(col)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return F.when(c <= cut, F.lit("train")).when(c > cut, F.lit("test"))


# ------------------------------------------------------------------ events

def report_keys(reports: DataFrame, prefix: str = "S") -> DataFrame:
    """Distinct catalog ids that have a storm report."""
    return reports.select(event_key("event_id", prefix).alias("id")).where(F.col("id").isNotNull()).distinct()


def valid_events(catalog: DataFrame, paths: DataFrame, reports: DataFrame) -> DataFrame:
    """Rows whose payload file exists and whose event is random or has a storm report.

    Two semi-joins instead of one OR-ed condition: the file test is a left-semi
    join on ``file_name``, the report test a left-semi join of the storm rows on
    their key; random rows need no report.
    """
    files = paths.select(F.col("path").alias("file_name")).distinct()
    present = catalog.join(files, "file_name", "left_semi")
    random_rows = present.where(F.col("id").startswith("R"))
    storm_rows = present.where(~F.col("id").startswith("R")).join(report_keys(reports), "id", "left_semi")
    return random_rows.unionByName(storm_rows)


def channel_counts(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per event: rows of each requested channel (repeats counted) and rows in total."""
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("img_type") == c).alias(f"_n_{c}") for c in channels],
    )


def complete_events(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Events having every requested channel at least once: ``(id, n_rows)``.

    ``n_rows`` counts the event's rows of these channels, repeats included.
    """
    counts = channel_counts(filter_channels(df, channels), channels)
    cond = F.lit(True)
    for c in channels:
        cond = cond & (F.col(f"_n_{c}") >= 1)
    return counts.where(cond).select("id", "n_rows")


def unambiguous_events(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Events with exactly one row for each requested channel; any repeat drops the whole event."""
    counts = channel_counts(filter_channels(df, channels), channels)
    cond = F.lit(True)
    for c in channels:
        cond = cond & (F.col(f"_n_{c}") == 1)
    return counts.where(cond).select("id")


def keep_events(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids.select("id"), "id", "left_semi")


def audit_incomplete(df: DataFrame, k: int = len(CHANNELS)) -> DataFrame:
    """Rows per event, for the events with fewer than ``k`` rows."""
    return df.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") < k)


def sample_index(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One row per unambiguous event: file name and index of every channel.

    The lightning channel is addressed by event id rather than by position.
    """
    sel = keep_events(filter_channels(df, channels), unambiguous_events(df, channels))
    wide = sel.groupBy("id").pivot("img_type", list(channels)).agg(
        F.first("file_name").alias("filename"), F.first("file_index").alias("index"))
    cols = [F.col("id")]
    for c in channels:
        cols.append(F.col(f"{c}_filename"))
        cols.append(F.col("id").alias(f"{c}_index") if c == "lght" else F.col(f"{c}_index").cast("long"))
    return wide.select(*cols)


def referenced_files(index: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """The distinct payload files a sample index needs, with how many events use each."""
    stacked = index.select("id", F.explode(F.array(*[F.col(f"{c}_filename") for c in channels])).alias("file_name"))
    return stacked.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count_distinct("id").alias("n_events"))


def nth_event(df: DataFrame, n: int) -> DataFrame:
    """The ``n``-th (0-based) distinct id in code-point order, and the greatest id.

    The ordered pick is a top-(n+1), so only ``n + 1`` ids per partition are kept.
    """
    ids = df.select("id").distinct()
    nth = ids.orderBy("id").offset(n).limit(1).select(F.lit("nth").alias("which"), "id")
    last = ids.agg(F.max("id").alias("id")).where(F.col("id").isNotNull()) \
        .select(F.lit("last").alias("which"), "id")
    return nth.unionByName(last)


def first_rows(df: DataFrame, order: Sequence[str], key: Sequence[str] = ("id",)) -> DataFrame:
    """Each group's row least in ``order``, picked whole by one ``min`` over a struct.

    Ties in ``order`` are broken by the remaining columns in their order (NULL
    first), so the pick is deterministic. Output: key, order columns, the rest.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    picked = df.groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest])


# ------------------------------------------------------------------ reports

def one_report_per_key(reports: DataFrame, prefix: str = "S") -> DataFrame:
    """Reports reduced to one whole row per catalog id (any one of a key's reports)."""
    keyed = reports.withColumn("id", event_key("event_id", prefix))
    return first_rows(keyed.select("id", *REPORT_KEPT, "begin_lat", "begin_lon", "end_lat", "end_lon"),
                      order=["event_narrative", "episode_narrative"], key=["id"])


def orphan_storm_events(catalog: DataFrame, reports: DataFrame, prefix: str = "S") -> DataFrame:
    """Storm ids without a storm report, with their catalog row counts."""
    storm = catalog.where(F.col("id").startswith(prefix))
    missing = storm.join(report_keys(reports, prefix), "id", "left_anti")
    return missing.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))


def enrich_reports(catalog: DataFrame, reports: DataFrame, on_missing: str = "null",
                   prefix: str = "S") -> DataFrame:
    """Catalog rows with their storm report's details and four WKT points: 54 columns.

    A left equi-join on the catalog id against one report per key. Random rows and
    storm rows without a report get NULL report columns; with ``on_missing="error"``
    a storm row without a report stops the job instead.
    """
    reps = one_report_per_key(reports, prefix).withColumn("_has_report", F.lit(True))
    joined = catalog.join(reps, "id", "left")
    if on_missing == "error":
        missing = F.col("id").startswith(prefix) & F.col("_has_report").isNull()
        joined = joined.where(
            F.when(missing, F.raise_error(F.concat(F.lit("no storm report for "), F.col("id"))).cast("boolean"))
            .otherwise(F.lit(True)))
    return joined.select(
        *CATALOG_KEPT, *REPORT_KEPT,
        wkt_point("llcrnrlon", "llcrnrlat").alias("llcrnr"),
        wkt_point("urcrnrlon", "urcrnrlat").alias("urcrnr"),
        wkt_point("begin_lon", "begin_lat").alias("begin_loc"),
        wkt_point("end_lon", "end_lat").alias("end_loc"),
    )
