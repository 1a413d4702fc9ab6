"""Sample ordering: reproducible shuffles, batches, pages, tail splits and worker shards.

Every position is a global ordinal from ``squall.operators.ordering``, so no step
sorts the whole sample set in one task, and the result does not depend on how the
input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.operators.ordering import global_ordinal


def shuffle_key(key: Sequence[str], seed: int = 1, epoch: int = 0) -> Column:
    """A hash of ``(seed, epoch, key)``: a permutation that depends only on those."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(str(epoch)), *[F.col(k).cast("string") for k in key])
    return F.md5(text)


def shuffle_samples(samples: DataFrame, key: Sequence[str] = ("id",), seed: int = 1, epoch: int = 0,
                    name: str = "position") -> DataFrame:
    """Positions ``0 .. n-1`` in a reproducible random order (hash order, ties by key)."""
    staged = samples.withColumn("_h", shuffle_key(key, seed, epoch))
    return global_ordinal(staged, ["_h", *key], name).drop("_h")


def assign_batches(samples: DataFrame, order: Sequence[str], size: int, drop_last: bool = True,
                   cap: int | None = None) -> DataFrame:
    """Consecutive batches of ``size`` in ``order``: ``ordinal`` and ``batch``.

    With ``drop_last`` the samples of a short last batch are left out; ``cap`` keeps
    at most that many batches.
    """
    ranked = global_ordinal(samples, list(order), "ordinal")
    ranked = ranked.withColumn("batch", F.floor(F.col("ordinal") / size).cast("long"))
    n = ranked.count()
    full = n // size if drop_last else -(-n // size)
    if cap is not None:
        full = min(full, cap)
    return ranked.where(F.col("batch") < full)


def page_batches(batched: DataFrame, offset: int, n_batches: int = -1) -> DataFrame:
    """Batches ``offset <= batch < offset + n_batches``; ``-1`` means every later batch."""
    cond = F.col("batch") >= offset
    if n_batches != -1:
        cond = cond & (F.col("batch") < offset + n_batches)
    return batched.where(cond)


def split_tail(samples: DataFrame, order: Sequence[str], pct: float = 0.2, end: int | None = None) -> DataFrame:
    """The last share of the ordered samples is validation, after keeping the first ``end``.

    The cut is the integer part of ``(1 - pct) * N``, computed in DOUBLE.
    """
    ranked = global_ordinal(samples, list(order), "ordinal")
    n = ranked.count()
    if end is not None:
        n = min(n, end)
    cut = int((1.0 - pct) * n)
    return ranked.where(F.col("ordinal") < n).withColumn(
        "subset", F.when(F.col("ordinal") < cut, F.lit("train")).otherwise(F.lit("validation")))


def shard(samples: DataFrame, order: Sequence[str], rank: int, size: int, end: int | None = None) -> DataFrame:
    """One worker's strided share: ordinals ``rank, rank + size, ...`` below ``end``."""
    ranked = global_ordinal(samples, list(order), "ordinal")
    cond = (F.col("ordinal") >= rank) & (F.pmod(F.col("ordinal") - rank, F.lit(size)) == 0)
    if end is not None:
        cond = cond & (F.col("ordinal") < end)
    return ranked.where(cond)
