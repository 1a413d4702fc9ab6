"""Which pages may be used, by rules on host and path and by a list of blocked URLs.

The list is tested first in a blocked Bloom filter of fixed size, which every task holds.
Only URLs that may be listed are joined with the list itself, so the answer is exact.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is one row of eight 64-bit words; a URL sets one bit in each of them.
WORDS = 8
#: Blocks of the filter: 4 MB at most, however long the list is.
MOST_BLOCKS = 1 << 16


class Rule(NamedTuple):
    """``host`` with all its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path alone: no scheme, port, ``www.``, query, fragment or closing slash. Null without a host."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^.*@", ""), r"^www\.|:\d*$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def bloom_bits(url: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a URL and the bit that it sets in each word of the block."""
    first, second = F.xxhash64(url), F.xxhash64(url, F.lit(1))
    places = [F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return F.pmod(first, F.lit(blocks)), bits


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """``block, w0 .. w7``: the filter over column ``url``, at most one row per block."""
    block, bits = bloom_bits(F.col("url"), blocks)
    return (urls.select(block.alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(bits)])
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), blocks: int = MOST_BLOCKS) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` of every row of ``pages (page_id, url)``.

    The longest rule that fits decides. Where none does, a page is blocked if its
    canonical URL is that of a row of ``listed (url)``. A null URL, or one without
    ``://``, has an empty host and path and is allowed. A list that outgrows the filter
    only sends more URLs to the join.
    """
    listing = listed.select(canonical_url(F.col("url")).alias("url")).where("url IS NOT NULL").distinct()
    block, bits = bloom_bits(F.col("canonical"), blocks)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), canonical_url(F.col("url")).alias("canonical"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    # The filter has one row per block and is never larger than its fixed size.
    tested = judged.withColumn("block", block).join(F.broadcast(bloom_filter(listing, blocks)), "block", "left")
    set_bits = [F.col(f"w{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(bits)]
    tested = tested.withColumn("possible", F.coalesce(functools.reduce(operator.and_, set_bits), F.lit(False)))
    out = ["page_id", "host", "path", F.col("match.rule").alias("rule"),
           F.coalesce("match.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed"]
    hits = tested.where("possible").join(listing.withColumn("listed", F.lit(True)).withColumnRenamed("url", "canonical"), "canonical", "left")
    return (hits.withColumn("listed", F.coalesce("listed", F.lit(False))).select(*out)
            .unionByName(tested.where("NOT possible").withColumn("listed", F.lit(False)).select(*out)))
