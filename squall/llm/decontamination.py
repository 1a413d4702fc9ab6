"""Which documents hold passages of a test set: a positional inverted index over the corpus.

The index has a row for every place where a word of the test set stands in a document.
A passage is looked up by its rarest words: the places of the rarest, shifted to where the
passage would begin, are intersected with those of the second rarest. The few places
that remain are compared with the passage word by word. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.session import work_path

WINDOW_WORDS = 10
#: Rows of test-set terms that are sent to every task; longer lists are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters outside ASCII, ASCII capitals as small letters."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array().cast("array<string>"))


def sent_if_small(frame: DataFrame) -> DataFrame:
    """Hint a broadcast if the frame has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(frame) if frame.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else frame


def stored(frame: DataFrame, name: str) -> DataFrame:
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def test_items(benchmark: DataFrame) -> DataFrame:
    """``item, item_id, words`` of each distinct item that has a word; ``item_id`` may be null."""
    items = benchmark.select(F.col("item_id"), words_of(F.col("text")).alias("words")).where("size(words) > 0").distinct()
    return items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words")


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, pos`` of every word of ``docs (doc_id, text)`` that occurs in ``items``.

    Stored under the shared work folder, sorted by term within each file, so a look-up of a
    few terms skips most of it. Documents are not shuffled. Terms are hashes; what a
    collision adds falls out when passages are compared.
    """
    terms = sent_if_small(stored(items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct(), "terms"))
    places = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(words_of(F.col("text"))).alias("pos", "word"))
    postings = places.select(F.xxhash64("word").alias("term"), "doc_id", "pos").join(terms, "term", "left_semi")
    return stored(postings.sortWithinPartitions("term"), "postings")


def passage_keys(items: DataFrame, index: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The two rarest words of every passage: ``item, first, first_at, second, second_at``.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter one.
    Passages with a word that no document has are left out, as they occur nowhere.
    """
    counts = index.groupBy("term").count()
    width = F.least(F.size("words"), F.lit(window))
    passages = items.select("item", "words", width.alias("width"), F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("start"))
    terms = passages.select("item", "start", "width", F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("at"), "words")
    terms = terms.select("item", "start", "width", "at", F.xxhash64(F.get("words", F.col("at"))).alias("term")).join(counts, "term")
    rarest = F.array_sort(F.collect_list(F.struct("count", "at", "term")))
    keys = terms.groupBy("item", "start", "width").agg(rarest.alias("rarest")).where("size(rarest) = width")
    second = F.coalesce(F.get("rarest", F.lit(1)), F.get("rarest", F.lit(0)))
    return keys.select("item", F.col("rarest")[0]["term"].alias("first"), F.col("rarest")[0]["at"].alias("first_at"),
                       second["term"].alias("second"), second["at"].alias("second_at")).distinct()


def aligned_places(index: DataFrame, keys: DataFrame, slack: int = 0) -> DataFrame:
    """``doc_id, item, shift`` where the two rarest words of a passage stand as in the item.

    ``shift`` is where the item would begin in the document. With ``slack`` the second
    word may stand up to so many words away from its place: a proximity match.
    """
    keys = stored(keys, "keys")
    found = index.join(sent_if_small(keys), F.col("term") == F.col("first")).select(
        "doc_id", "item", (F.col("pos") - F.col("first_at")).alias("shift"), "second", "second_at")
    seconds = index.join(sent_if_small(keys.select(F.col("second").alias("term")).distinct()), "term", "left_semi")
    away = F.explode(F.sequence(F.lit(-slack), F.lit(slack))) if slack else F.lit(0)
    wanted = found.select("doc_id", "item", "shift", F.col("second").alias("term"), (F.col("shift") + F.col("second_at")).alias("pos"), away.alias("away"))
    wanted = wanted.withColumn("pos", F.col("pos") + F.col("away")).drop("away")
    return wanted.join(seconds, ["doc_id", "term", "pos"], "left_semi").select("doc_id", "item", "shift").distinct()


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slack: int, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, item_id, shift``: the two rarest words of a passage within ``slack`` words of their distance."""
    items = stored(test_items(benchmark), "items")
    index = build_index(docs, items)
    return aligned_places(index, passage_keys(items, index, window), slack).join(items, "item").select("doc_id", "item_id", "shift").distinct()


def row_key(docs: DataFrame) -> Column:
    """A key that rows without a ``doc_id`` have too and rows that repeat one do not share."""
    return F.xxhash64(docs.doc_id, docs.text)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` of every document of ``docs (doc_id, text)``.

    ``n_hit`` counts the words that lie inside an occurrence of any passage of
    ``benchmark (item_id, text)``; ``item_ids`` are the items with such passages, sorted
    as text. Null texts have no words, items without a word are left out. Items without
    an id count for ``n_hit`` alone. Every row is judged on its own text, also if its
    ``doc_id`` is repeated or null.
    """
    return judged_rows(docs, benchmark, window).drop("row_key")


def judged_rows(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The columns of ``contamination`` and ``row_key``.

    Should two rows share a key, each is still compared with the passages found for both.
    """
    docs = docs.select("doc_id", "text", row_key(docs).alias("row_key"))
    items = stored(test_items(benchmark), "items")
    index = build_index(docs.select(F.col("row_key").alias("doc_id"), "text"), items)
    places = aligned_places(index, passage_keys(items, index, window)).join(items, "item")
    places = places.groupBy(F.col("doc_id").alias("row_key")).agg(F.collect_list(F.struct("item_id", "words", "shift")).alias("places"))

    def hits(place: Column) -> Column:
        """The item and the document positions covered by its passages at this place."""
        item, shift = place["words"], place["shift"]
        width = F.least(F.size(item), F.lit(window))
        starts = F.filter(F.sequence(F.greatest(F.lit(0), -shift), F.greatest(F.size(item) - width, -shift)),
                          lambda at: (at <= F.size(item) - width) & (F.slice("words", shift + at + 1, width) == F.slice(item, at + 1, width)))
        return F.struct(place["item_id"].cast("string").alias("item_id"),
                        F.flatten(F.transform(starts, lambda at: F.sequence(shift + at, shift + at + width - 1))).alias("covered"))

    judged = docs.join(places, "row_key", "left").select("row_key", "doc_id", words_of(F.col("text")).alias("words"), "places")
    judged = judged.select("row_key", "doc_id", F.size("words").cast("long").alias("n_words"),
                           F.filter(F.transform("places", hits), lambda hit: F.size(hit["covered"]) > 0).alias("hits"))
    return judged.select(
        "doc_id", "n_words", F.coalesce(F.size(F.array_distinct(F.flatten("hits.covered"))).cast("long"), F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort(F.array_compact(F.array_distinct("hits.item_id"))), F.array().cast("array<string>")).alias("item_ids"), "row_key")


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any passage of ``benchmark``."""
    found = judged_rows(docs, benchmark, WINDOW_WORDS).where("n_hit > 0").select(F.col("doc_id").alias("found_id"), F.col("row_key").alias("found_key"))
    return docs.join(found, docs.doc_id.eqNullSafe(found.found_id) & (row_key(docs) == found.found_key), "left_anti")
