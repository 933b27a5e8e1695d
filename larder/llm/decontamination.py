"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window of an item can only occur in a document that holds the window's rarest
word, at the right distance from the window's start.  So only those words are
joined; each hit proposes to lay the item beside the document at one place, and
the words of both are compared there.  All steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WINDOW_WORDS = 13
SMALL_TABLE_ROWS = 200_000
"""Up to so many rows of item words (a few MB) go to every task; longer lists are shuffled with the documents' words."""
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters as written; the first and the last piece may be blank."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def folded(text: Column) -> Column:
    """Lower case in all scripts, letter by letter: equal for all words that differ only in the case of A-Z, and fast."""
    return F.lower(F.replace(text, F.lit("\u03a3"), F.lit("\u03c3")))  # capital sigma is the one letter whose lower case depends on its place


def plain_case(word: Column) -> Column:
    """A-Z in lower case, everything else as it is: what decides whether words are equal."""
    return F.translate(word, UPPER, UPPER.lower())


def small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= SMALL_TABLE_ROWS else df


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(number, item, words, size) with the window length that applies to each item; items without words drop out."""
    words = F.filter(words_of(plain_case(F.col("text"))), lambda w: w != "")
    return (items.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
            .distinct().withColumn("number", F.xxhash64("item", "words"))
            .withColumn("size", F.least(F.size("words"), F.lit(window))))


def rarest_words(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """For every window its rarest word: (word, number, offset, length), offset counting from the item's start."""
    each = windows.select("number", "size", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    each = each.withColumn("word", folded(F.col("word")))
    ranked = each.join(counts, "word", "left").fillna(0, ["count"])
    # Each word takes part in the windows that begin up to size - 1 words before it.
    starts = ranked.withColumn("start", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("offset") - F.col("size") + 1), F.least(F.col("offset"), F.col("length") - F.col("size")))))
    first = F.row_number().over(Window.partitionBy("number", "start").orderBy("count", "word", "offset"))
    return starts.withColumn("place", first).where("place = 1").select("word", "number", "offset", "length").distinct()


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` (words inside any occurring window) and ``hit_items`` (their sorted ids, as text).

    ``items`` has ``item_id`` and ``text``.  An item shorter than ``window`` words
    is one window.  Documents are told apart by id and text, so rows that repeat
    both get the same result, and a missing id is an id like any other.  Null and
    empty texts have no words.  Other columns stay; columns named like the three
    results are replaced.
    """
    others = [c for c in documents.columns if c not in ("n_words", "n_hit", "hit_items")]
    text_key = F.xxhash64("text")
    windows = item_windows(items, window)
    n_words = windows.agg(F.sum(F.size("words"))).first()[0] or 0

    occurring = documents.select("doc_id", text_key.alias("key"), F.posexplode(words_of(folded(F.col("text")))).alias("at", "word"))
    vocabulary = small(windows.select(F.explode("words").alias("word")).select(folded(F.col("word")).alias("word")).distinct(), n_words)
    counts = occurring.join(vocabulary, "word").groupBy("word").count()
    prefixes = small(rarest_words(windows, counts), n_words)

    # One place for an item beside a document, however many of its windows propose it.
    places = (occurring.join(prefixes, "word").select("doc_id", "key", "number", (F.col("at") - F.col("offset")).alias("start")).distinct()
              .join(small(windows, n_words), "number")
              .groupBy("doc_id", "key").agg(F.collect_list(F.struct("item", "start", "words", "size")).alias("places")))
    rows = documents.select(F.struct(*others).alias("row"), F.col("doc_id").alias("id"), text_key.alias("text_key"))
    rows = rows.join(places, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("key")), "left")
    rows = rows.select("row", "places", words_of(F.col("row.text")).alias("found"))

    def beside(place: Column) -> Column:
        """The item's and the document's words where they overlap, and the document place of the first."""
        begin = F.greatest(place["start"], F.lit(0))
        skipped = begin - place["start"]
        length = F.size(place["words"]) - skipped
        return F.struct(place["item"].alias("item"), begin.alias("at"), place["size"].alias("size"),
                        F.slice(place["words"], skipped + 1, length).alias("wanted"),
                        F.transform(F.slice("found", begin + 1, length), plain_case).alias("there"))

    def occurring_windows(pair: Column) -> Column:
        last = F.least(F.size(pair["there"]), F.size(pair["wanted"])) - pair["size"]
        starts = F.when(last >= 0, F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda s: F.slice(pair["there"], s + 1, pair["size"]) == F.slice(pair["wanted"], s + 1, pair["size"])))
        places = F.flatten(F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda s: F.sequence(pair["at"] + s, pair["at"] + s + pair["size"] - 1)))
        return F.struct(pair["item"].alias("item"), places.alias("places"))

    blank = F.when(F.col("found")[0] == "", 1).otherwise(0) + F.when((F.size("found") > 1) & (F.element_at("found", -1) == ""), 1).otherwise(0)
    hits = F.transform(F.transform("places", beside), occurring_windows)
    checked = rows.select("row", (F.size("found") - blank).cast("bigint").alias("n_words"), F.filter(hits, lambda h: F.size(h["places"]) > 0).alias("hits"))
    n_hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["places"])))).cast("bigint")
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda h: h["item"]))))
    return checked.select("row.*", "n_words", F.when(F.size("hits") > 0, n_hit).otherwise(0).alias("n_hit"),
                          F.coalesce(ids, F.array().cast("array<string>")).alias("hit_items"))
