"""Test passages in training text, found through a positional inverted index.

The index holds postings, document and position, of the terms that searches use. A search
takes the lists of a passage's rarest terms in the training text, shifts each by the term's
place in the passage and intersects them: where they meet, the passage may start. The words
there are then compared with all of the passage. If all are equal it is an exact phrase, if
most are a proximity match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.groups import spread_join
from gridlens.llm.storage import light, stored

#: Lists that must meet where a passage may start.
LISTS = 2

#: What separates words: ASCII other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """The words of a text as written; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def _ascii_lower(words: Column) -> Column:
    return F.transform(words, lambda w: F.translate(w, UPPER, LOWER))


def passages(items: DataFrame, length: int = 10) -> DataFrame:
    """Distinct runs of `length` words of the items: `words`, `item_ids`.

    An item of fewer words is one run; an item without words has none.
    """
    words = items.select("item_id", _ascii_lower(_words(F.col("text"))).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return (words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, length))).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("item_ids")))


def _postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place (`doc_id`, `at`, from 0) of the given terms in the documents."""
    # full lower case is coarser than A-Z alone and cheaper; the words are compared exactly later
    tokens = documents.select("doc_id", F.posexplode(_words(F.col("text"))).alias("at", "word"))
    return tokens.select(F.lower("word").alias("term"), "doc_id", "at").join(light(terms), "term")


def find_passages(documents: DataFrame, runs: DataFrame, at_least: float = 1.0) -> DataFrame:
    """Places in `documents` (`doc_id`, `text`) where a run of `runs` (`words`, `item_ids`) occurs.

    Returns `doc_id`, `start` (word number from 1), `n` (words of the run), `n_equal` (words
    in place) and `item_ids`. Exact phrases have n_equal = n. With `at_least` below 1, all places
    where that share of the words agrees are returned too.
    Words are compared with A-Z read as a-z. Rows without a doc_id have no places.
    """
    # as many words of a run may differ; that many more lists are searched, any of which may then be missing
    spare = F.size("words") - F.ceil(F.size("words") * F.lit(at_least) - 1e-9)
    runs = runs.withColumn("run", F.unhex(F.md5(F.concat_ws(" ", "words")))).withColumn("spare", spare)
    places = runs.select("run", "spare", F.posexplode("words").alias("offset", "word")).withColumn("term", F.lower("word"))
    frequency = stored(_postings(documents, places.select("term").distinct()).groupBy("term")
                       .agg(F.count(F.lit(1)).alias("n")), "term-counts")
    by_rarity = Window.partitionBy("run").orderBy("n", "offset")
    lists = stored(places.join(frequency, "term", "left").fillna(0, "n")
                   .withColumn("turn", F.row_number().over(by_rarity)).where(F.col("turn") <= F.col("spare") + LISTS)
                   .withColumn("needed", F.max("turn").over(Window.partitionBy("run")) - F.col("spare"))
                   .where("n > 0").select("run", "offset", "term", "needed", "n"), "lists")

    used = lists.groupBy("term").agg(F.first("n").alias("n"))
    postings = stored(_postings(documents.where("doc_id is not null"), used.select("term")), "postings")
    total = used.agg(F.sum("n")).first()[0] or 0
    start = F.col("at") - F.col("offset") + 1
    met = stored(spread_join(postings, lists, "term", total).select("run", "needed", "doc_id", start.alias("start"))
                 .where("start >= 1").groupBy("run", "needed", "doc_id", "start").agg(F.count(F.lit(1)).alias("lists"))
                 .where("lists >= needed").select("run", "doc_id", "start"), "meeting-places")

    # the words at those places, read once for all runs that may start there
    longest = runs.agg(F.max(F.size("words"))).first()[0] or 1
    starts = met.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    there = (documents.join(light(starts, met), "doc_id").select("doc_id", _words(F.col("text")).alias("all"), "starts")
             .select("doc_id", "all", F.explode("starts").alias("start"))
             .select("doc_id", "start", _ascii_lower(F.slice("all", F.col("start"), longest)).alias("there")))
    agree = F.zip_with(F.slice("there", F.lit(1), F.size("words")), "words", lambda a, b: F.when(a == b, 1).otherwise(0))
    equal = F.aggregate(agree, F.lit(0), lambda total, x: total + x)
    return (met.join(there, ["doc_id", "start"]).join(runs, "run")
            .select("doc_id", "start", F.size("words").alias("n"), equal.alias("n_equal"), "item_ids", "spare")
            .where("n_equal >= n - spare").drop("spare"))


def contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of every document (`doc_id`, `text`) repeats passages of `items` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words inside an occurrence of a run of `length`
    item words), `n_items` (items with such runs), `items_sha256` (of their ids, sorted as
    text and joined by commas) and `contaminated`. Null or empty texts have no words and no
    hits. Rows that share a doc_id get the hits of all of them.
    """
    found = stored(find_passages(documents, stored(passages(items, length), "passages")), "passage-places")
    end = F.col("start") + F.col("n")
    before = F.max(end).over(Window.partitionBy("doc_id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1))
    hits = (found.select("doc_id", "start", "n").distinct()
            .withColumn("new", F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)))
            .groupBy("doc_id").agg(F.sum("new").alias("n_hit")))
    item_ids = (found.select("doc_id", F.explode(F.col("item_ids").cast("array<string>")).alias("item")).distinct()
                .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_items"),
                                       F.concat_ws(",", F.sort_array(F.collect_list("item"))).alias("items")))
    return (documents.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
            .join(hits.join(item_ids, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
