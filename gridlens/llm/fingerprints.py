"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so two
fingerprints can be compared or merged whatever the sizes of their texts. A text too short
for that keeps its `LEAST` smallest hashes. Either way a fingerprint holds all of its
text's hashes below its `bound`, and two of them are compared below the lower bound.

Fingerprints are structs of `bound` and `hashes` (ascending), made and compared by
built-in functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import col
from gridlens.llm.storage import stored
from gridlens.operators.positions import with_positions

WORDS = 5
#: One in so many shingle hashes is kept.
SCALE = 64
#: Hashes kept at least, or all if the text has fewer.
LEAST = 64
#: Bits of a hash.
BITS = 48
#: The bound of a fingerprint that holds all hashes of its text.
EVERYTHING = 1 << BITS
#: Runs of characters other than blanks, cut at a length that few words have: texts written without blanks have shingles too.
WORD = r"[^\x20\x09-\x0D]{1,24}"


def with_fingerprint(frame: DataFrame, text: str, name: str, words: int = WORDS) -> DataFrame:
    """Add the fingerprint of a text column as column `name`.

    A shingle is a word with the `words` - 1 words before it, or as many as there are; case
    is ignored. Null, empty and blank texts have no hashes.
    """
    kept = [F.col(c) for c in frame.columns]
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))

    def shingle(word: Column, at: Column) -> Column:
        before = [F.get("_words", at - k) for k in range(1, words)]
        return F.shiftrightunsigned(F.xxhash64(word, *before), 64 - BITS)

    limit = F.lit(EVERYTHING // SCALE)
    size = F.greatest(F.size(F.filter("_all", lambda h: h < limit)), F.lit(LEAST))
    bound = F.when(F.size("_all") <= F.size("_kept"), F.lit(EVERYTHING)).otherwise(
        F.greatest(limit, F.element_at("_kept", -1) + 1))
    return (frame.select(*kept, F.transform(found, lambda w: F.xxhash64(w)).alias("_words"))
            .select(*kept, F.sort_array(F.array_distinct(F.transform("_words", shingle))).alias("_all"))
            .select(*kept, "_all", F.slice("_all", F.lit(1), size).alias("_kept"))
            .select(*kept, F.struct(bound.alias("bound"), F.col("_kept").alias("hashes")).alias(name)))


def _below(print_, bound: Column) -> Column:
    return F.filter(col(print_)["hashes"], lambda h: h < bound)


def _common_bound(a, b) -> Column:
    return F.least(col(a)["bound"], col(b)["bound"])


def merged(a, b) -> Column:
    """The fingerprint of two texts' shingles together."""
    bound = _common_bound(a, b)
    return F.struct(bound.alias("bound"), F.array_sort(F.array_union(_below(a, bound), _below(b, bound))).alias("hashes"))


def containment(a, b) -> Column:
    """Estimated share of the shingles of `a` that `b` has too; 1 if `a` has none."""
    bound = _common_bound(a, b)
    mine = _below(a, bound)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(mine, _below(b, bound))), F.size(mine)), F.lit(1.0))


def likeness(a, b) -> Column:
    """Estimated share of the shingles of `a` or `b` that both have; 1 if neither has any."""
    bound = _common_bound(a, b)
    mine, other = _below(a, bound), _below(b, bound)
    common = F.size(F.array_intersect(mine, other))
    return F.coalesce(F.try_divide(common, F.size(mine) + F.size(other) - common), F.lit(1.0))


def as_text(print_) -> Column:
    """A fingerprint as text: bound and hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(F.concat(F.array(col(print_)["bound"]), col(print_)["hashes"]), F.hex), ",")


def edited_documents(documents: DataFrame, part: int = 4) -> DataFrame:
    """Every document beside an edited copy that ends like the start of the next document.

    The last 1/`part` of the characters is replaced by the first as many, or all, of the
    document with the next larger `doc_id`; the first follows the last, and rows without an
    id count as last. Returns `doc_id`, `text` ('' for null), `edited`, `next_id`, and the
    fingerprints `print` and `next_print` of the document and the next. Rows that share an id are each
    returned; the least of them by text stands for that id as next document.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    prints = with_fingerprint(documents.select("doc_id", key.alias("_key"), F.coalesce("text", F.lit("")).alias("text")),
                              "text", "print")
    reach = F.floor(F.length("text") / part)
    ids = stored(documents.select("doc_id", key.alias("_key"), reach.alias("reach"))
                 .groupBy("doc_id", "_key").agg(F.coalesce(F.max("reach"), F.lit(0)).alias("reach")), "document-ids")
    placed = stored(with_positions(ids, [F.col("doc_id").asc_nulls_last()]), "document-order")
    last = placed.count()
    following = placed.select(F.col("_key").alias("_before"), "reach", (F.col("position") % last + 1).alias("position")).join(
        placed.select("_key", "position"), "position").drop("position")
    # Both joins deal the texts by the same key, so they are shuffled once.
    starts = (prints.hint("merge").join(following, "_key")
              .select("_before", F.substring("text", F.lit(1), F.col("reach").cast("int")).alias("start"), "print", "doc_id")
              .groupBy("_before").agg(F.min(F.struct("start", "print", "doc_id")).alias("next")))
    whole = F.substring("text", F.lit(1), F.length("text") - reach.cast("int"))
    return (prints.hint("merge").join(starts, F.col("_key") == F.col("_before"))
            .select("doc_id", "text", F.concat(whole, F.substring("next.start", F.lit(1), reach.cast("int"))).alias("edited"),
                    "print", F.col("next.doc_id").alias("next_id"), F.col("next.print").alias("next_print")))


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document (`doc_id`, `text`) and of its edited copy, and how alike they are.

    Returns `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`,
    `near_edited` (likeness of the two) and `near_next` (likeness to the next document).
    Equal texts have equal fingerprints; texts without words are alike.
    """
    both = with_fingerprint(edited_documents(documents), "edited", "edited_print")
    return both.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text("print").alias("fingerprint"), as_text("edited_print").alias("edited_fingerprint"),
                       likeness("print", "edited_print").alias("near_edited"),
                       likeness("print", "next_print").alias("near_next"))
