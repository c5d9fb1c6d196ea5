"""Importance resampling: drawing the documents most like a target collection.

Texts are reduced to words with single spaces between them, and an overlapped regular
expression search emits every run of words, which counts in the bucket of its CRC. A
bucket's gain is the log ratio of its shares in the target and in the corpus; documents
are drawn without replacement by their mean gain plus seeded Gumbel noise.
"""

from __future__ import annotations

import math
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored
from gridlens.operators.positions import with_positions

BUCKETS = 10_000
#: What separates words once A-Z are lower case: ASCII other than letters and digits.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@cache
def runs_of_words(n: int) -> regex.Pattern:
    """Matches `n` words with single spaces between them, from a word's start to a word's end."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def features(text: bytes | None, longest: int = 1, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of every run of 1 to `longest` words."""
    line = SEPARATORS.sub(b" ", (text or b"").lower()).strip(b" ")
    found = [np.fromiter((crc32(run[0]) for run in runs_of_words(n).finditer(line, overlapped=True)), dtype=np.uint32)
             for n in range(1, longest + 1)]
    return len(found[0]), np.concatenate(found) % np.uint32(buckets)


def with_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Replace `text` by `n_words`, `n_features` and `features` (bucket numbers as 32-bit words)."""
    @F.pandas_udf("n_words long, n_features long, features binary")
    def count(column: pd.Series) -> pd.DataFrame:
        rows = ((n, len(found), found.astype("<u4").tobytes()) for n, found in (features(t, longest, buckets) for t in column))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "features"])

    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, count(F.col("text").cast("binary")).alias("f")).select(*others, "f.*")


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; one number per bucket reaches the driver."""
    def add(frames):
        total = np.zeros(buckets, dtype=np.int64)
        for frame in frames:
            for found in frame["features"]:
                total += np.bincount(np.frombuffer(found, dtype="<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = featured.select("features").mapInPandas(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's smoothed shares in target and corpus, rounded down."""
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw `percent` % of the documents of at least `least_words` words, those most like `target`.

    Returns for every row of `documents` (`doc_id`, `text`) `n_features` (runs of 1 to `longest`
    words, repeats counted), `weight` (mean gain, rounded down; 0 without words), `score` (weight
    plus noise that depends on `seed` and the id alone) and `rank` (1, 2, ... by score, ties to
    the smaller id; null if not drawn). Null and empty texts have no words. Rows that repeat an
    id get the same noise and are drawn each on its own.
    """
    read = stored(with_features(documents.select("doc_id", "text"), longest, buckets), "features")
    gain = gains(bucket_counts(read, buckets), bucket_counts(with_features(target.select("text"), longest, buckets), buckets))

    @F.pandas_udf("weight long, score long")
    def score(found: pd.Series, noise: pd.Series) -> pd.DataFrame:
        weights = [int(gain[np.frombuffer(f, dtype="<u4")].sum()) // max(len(f) // 4, 1) for f in found]
        draws = [math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))) for h in noise]
        return pd.DataFrame({"weight": weights, "score": np.array(weights, dtype=np.int64) + np.array(draws, dtype=np.int64)})

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    scored = stored(read.select("doc_id", "n_words", "n_features", score("features", noise).alias("s"))
                    .select("doc_id", "n_words", "n_features", "s.*"), "scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = with_positions(scored.where(able).select(columns), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "place")
    return (ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
            .unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))))
