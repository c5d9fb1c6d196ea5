"""Text quality by a sparse ensemble of rules.

Small trees over text statistics propose rules: every path from a root is a conjunction of
comparisons. An L1-penalised logistic regression keeps few of them and gives each a weight.
The result is one Spark column expression over the statistics.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shingles import word_hashes
from gridlens.llm.storage import stored

#: Shares of characters are over all bytes of the text.
STATISTICS = ["n_bytes", "n_words", "mean_word", "upper", "digits", "punctuation", "symbols", "letters", "other_bytes",
              "lines", "distinct_words", "repeated_next", "compressed", "top_symbol"]
#: Bytes that are rare in prose.
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
#: Compression looks at pieces of this size, so its memory doesn't grow with the text.
PIECE = 1 << 16

_classes = np.zeros((256, 7))
for _byte in range(256):
    _char = chr(_byte)
    _classes[_byte] = [65 <= _byte <= 90, _char in "0123456789", _char in ".,;:!?\"'()-", _byte in SYMBOLS,
                       _byte < 128 and _char.isalpha(), _byte >= 128, _byte == 10]


def statistics(text: str | None) -> list[float]:
    """The values of `STATISTICS` for a whole text; all zero for null, empty and blank texts."""
    data = (text or "").encode("utf-8", "replace")
    words = word_hashes(data)
    if not len(words):
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n = len(data)
    upper, digits, punctuation, symbols, letters, other, lines = (counts @ _classes) / n
    packed = sum(len(zlib.compress(data[lo : lo + PIECE], 1)) for lo in range(0, n, PIECE))
    unusual = max(counts[list(SYMBOLS)].max(), counts[ord("!")])
    return [float(x) for x in (
        n, len(words), n / len(words), upper, digits, punctuation, symbols, letters, other, lines,
        len(np.unique(words)) / len(words), np.count_nonzero(words[1:] == words[:-1]) / len(words), packed / n, unusual / len(words))]


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """`documents` with the statistics of their texts in place of the text."""
    measure = F.pandas_udf(lambda texts: pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS),
                           ", ".join(f"{name} double" for name in STATISTICS))
    others = [c for c in documents.columns if c != text]
    return documents.select(*others, measure(text).alias("_s")).select(*others, "_s.*")


@dataclass(frozen=True)
class Rule:
    """All of the comparisons (statistic, whether at most, threshold) hold."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(s) <= t if most else F.col(s) > t for s, most, t in self.tests))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; `score` is the probability of label 1."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = reduce(Column.__add__, (F.when(r.column(), w).otherwise(0.0) for r, w in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, tests=()) -> set[tuple]:
    """The conjunctions on all paths that start at a tree's root."""
    found = {tests} if tests else set()
    if "Internal" in node.getClass().getSimpleName():
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
        found |= _paths(node.leftChild(), (*tests, (name, True, threshold)))
        found |= _paths(node.rightChild(), (*tests, (name, False, threshold)))
    return found


def fit(labelled: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002,
        seed: int = 3) -> RuleEnsemble:
    """Learn rules from all rows of `labelled` (the statistics and a 0/1 `label`); rows with a null label are left out.

    With one label only, or none, the ensemble has no rules and answers its share of ones
    (one half without any row).
    """
    rows = stored(labelled.where(F.col(label).isNotNull()).select(*STATISTICS, F.col(label).cast("double").alias("y")), "labelled-statistics")
    ones, n = rows.agg(F.sum("y"), F.count("y")).first()
    if not n or ones in (0, n):
        share = ((ones or 0) + 1) / (n + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="x").transform(rows).select("x", "y")
    model = GBTClassifier(featuresCol="x", labelCol="y", maxIter=trees, maxDepth=depth, subsamplingRate=0.7,
                          featureSubsetStrategy="onethird", seed=seed).fit(vectors)
    rules = [Rule(p) for p in sorted(set().union(*(_paths(t._call_java("rootNode")) for t in model.trees)))]
    held = rows.select("y", *(r.column().cast("double").alias(f"r{k}") for k, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="x").transform(held).select("x", "y")
    lasso = LogisticRegression(featuresCol="x", labelCol="y", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))
