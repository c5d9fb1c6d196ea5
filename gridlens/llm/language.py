"""The language of a text, by n-gram filters that answer for all languages at once.

Two hash functions place every n-gram in two tables of cells; a cell holds one bit per
language that uses its n-grams. The bits common to both cells are the languages that
contain the n-gram, up to false positives. The language with the most n-grams, corrected
for its filters' false-positive rate, is the text's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
CELL_BITS = 17
#: A cell counts for a language that uses it at least this often relative to the language that uses it most.
SHARE = 0.5
#: Bytes of a text looked at together; bounds the working memory of very long texts.
PIECE = 1 << 20
UNDETERMINED = "und"

#: Parts in which a language's counts travel.
SLICES = 16

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B], dtype=np.uint32)[:, None]
# A-Z read as a-z, ASCII other than letters as a space
_LETTERS = bytes(b | 0x20 if chr(b).isalpha() and b < 128 else b if b >= 128 else 0x20 for b in range(256))


def _cells(text: bytes):
    """Cells of all n-grams of a UTF-8 text in both tables, piece by piece."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b"   ", dtype=np.uint8)
    for lo in range(0, len(data) - GRAM + 1, PIECE):
        part = data[lo : lo + PIECE + GRAM - 1].astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        spaces = np.uint32(0x20202020)
        yield (grams[grams != spaces] * _FACTORS) >> np.uint32(32 - CELL_BITS)


def _together(texts: Iterable[bytes]) -> Iterator[bytes]:
    """The texts joined by spaces into ones of about a piece each, so that many short texts cost few steps."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text)
        size += len(text)
        if size >= PIECE:
            yield b" ".join(waiting)
            waiting, size = [], 0
    yield b" ".join(waiting)


def has_letter(text: bytes | None) -> bool:
    """Whether a UTF-8 text has a letter; looks no further than the first."""
    text = text or b""
    return any(any(map(str.isalpha, text[lo : lo + PIECE].decode("utf-8", "ignore"))) for lo in range(0, len(text), PIECE))


@dataclass
class LanguageModel:
    """Two tables of cells; each cell is a bit mask of languages, eight to a byte."""

    languages: list[str]
    masks: np.ndarray  # uint8, (2, cells, bytes)

    @property
    def false_positives(self) -> np.ndarray:
        """Per language, the chance that both cells of an unseen n-gram have its bit set."""
        bits = np.unpackbits(self.masks, axis=2, bitorder="little", count=len(self.languages))
        return bits.mean(axis=1).prod(axis=0)

    def predict(self, text: bytes | None, chance: np.ndarray) -> tuple[str, float]:
        """The language and its part of the corrected counts; `und` for texts without a letter, or if none was learned."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        counts, total = np.zeros(self.masks.shape[2] * 8), 0
        for first, second in _cells(text):
            both = self.masks[0, first] & self.masks[1, second]
            total += len(both)
            for k, column in enumerate(both.T):
                counts[8 * k : 8 * k + 8] += np.bincount(column, minlength=256) @ _BITS_OF_BYTE
        contained = counts[: len(self.languages)] / max(total, 1)
        found = np.clip((contained - chance) / np.maximum(1 - chance, 1e-9), 0, None)
        best = int(found.argmax())
        return self.languages[best], float(found[best] / found.sum()) if found.any() else 0.0


def train(documents: DataFrame) -> LanguageModel:
    """Learn the filters from all rows of `documents` (`text`, `lang`) that have both.

    N-grams are counted where the texts are; only sums per language and cell, about 2 MB
    a language, reach the driver. Without any such row the model answers `und`.
    """
    def count(frames):
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                into = totals.setdefault(lang, np.zeros((2, 1 << CELL_BITS), dtype=np.int64))
                for cells in (c for joined in _together(texts) for c in _cells(joined)):
                    for table, used in zip(into, cells):
                        table += np.bincount(used, minlength=1 << CELL_BITS)
        for lang, counts in totals.items():
            parts = np.split(counts.ravel(), SLICES)
            yield pd.DataFrame({"lang": lang, "part": range(SLICES), "counts": [p.tobytes() for p in parts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, dtype=np.int64) for c in rows["counts"])
        return rows.iloc[:1].assign(counts=[total.tobytes()])

    schema = "lang string, part int, counts binary"
    sums = (documents.select(F.col("text").cast("binary").alias("text"), "lang").dropna().mapInPandas(count, schema)
            .groupBy("lang", "part").applyInPandas(add, schema).toPandas().sort_values(["lang", "part"]))
    languages = sorted(sums["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((2, 1 << CELL_BITS, 1), dtype=np.uint8))
    counts = np.stack([np.frombuffer(b"".join(sums.loc[sums["lang"] == lang, "counts"]), dtype=np.int64)
                       for lang in languages]).reshape(len(languages), 2, -1)
    rates = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    contains = (rates > 0) & (rates >= SHARE * rates.max(axis=0))
    return LanguageModel(languages, np.packbits(contains.transpose(1, 2, 0), axis=2, bitorder="little"))


def language(model: LanguageModel, text: str = "text") -> Column:
    """A struct of `lang_pred`, `score` (0 to 1) and `has_letter` for a text column.

    `und` and 0 stand for a text without a letter, and for every text if no language was learned.
    """
    chance = model.false_positives if model.languages else np.zeros(0)

    @F.pandas_udf("lang_pred string, score double, has_letter boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*model.predict(t, chance), has_letter(t)) for t in texts],
                            columns=["lang_pred", "score", "has_letter"])

    # Spark would predict again for a filter on the result; it never repeats what it may not assume to be repeatable
    return predict.asNondeterministic()(F.col(text).cast("binary"))
