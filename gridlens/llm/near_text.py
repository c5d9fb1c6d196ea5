"""Near-duplicate texts by b-bit MinHash.

Every text becomes a set of word shingles. Of each of `HASHES` hash functions over a set
only the low `BITS` bits of its minimum are kept, packed into a signature; bands of full
minima bring texts together, and the share of equal fields, counted with bit operations
and corrected for chance matches, estimates their similarity. Texts connected by such
estimates form families, and inside a family links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import components
from gridlens.llm.groups import UNIT, in_units, sized, spanning_links, units
from gridlens.llm.shingles import mix, shingle_set
from gridlens.llm.storage import light, stored

HASHES = 128
#: Minima per band. At a similarity of 0.85, all 25 bands miss a pair once in two million times.
ROWS = 5
BANDS = HASHES // ROWS
#: Bits kept of each minimum: 16 fields fit a 64-bit word.
BITS = 4
#: An estimate may fall short of the true similarity by this much (four standard errors at 0.85).
SLACK = 0.15
#: Shingles hashed, or compared, at once.
CHUNK = 4096

_rng = np.random.default_rng(128)
_FACTORS = (_rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_BAND_FACTORS = _rng.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64)
_LOW_BIT_OF_FIELDS = np.uint64(0x1111111111111111)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.minimum.reduce([(folded[lo : lo + CHUNK] * _FACTORS).min(axis=1) for lo in range(0, len(folded), CHUNK)])


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band; equal minima in a band give equal keys."""
    rows = least[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def packed(least: np.ndarray) -> bytes:
    """The low bits of the (scrambled) minima, `BITS` each."""
    fields = ((least * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.uint8)
    return (fields[::2] << 4 | fields[1::2]).tobytes()


def estimated_similarity(signatures: np.ndarray) -> np.ndarray:
    """Pairwise estimates for rows of packed signatures (as 64-bit words)."""
    different = np.zeros((len(signatures), len(signatures)), dtype=np.int64)
    for word in signatures.T:
        x = word[:, None] ^ word
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        different += np.bitwise_count(x & _LOW_BIT_OF_FIELDS)
    chance = 2.0**-BITS
    return (1 - different / HASHES - chance) / (1 - chance)


def linked_sets(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """Matrix of the pairs of sets whose intersection holds at least `similarity` of their union."""
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = holders[column] > 1
    column, owner = column[common], np.repeat(np.arange(len(sets)), sizes)[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, CHUNK):
        lo, hi = np.searchsorted(column, [first, first + CHUNK])
        present = np.zeros((len(sets), CHUNK), dtype=np.float32)
        present[owner[lo:hi], column[lo:hi] - first] = 1
        shared += present @ present.T
    np.fill_diagonal(shared, sizes)
    union = sizes[:, None] + sizes - shared
    return shared * similarity.denominator >= union * similarity.numerator


def _fingerprints(words: int):
    @F.pandas_udf("n_shingles long, set_key binary, bands array<long>, signature binary")
    def fingerprint(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            if len(shingles):
                least = minima(shingles)
                key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), key, band_keys(least), packed(least)))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "signature"])

    return fingerprint


def _candidate_families(sets: DataFrame, similarity: float) -> DataFrame:
    """Sets connected by estimates over shared bands: columns `node`, `root`."""
    bands = sets.select("item", F.explode("bands").alias("group"))
    shared = (bands.groupBy("group")
              .agg(F.count(F.lit(1)).alias("n"), F.min("item").alias("first"),
                   F.bit_xor(F.xxhash64("item")).alias("members"))
              .where("n > 1")
              # bands that bring together the same sets count once
              .groupBy("n", "first", "members").agg(F.min("group").alias("group")).select("group", "n"))
    members = (bands.join(shared, "group")
               .join(sets.select("item", "signature"), "item"))

    def connect(frames):
        for unit in units(frames):
            signatures = np.frombuffer(b"".join(unit["signature"]), dtype=np.uint64).reshape(len(unit), -1)
            yield spanning_links(unit["item"].to_numpy(), estimated_similarity(signatures) >= similarity - SLACK)

    return components(in_units(members, "item").select(*UNIT, "item", "signature").mapInPandas(connect, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """Class of near-duplicates of every row of `documents` (columns `doc_id`, `text`).

    Returns `doc_id`, `n_shingles` (distinct runs of `words` words, A-Z read as a-z; a
    shorter text is one run), `component_id` (smallest doc_id reachable by links, itself
    included) and `kept` (whether that is its own). Two texts are linked if their sets'
    intersection holds at least `similarity` (a decimal in text, compared exactly) of the
    union. Null and empty texts and texts without words have no shingles and no links.
    Repeated rows are classed alike and all returned; other columns are ignored.

    Equal sets are represented by one row from the start, so exact copies cost nothing
    further. Memory per task depends on neither the number of copies, nor that of near
    copies, nor their length, as long as one text's set fits; the comparisons inside one family grow with the square of its distinct texts.
    """
    share = Fraction(similarity)
    text = F.col("text").cast("binary")
    prints = stored(documents.select("doc_id", _fingerprints(words)(text).alias("p")).select("doc_id", "p.*"),
                    "fingerprints")
    sets = stored(prints.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min("doc_id").alias("item"), F.first("bands").alias("bands"),
                       F.first("signature").alias("signature")), "shingle-sets")
    # families are sized by the bytes of their sets, as long texts have large ones
    families = stored(_candidate_families(sets, float(share)).join(prints, F.col("node") == F.col("doc_id"))
                      .groupBy(F.col("root").alias("group"), "doc_id").agg(F.sum(8 * F.col("n_shingles")).alias("size")),
                      "family-members")
    families = stored(sized(families, "size").drop("size"), "families")
    shingles = F.pandas_udf(lambda texts: texts.map(lambda t: shingle_set(t, words).tobytes()), "binary")
    members = documents.select("doc_id", "text").join(light(families), "doc_id").select(
        "group", "n", F.col("doc_id").alias("item"), shingles(text).alias("shingles"))

    def confirm(frames):
        for unit in units(frames):
            unit = unit.drop_duplicates(["item", "shingles"])  # repeated rows
            found = linked_sets([np.frombuffer(s, dtype=np.uint64) for s in unit["shingles"]], share)
            yield spanning_links(unit["item"].to_numpy(), found)

    links = in_units(members, "item").select(*UNIT, "item", "shingles").mapInPandas(confirm, "a long, b long")
    roots = components(links)
    classes = (sets.select("set_key", "item").join(roots, F.col("item") == F.col("node"), "left")
               .select("set_key", F.coalesce("root", "item").alias("root")))
    component = F.coalesce("root", "doc_id")
    return (prints.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))
