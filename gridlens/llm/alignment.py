"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so their token ends are two ascending lists,
and merging them tells which tokens overlap. The merge is cut into pieces of equal work by
a binary search along the diagonals of the merge's grid; each piece emits its overlaps on
its own, and groups of tokens that end together are stitched across the cuts.

Documents are aligned in blocks of a few megabytes. A block lists its distinct pairs of
token ids once, so corpus-wide counts shuffle rows per block and pair, not per token.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

#: Bytes of text aligned together; one longer text is a block of its own.
BLOCK_BYTES = 2_000_000
#: Token ends merged in one piece.
PIECE = 1 << 18
#: How byte-level vocabularies cut text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Vocabulary:
    """A tokenizer: the bytes of every id, and a function from texts to lists of ids."""

    tokens: list[bytes]
    encode: object

    def __post_init__(self):
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary file (JSON) whose ids rise in the order of merges; texts get a leading space."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in token): number for token, number in model["vocab"].items()
             if all(c in byte_of for c in token)}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    return Vocabulary(tokens, lambda texts: [encoding.encode_ordinary(" " + t) for t in texts])


@cache
def pieces(path: str) -> Vocabulary:
    """A sentencepiece model, which puts a space before a text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k)
              else b"" if model.is_control(k) or model.is_unknown(k)
              else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.vocab_size())]
    return Vocabulary(tokens, lambda texts: [model.encode(t, num_threads=1) for t in texts])


def cuts(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> list[tuple[int, int]]:
    """Where to cut two ascending lists so that each piece of their merge has `size` members; `a` goes first on ties."""
    diagonals = np.arange(0, len(a) + len(b), size)
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        taken = np.zeros(len(diagonals), dtype=bool)
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return [*zip(low.tolist(), (diagonals - low).tolist()), (len(a), len(b))]


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Overlapping tokens of two tokenizations of the same bytes, given by their token ends.

    Yields per piece the numbers of overlapping tokens, each pair once, and the numbers of the
    tokens that end together.
    """
    places = cuts(a, b, size)
    for (i, j), (i_end, j_end) in zip(places, places[1:]):
        ends_a, ends_b = a[i:i_end], b[j:j_end]
        holding = j + np.searchsorted(ends_b, ends_a)  # the token of b that holds the last byte of each token of a
        held = i + np.searchsorted(ends_a, ends_b)
        together = b[holding] == ends_a
        # a token of b that ends with one of a is already paired, if need be by the piece before
        alone = a[held.clip(max=len(a) - 1)] != ends_b
        if i and len(ends_b):
            alone[0] &= a[i - 1] != ends_b[0]
        yield (np.concatenate([np.arange(i, i_end), held[alone]]),
               np.concatenate([holding, np.arange(j, j_end)[alone]]), np.arange(i, i_end)[together], holding[together])


def _group_digest(codes: np.ndarray, words: list[bytes]) -> str:
    digest = hashlib.sha256()
    for lo in range(0, len(codes), PIECE):
        part = b"".join(map(words.__getitem__, codes[lo : lo + PIECE].tolist()))
        digest.update(part if lo + PIECE < len(codes) else part[:-1])
    return digest.hexdigest()


@cache
def _written_ids(n_a: int, n_b: int) -> list[bytes]:
    """Every id with what follows it: `,` or `|` for the first tokenizer, `,` or `;` for the second."""
    return [b"%d%c" % (k, mark) for n, last in ((n_a, b"|"), (n_b, b";")) for k in range(n) for mark in b"," + last]


def _tokens(vocabulary: Vocabulary, texts: list[str]) -> tuple[list[list[int]], list[bytes]]:
    ids = vocabulary.encode(texts)
    return ids, [b"".join(map(vocabulary.tokens.__getitem__, k)) for k in ids]


def align_block(texts: list[bytes | None], first: Vocabulary, second: Vocabulary) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Counts and links of each text, the distinct pairs of ids that the block links, and the texts that hold each."""
    decoded = []
    for text in texts:
        try:
            decoded.append((text or b"").decode())
        except UnicodeDecodeError:
            decoded.append("")
    ids_a, bytes_a = _tokens(first, decoded)
    ids_b, bytes_b = _tokens(second, decoded)
    for k, text in enumerate(texts):
        if not text or not bytes_a[k] == bytes_b[k] == b" " + text:
            ids_a[k], ids_b[k] = [], []
    del bytes_a, bytes_b, decoded
    n_a, n_b = np.array(list(map(len, ids_a))), np.array(list(map(len, ids_b)))
    a = np.concatenate([np.array(k, dtype=np.int32) for k in ids_a])
    b = np.concatenate([np.array(k, dtype=np.int32) for k in ids_b])
    del ids_a, ids_b
    text_of = np.repeat(np.arange(len(texts)), n_a)
    size = len(first.tokens) * len(second.tokens)
    last_a, last_b = np.zeros(len(a), dtype=np.int32), np.zeros(len(b), dtype=np.int32)
    held = []
    for i, j, end_a, end_b in overlaps(first.lengths[a].cumsum(), second.lengths[b].cumsum()) if len(a) else ():
        held.append(np.unique(text_of[i] * size + a[i].astype(np.int64) * len(second.tokens) + b[j], return_counts=True))
        last_a[end_a], last_b[end_b] = 1, 1
    links, inverse = np.unique(np.concatenate([k for k, _ in held] or [np.zeros(0, dtype=np.int64)]), return_inverse=True)
    times = np.bincount(inverse, np.concatenate([n for _, n in held]) if held else None, len(links)).astype(np.int32)
    pairs, place, texts_with = np.unique(links % size, return_inverse=True, return_counts=True)

    # each token goes behind all tokens of earlier groups, and the second tokenizer's behind the first's
    group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
    codes = np.empty(len(a) + len(b), dtype=np.int32)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a * 2 + last_a
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (b + len(first.tokens)) * 2 + last_b
    words = _written_ids(len(first.tokens), len(second.tokens))
    starts = np.concatenate([[0], (n_a + n_b).cumsum()])
    text_of_link = links // size
    edges = np.searchsorted(text_of_link, np.arange(len(texts) + 1))
    place, groups = place.astype("<i4"), np.bincount(text_of, last_a, len(texts)).astype(np.int64)
    return pd.DataFrame({
        "n_a": n_a, "n_b": n_b, "n_groups": groups,
        "n_links": np.bincount(text_of_link, times, len(texts)).astype(np.int64),
        "groups_sha256": [_group_digest(codes[lo:hi], words) if hi > lo else "" for lo, hi in zip(starts, starts[1:])],
        "links": [place[lo:hi].tobytes() for lo, hi in zip(edges, edges[1:])],
        "times": [times[lo:hi].tobytes() for lo, hi in zip(edges, edges[1:])],
    }), pairs, texts_with


def align(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of every document (`doc_id`, `text`) under two tokenizers, given by their files.

    `first` is a byte-level BPE file, `second` a sentencepiece model; both must be readable on
    every executor. Tokens are linked if their bytes overlap, and a pair of ids counts the
    documents that link it. Returns `doc_id`, `n_a`, `n_b` (tokens), `n_groups` (shortest runs
    that begin and end together), `n_links`, `n_best` (links whose pair counts most for its first
    id, ties included), `count_sum` (counts over all links) and `groups_sha256`. Null and empty
    texts, and texts that a tokenizer doesn't give back byte by byte, have no tokens. Repeated
    rows count each.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, a, b = 0, byte_level(first), pieces(second)
        for frame in frames:
            sizes = frame["text"].map(lambda t: len(t or b"")).cumsum()
            for _, rows in frame.groupby((sizes - 1).clip(lower=0) // BLOCK_BYTES):
                found, pairs, texts_with = align_block(rows["text"].tolist(), a, b)
                found.insert(0, "doc_id", rows["doc_id"].to_numpy())
                found["block"] = f"{TaskContext.get().partitionId()}-{number}"
                found["pairs"], found["documents"] = [pairs, *[None] * (len(rows) - 1)], [texts_with, *[None] * (len(rows) - 1)]
                number += 1
                yield found

    key = documents.schema["doc_id"].dataType
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = stored(documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        run, f"doc_id string, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, links binary, times binary, "
             "block string, pairs array<long>, documents array<long>"), "alignment")

    width = len(pieces(second).tokens)
    listed = (aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "p"))
              .select("block", "at", "p.pairs", "p.documents"))
    totals = stored(listed.groupBy("pairs").agg(F.sum("documents").alias("count")), "pair-counts")
    most = totals.groupBy(F.floor(F.col("pairs") / width).alias("a")).agg(F.max("count").alias("most"))
    judged = totals.join(most, F.floor(F.col("pairs") / width) == F.col("a")).select(
        "pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    looked_up = stored(listed.select("block", "at", "pairs").join(judged, "pairs").select("block", "at", "count", "best"), "pair-lookup")

    def sums(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        count[pairs["at"]], best[pairs["at"]] = pairs["count"], pairs["best"]
        links = [(np.frombuffer(k, dtype="<i4"), np.frombuffer(n, dtype=np.int32)) for k, n in zip(rows["links"], rows["times"])]
        return rows.drop(columns=["links", "times", "block"]).assign(
            n_best=[int(best[k] @ n) for k, n in links], count_sum=[int(count[k] @ n) for k, n in links])

    schema = f"doc_id string, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, n_best long, count_sum long"
    return (aligned.drop("pairs", "documents").groupBy("block").cogroup(looked_up.groupBy("block")).applyInPandas(sums, schema)
            .select(F.col("doc_id").cast(key).alias("doc_id"), *counts, "n_best", "count_sum", "groups_sha256"))
