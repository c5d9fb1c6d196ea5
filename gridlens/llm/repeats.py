"""Long byte strings that occur more than once, by bucket-pointer refinement.

All starts of a string of `GRAM` bytes form a bucket. Buckets are refined as in suffix
sorting: a start's identifier for twice the length combines its own with that of the start
`GRAM` bytes later, those identifiers are reused for the next doubling, and so on up to the
length wanted. Starts that end in the same bucket begin equal strings.

Only part of all starts travel. In every string of the wanted length one gram, the one of
the lowest hash, is its anchor; equal strings have equal anchors, so strings whose anchor
occurs once are unique and never leave their document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.groups import spread_join, whole_groups
from gridlens.llm.shingles import _powers, mix
from gridlens.llm.storage import stored

GRAM = 64
#: Bytes of a text hashed at once.
PIECE = 1 << 19
#: A bucket of more strings is cut by the place of the anchor in the string and refined before it is dealt out.
BUCKET = 8000
#: Strings around a gram that occurs more often travel as identifiers, without their bytes.
FREQUENT = 10 * BUCKET
#: Strings compared at once, unless one bucket holds more.
STARTS = 1 << 19

_POSITION = np.uint64((1 << 20) - 1)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64)
_UP = _powers(_BASE, PIECE + 4096)
_DOWN = _powers(np.uint64(pow(int(_BASE), -1, 2**64)), PIECE + 4096)


def _sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=out[1:])
    return out


def _gram_ids(data: np.ndarray) -> np.ndarray:
    """An identifier of the `GRAM` bytes from every start."""
    sums = _sums(data)
    n = len(data) - GRAM + 1
    return mix((sums[GRAM:] - sums[:-GRAM]) * _DOWN[:n])


def _refined(ids: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of `length` bytes from every start, by repeated doubling."""
    have = GRAM
    while have < length:
        step = min(have, length - have)
        ids = mix(ids[: len(ids) - step] * _BASE + ids[step:])
        have += step
    return ids


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def anchored(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of `length` bytes: gram identifier, first start, number of starts, anchor's place."""
    data = np.frombuffer(text, dtype=np.uint8)
    found = []
    for lo in range(0, len(data) - length + 1, PIECE - length + 1):
        ids = _gram_ids(data[lo : lo + PIECE])
        order = ids & ~_POSITION | np.arange(len(ids), dtype=np.uint64)  # the first of equal grams is lowest
        places = (_sliding_least(order, length - GRAM + 1) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        found.append((ids[places[first]].view(np.int64), first + lo, np.diff(first, append=len(places)), places[first] + lo))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, dtype=np.int64),) * 4


def _stretches(row, length: int, frequent: int = FREQUENT) -> list[tuple]:
    """Bytes around each anchor that hold all its strings: bucket, text, first start, number of starts, bytes.

    An anchor's bucket is its gram. Where that occurs very often, strings are cut into classes
    by the anchor's place in them: all strings of a class share a core around the anchor,
    longer the narrower the class, and the core's identifier is their bucket.
    """
    places = length - GRAM + 1
    out = []
    for gram, first, starts, anchor, members in zip(row.gram, row.first, row.starts, row.anchor, row.members):
        if members > frequent:
            continue  # see `_named_strings`
        if members <= BUCKET:
            out.append((gram, row.text_key, first, starts, row.text[first : first + starts - 1 + length]))
            continue
        width = -(-places // min(-(-members // BUCKET), places))
        for least in range((anchor - first - starts + 1) // width * width, anchor - first + 1, width):
            lo, hi = max(first, anchor - least - width + 1), min(first + starts - 1, anchor - least)
            core = np.frombuffer(row.text[anchor - least : anchor - least - width + 1 + length], dtype=np.uint8)
            bucket = int(mix(_sums(core)[-1:] + np.uint64(least)).view(np.int64)[0])
            out.append((bucket, row.text_key, lo, hi - lo + 1, row.text[lo : hi + length]))
    return out


def _parts(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Whole buckets in parts of about `STARTS` strings; a larger bucket stays whole."""
    bucket = frame["bucket"].to_numpy()
    ends = np.append(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(frame))
    part = np.cumsum(frame["starts"].to_numpy(), dtype=np.int64)[ends - 1] // STARTS
    cuts = [0, *ends[:-1][part[1:] != part[:-1]], len(frame)]
    return (frame.iloc[lo:hi] for lo, hi in zip(cuts, cuts[1:]))


def _repeated_starts(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of starts, among all strings of some whole buckets, whose string occurs more than once."""
    counts = frame["starts"].to_numpy().astype(np.int64)
    ends = np.cumsum(counts)
    ids = np.empty(counts.sum(), dtype=np.uint64)
    at_once = PIECE // (2 * length)  # a stretch has fewer than twice the length
    for lo in range(0, len(frame), at_once):
        part = counts[lo : lo + at_once]
        every = _refined(_gram_ids(np.frombuffer(b"".join(frame["bytes"].iloc[lo : lo + at_once]), dtype=np.uint8)), length)
        skipped = np.arange(len(part)) * (length - 1)  # strings that reach into the next stretch
        first = ends[lo] - counts[lo]
        ids[first : first + part.sum()] = every[np.arange(part.sum()) + np.repeat(skipped, part)]
    order = np.argsort(ids)
    ids = ids[order]
    same = np.concatenate([[False], ids[1:] == ids[:-1], [False]])
    repeated = np.zeros(len(ids) + 2, dtype=bool)  # with one place before and one after all strings
    repeated[order + 1] = same[1:] | same[:-1]
    edge = np.zeros(len(ids) + 1, dtype=bool)  # between stretches
    edge[0] = edge[ends] = True
    opens = np.flatnonzero(repeated[1:-1] & (edge[:-1] | ~repeated[:-2]))
    closes = np.flatnonzero(repeated[1:-1] & (edge[1:] | ~repeated[2:]))
    row = np.searchsorted(ends, opens, side="right")
    start = frame["first"].to_numpy()[row] + opens - (ends - counts)[row]
    return pd.DataFrame({"text_key": frame["text_key"].to_numpy()[row], "start": start, "end": start + closes - opens + length})


def _runs(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Rows of single starts (`text_key`, `first`) as runs of consecutive ones."""
    rows = rows.sort_values(["text_key", "first"])
    key, first = rows["text_key"].to_numpy(), rows["first"].to_numpy().astype(np.int64)
    new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (np.diff(first) != 1))[: len(rows)])
    return pd.DataFrame({"text_key": key[new], "start": first[new], "end": first[np.append(new, len(rows))[1:] - 1] + length})


def _named_strings(rows, length: int, frequent: int) -> pd.DataFrame:
    """Strings around frequent grams by identifier: `bucket`, `text_key`, `first`, `starts`.

    Strings that repeat among these rows are settled here: their runs have a negative number of
    starts and any bucket, and one row without a text tells the other tasks of the string.
    """
    found = []
    for row in rows:
        for first, starts, members in zip(row.first, row.starts, row.members):
            if members > frequent:
                data = np.frombuffer(row.text[first : first + starts - 1 + length], dtype=np.uint8)
                found.append(pd.DataFrame({"bucket": _refined(_gram_ids(data), length).view(np.int64), "text_key": row.text_key,
                                           "first": np.arange(first, first + starts)}))
    if not found:
        return pd.DataFrame(columns=["bucket", "text_key", "first", "starts"])
    every = pd.concat(found, ignore_index=True)
    again = every["bucket"].duplicated(keep=False)
    runs = _runs(every[again], length)
    settled = pd.DataFrame({"bucket": pd.util.hash_array(runs["text_key"].to_numpy()).view(np.int64), "text_key": runs["text_key"],
                            "first": runs["start"], "starts": runs["start"] + length - 1 - runs["end"]})
    told = every.loc[again, ["bucket"]].drop_duplicates().assign(text_key=None, first=0, starts=1)
    return pd.concat([x for x in (every[~again].assign(starts=1), told, settled) if len(x)], ignore_index=True)


def _repeated_names(frames, length: int):
    """Runs of starts among named strings sorted by bucket; holds one row from frame to frame."""
    held, before = None, None  # the last row, whose successor is unknown, and the bucket before it
    for frame in frames:
        settled = frame[frame["starts"] < 0]
        yield pd.DataFrame({"text_key": settled["text_key"], "start": settled["first"],
                            "end": settled["first"] - settled["starts"] + length - 1})
        frame = frame[frame["starts"] > 0]
        if not len(frame):
            continue
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        bucket = frame["bucket"].to_numpy()
        same = np.append(before is not None and before == bucket[0], bucket[1:] == bucket[:-1])
        repeated = same | np.append(same[1:], False)
        done = frame[repeated & frame["text_key"].notna().to_numpy()]
        held, before = frame.iloc[-1:], bucket[-2] if len(bucket) > 1 else before
        yield _runs(done, length)  # the held row may be given twice, which changes nothing


def _keyed(documents: DataFrame) -> DataFrame:
    """`doc_id`, the text's bytes and `text_key`, equal for equal texts."""
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .withColumn("text_key", F.coalesce(F.unhex(F.md5("text")), F.lit(b""))))


def repeated_spans(documents: DataFrame, length: int = 400, frequent: int = FREQUENT) -> DataFrame:
    """What repeats in each distinct text: `text_key`, `copies` and `starts`, `ends` of repeated stretches."""
    keyed = _keyed(documents)

    @F.pandas_udf("gram array<long>, first array<int>, starts array<int>, anchor array<int>")
    def anchors(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([anchored(t, length) for t in texts], columns=["gram", "first", "starts", "anchor"])

    scanned = stored(keyed.select("doc_id", "text_key", anchors("text").alias("a")).select("doc_id", "text_key", "a.*"), "anchors")
    texts = scanned.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    each = scanned.select("doc_id", F.xxhash64("text_key").alias("key"),
                          F.inline(F.arrays_zip("gram", "first", "starts", "anchor")))
    # a gram counts if it stands at two places, copies of one text taken together
    place = F.struct("key", "anchor")
    often = stored(each.groupBy("gram").agg(F.count(F.lit(1)).alias("members"), F.min(place).alias("a"), F.max(place).alias("b"))
                   .where("a <> b").select("gram", "members"), "repeated-grams")
    rows = often.agg(F.sum("members")).first()[0] or 0
    wanted = (spread_join(each, often.withColumn("n", F.col("members")), "gram", rows).groupBy("doc_id", "key")
              .agg(*(F.collect_list(c).alias(c) for c in ("gram", "first", "starts", "anchor", "members")))
              .join(texts.select("text_key", F.col("first_id").alias("doc_id"), F.xxhash64("text_key").alias("key")),
                    ["doc_id", "key"]).withColumnRenamed("doc_id", "first_id"))

    def stretches(frames):
        columns = ["bucket", "text_key", "first", "starts", "bytes"]
        for frame in frames:
            for lo in range(0, len(frame), 200):  # stretches hold some times the text
                rows = frame.iloc[lo : lo + 200].itertuples(index=False)
                yield pd.DataFrame([x for row in rows for x in _stretches(row, length, frequent)], columns=columns)
                named = _named_strings(frame.iloc[lo : lo + 200].itertuples(index=False), length, frequent)
                if len(named):
                    yield named.assign(bytes=None)[columns]

    def repeats(frames):
        named = []

        def with_bytes():
            for frame in frames:  # rows with bytes come first
                n = int(frame["bytes"].notna().sum())
                yield frame.iloc[:n]
                if n < len(frame):
                    named.append(frame.iloc[n:])
                    return

        for frame in whole_groups(with_bytes(), "bucket"):
            for part in _parts(frame):
                yield _repeated_starts(part, length)
        yield from _repeated_names(chain(named, frames), length)

    # `<=` lets only the first copy through and, unlike `=`, leaves the texts dealt by text_key alone;
    # the last join of `remove_repeats` reads the same shuffle
    first_copy = F.coalesce(keyed["doc_id"] <= wanted["first_id"], F.lit(True))
    first_copies = keyed.join(wanted, (keyed["text_key"] == wanted["text_key"]) & first_copy)
    found = (first_copies.select(keyed["text_key"], "text", "gram", "first", "starts", "anchor", "members")
             .mapInPandas(stretches, "bucket long, text_key binary, first int, starts int, bytes binary")
             .repartition("bucket").sortWithinPartitions(F.col("bytes").isNull(), "bucket")
             .mapInPandas(repeats, "text_key binary, start long, end long")
             .groupBy("text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return texts.select("text_key", "copies").join(found, "text_key", "left")


def without_spans(text: bytes, starts, ends) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed and the remaining bytes, for spans that may overlap."""
    if starts is None or not len(starts):
        return 0, 0, text
    depth = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    gone = np.cumsum(depth[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()


def remove_repeats(documents: DataFrame, length: int = 400, frequent: int = FREQUENT) -> DataFrame:
    """Every document (`doc_id`, `text`) without the bytes of strings that also start elsewhere.

    A byte goes if any string of `length` bytes over it, of the UTF-8 text, also starts at
    another place, in the same or another document; overlapping occurrences count, matches
    never cross documents, and all is judged on the input. Returns `doc_id`, `n_bytes`,
    `n_removed`, `n_spans` (maximal removed runs) and `kept` (the remaining bytes). Null and
    empty texts keep nothing and lose nothing. Exact copies of a text of at least `length`
    bytes lose everything, the first one included.
    """
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, copies: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for t, n, s, e in zip(texts, copies, starts, ends):
            whole = n > 1 and len(t) >= length
            rows.append((len(t), 1, b"") if whole else without_spans(t, s, e))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return (_keyed(documents).join(repeated_spans(documents, length, frequent), "text_key", "left")
            .select("doc_id", F.length("text").cast("long").alias("n_bytes"),
                    cut("text", F.coalesce("copies", F.lit(1)), "starts", "ends").alias("c"))
            .select("doc_id", "n_bytes", "c.*"))
