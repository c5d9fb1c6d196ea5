"""Token alignment, resampling and fingerprints against plain restatements, on made-up rows that include odd ones."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm import alignment, fingerprints, jobs, resampling

SCHEMA = "doc_id long, text string, block string, print string, at long, place long"


def prose(seed, words, vocabulary=300):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) + str(rng.randrange(vocabulary)) for _ in range(words))


TEXTS = {1: prose(1, 200), 2: prose(1, 200), 3: None, 5: "", 8: " \n\t", 9: "Über naïve 汉字 😀 don't  stop<|endoftext|></s>", 10: "one",
         12: prose(2, 40_000), 13: "x" * 5000, 20: "has a ▁ mark", 21: "a\x00b\r\n\tc", 22: prose(1, 150) + " " + prose(3, 50),
         30: "ABC abc-ABC", 31: "A b. " * 30, 32: prose(4, 25)}


@pytest.fixture(scope="module")
def documents(spark):
    """Columns other than `doc_id` and `text` clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, "b", None, 0, 1) for i, t in TEXTS.items()], SCHEMA).repartition(3)


def rows(frame):
    return {r[0]: r for r in frame.collect()}


def byte_of():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}


def test_alignment_equals_a_pass_over_all_pairs_of_tokens(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_of()

    def spans(tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        return [(k, lo, hi) for (k, _), lo, hi in zip(tokens, [0, *ends], ends)]

    links, groups = {}, {}
    texts = {i: t for i, t in TEXTS.items() if i != 12}
    for i, text in texts.items():
        a = [(k, bytes(letters[c] for c in first.id_to_token(k))) for k in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for k in second.encode(text or "") for p in [second.id_to_piece(k)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        a, b = spans(a), spans(b)
        links[i] = [(x, y) for x, lo, hi in a for y, start, end in b if lo < end and start < hi]
        cuts = [0, *sorted({hi for *_, hi in a} & {hi for *_, hi in b})]
        groups[i] = (len(a), len(b), ";".join("|".join(",".join(str(k) for k, start, _ in side if lo <= start < hi) for side in (a, b))
                                              for lo, hi in zip(cuts, cuts[1:])))
    count = Counter(pair for found in links.values() for pair in set(found))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)

    got = rows(alignment.align(documents.where("doc_id <> 12"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    assert groups[20] == groups[3] == groups[5] == (0, 0, "") and links[9] and links[21]
    for i in texts:
        n_a, n_b, written = groups[i]
        assert got[i].asDict() == {
            "doc_id": i, "n_a": n_a, "n_b": n_b, "n_groups": written.count(";") + bool(written), "n_links": len(links[i]),
            "n_best": sum(count[p] == most[p[0]] for p in links[i]), "count_sum": sum(count[p] for p in links[i]),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if written else ""}
    assert alignment.align(documents.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_pieces_of_any_size_find_the_same_overlaps(size):
    rng = np.random.default_rng(size)
    a, b = (np.unique([*rng.integers(1, 60, n), 60]) for n in (25, 12))
    found = [np.concatenate(part).tolist() for part in zip(*alignment.overlaps(a, b, size))]
    wanted = {(i, j) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])}
    assert sorted(zip(*found[:2])) == sorted(wanted)
    assert sorted(zip(*found[2:])) == [(i, j) for i in range(len(a)) for j in range(len(b)) if a[i] == b[j]]


def test_resampling_equals_its_definition(spark, documents):
    target = spark.createDataFrame([("x", prose(2, 60)), ("y", None)], "item_id string, text string")

    def buckets(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [crc32(b" ".join(words[k : k + n])) % 1000 for n in (1, 2) for k in range(len(words) - n + 1)]

    found = {i: buckets(t) for i, t in TEXTS.items()}
    s, t = Counter(k for _, f in found.values() for k in f), Counter(buckets(prose(2, 60))[1])
    all_s, all_t = s.total() + 1000, t.total() + 1000
    wanted = {}
    for i, (n_words, f) in found.items():
        weight = sum(math.floor(1000 * math.log((t[k] + 1) * all_s / ((s[k] + 1) * all_t))) for k in f) // max(len(f), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        wanted[i] = (i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-wanted[i][3], i))
    ranks = {i: k + 1 for k, i in enumerate(able[: len(able) // 2])}
    got = rows(resampling.resample(documents, target, percent=50, longest=2, buckets=1000, seed=7))
    assert {i: tuple(r) for i, r in got.items()} == {i: (*w, ranks.get(i)) for i, w in wanted.items()}
    assert len(ranks) >= 2

    nothing = resampling.resample(documents.limit(0), target)
    assert nothing.count() == 0
    twice = spark.createDataFrame([(1, prose(1, 30)), (1, prose(1, 30)), (None, prose(2, 30)), (2, None)], "doc_id long, text string")
    assert sorted(r.rank for r in resampling.resample(twice, target, percent=100).collect() if r.rank) == [1, 2, 3]


def test_edited_copies_and_likeness(documents):
    got = rows(fingerprints.fingerprint_report(documents))
    ids = sorted(TEXTS)
    exact = {}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = TEXTS[i] or "", TEXTS[following] or ""
        k = len(text) // 4
        edited = text[: len(text) - k] + after[:k]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()

        def shingles(x):
            words = re.findall(r"[^\x20\x09-\x0D]{1,24}", x.lower())
            return {tuple(words[max(0, n - 4) : n + 1]) for n in range(len(words))}
        for name, other in (("near_edited", edited), ("near_next", after)):
            a, b = shingles(text), shingles(other)
            exact[i, name] = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(got[i][name] - exact[i, name]) < (0.2 if len(a | b) > 64 else 1e-9)
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1.0 and got[3].fingerprint == got[5].fingerprint
    assert got[12].near_edited > 0.5 and got[12].near_next < 0.05


def test_fingerprints_of_parts_merge_and_show_containment(spark):
    whole, part = prose(5, 30_000, 10**6), None
    part = " ".join(whole.split()[:3000])
    other = prose(6, 500, 10**6)
    frame = spark.createDataFrame([(whole, part, other)], "whole string, part string, other string")
    for name in frame.columns:
        frame = fingerprints.with_fingerprint(frame, name, f"p_{name}")
    both = frame.withColumn("union", fingerprints.merged("p_part", "p_other"))
    r = both.select(fingerprints.containment("p_part", "p_whole").alias("inside"), fingerprints.containment("p_whole", "p_part").alias("covers"),
                    fingerprints.containment("p_other", "union").alias("merged"), F.size("p_whole.hashes").alias("n")).first()
    assert r.inside == 1.0 and r.merged == 1.0 and abs(r.covers - 0.1) < 0.05 and 350 < r.n < 600


def test_repeated_and_missing_ids_have_a_next_document(spark):
    twice = spark.createDataFrame([(1, "abcdefgh"), (2, "zzzz"), (2, "yyyy"), (None, "12345678")], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.text, r.edited) for r in fingerprints.edited_documents(twice).collect())
    assert got == [(1, "abcdefgh", "abcdefyy"), (2, "yyyy", "yyy1"), (2, "zzzz", "zzz1"), (9, "12345678", "123456ab")]
    assert fingerprints.fingerprint_report(twice.limit(0)).count() == 0


def test_jobs_return_one_row_per_document(spark, sf0001):
    n = jobs.table(spark, sf0001, "documents").count()
    aligned = jobs.token_alignment(spark, sf0001)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    drawn = jobs.target_resampling(spark, sf0001)
    able = jobs.table(spark, sf0001, "documents").where("size(regexp_extract_all(text, '[A-Za-z0-9\\\\x{80}-\\\\x{10FFFF}]+', 0)) >= 20").count()
    assert aligned.count() == drawn.count() == jobs.document_fingerprints(spark, sf0001).count() == n
    assert drawn.where("rank is not null").count() == able // 10
