"""The jobs themselves: columns, held-out rows and limits, against plain restatements on the test data."""

import hashlib
import re
import zlib

import pytest

from gridlens.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text for r in jobs.table(spark, sf0001, "documents").select("doc_id", "text").collect()}


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_is_right_on_documents_it_never_learned_from(spark, sf0001, texts):
    got = jobs.document_quality(spark, sf0001)
    assert got.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = {r.doc_id: r for r in got.collect()}
    assert set(rows) == set(texts)
    assert all(r.held_out == (remainder(i, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for i, r in rows.items())
    labels = [(r.quality, rows[r.doc_id].predicted) for r in jobs.table(spark, sf0001, "labels").collect()
              if remainder(r.doc_id, 5) == 0 and r.quality is not None]
    assert labels and sum(a == b for a, b in labels) >= 0.9 * len(labels)


def test_languages_are_right_on_documents_never_learned_from(spark, sf0001, texts):
    rows = {r.doc_id: r for r in jobs.document_languages(spark, sf0001).collect()}
    langs = {r.doc_id: r.lang for r in jobs.table(spark, sf0001, "documents").select("doc_id", "lang").collect()}
    assert all(r.held_out == (remainder(i, 4) == 2) for i, r in rows.items())
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[i] or ""))) for i, r in rows.items())
    told = [(langs[i], r.lang_pred) for i, r in rows.items() if r.held_out and langs[i] and r.lang_pred != "und"]
    assert told and sum(a == b for a, b in told) >= 0.95 * len(told)


def test_what_is_left_without_repeated_strings(spark, sf0001, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    places = {}
    for i, text in data.items():
        for at in range(len(text) - 399):
            places.setdefault(text[at : at + 400], []).append((i, at))
    covered = {i: bytearray(len(text)) for i, text in data.items()}
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            covered[i][at : at + 400] = b"\1" * 400
    rows = {r.doc_id: r for r in jobs.repeated_text_removal(spark, sf0001).collect()}
    for i, text in data.items():
        kept = bytes(b for b, gone in zip(text, covered[i]) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered[i])))
        assert tuple(rows[i]) == (i, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    assert any(r.n_removed for r in rows.values())


def test_near_duplicates_are_linked_from_a_similarity_of_85_percent(spark, scratch):
    words = [f"w{k}" for k in range(104)]  # 100 shingles
    shared = words[:-1] + ["x"]
    texts = [" ".join(words), " ".join(shared), " ".join(words[:84] + [f"y{k}" for k in range(20)]), " ".join(words[:97])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_documents(spark, scratch).collect()}
    assert got == {0: (100, 0, True), 1: (100, 0, False), 2: (100, 2, True), 3: (93, 0, False)}
