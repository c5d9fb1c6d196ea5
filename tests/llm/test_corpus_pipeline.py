"""The corpus pipeline on a few made-up documents whose fate is known."""

import random

import corpus_pipeline


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def test_each_stage_takes_effect(spark, scratch):
    texts = {1: prose(1), 2: prose(1), 3: prose(1) + " more", 4: prose(2) + " " + prose(3, 12), 5: "123 456", 6: None,
             7: prose(4) + ' token = "0123456789abcdef0123456789abcdef"', 8: prose(5), 9: "short"}  # an invented token
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(3, 12))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, after = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == documents.columns
        after[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(after["language"]) == {1, 2, 3, 4, 7, 8, 9}
    assert set(after["near_duplicates"]) == {1, 4, 7, 8, 9}
    assert set(after["decontamination"]) == set(after["secrets"]) == {1, 7, 8, 9}
    assert after["secrets"][7] == prose(4) + ' token = "[secret]"' and after["secrets"][8] == texts[8]

    mixed = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(mixed) == {1, 7, 8, 9} and sum(r.taken for r in mixed.values()) > 0


def test_unlabelled_documents_keep_their_texts(spark, scratch):
    rows = [(1, prose(1), None), (2, "123 456", None), (3, None, None), (4, prose(2), None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, documents, scratch)
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(1, None), (4, None)}


def test_languages_are_predicted_once_a_document(spark, scratch, capsys):
    documents = spark.createDataFrame([(1, prose(1), "en"), (2, prose(2), None)], "doc_id long, text string, lang string")
    corpus_pipeline.keep_identified_languages(spark, documents, scratch).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_repeated_rows_leave_the_near_duplicate_stage_once(spark, scratch):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (3, prose(2)), (None, prose(3)), (4, None), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, scratch)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4]
