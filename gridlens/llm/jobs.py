"""The text-preparation jobs, bound to a folder of tables.

Each function takes a session and the folder holding `documents`, `embeddings`, `pages`,
`benchmark` and `labels` (each as `<name>.parquet`) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import language, mixing, quality, secrets
from gridlens.llm.alignment import align
from gridlens.llm.decontaminate import contamination
from gridlens.llm.fingerprints import fingerprint_report
from gridlens.llm.licences import find_licences
from gridlens.llm.near_text import near_duplicates
from gridlens.llm.near_vectors import near_duplicate_vectors
from gridlens.llm.pages import extract
from gridlens.llm.repeats import remove_repeats
from gridlens.llm.resampling import resample
from gridlens.llm.storage import stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A number below `folds` that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, similarity 0.85 or more."""
    return near_duplicates(table(spark, data_dir, "documents"), words=5, similarity="0.85")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding: cosine 0.9 or more."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.9)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a benchmark item."""
    return contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), length=10)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    return secrets.secret_report(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids, `held_out`, is never learned from."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = language.train(documents.where("not held_out"))
    return (documents.select("doc_id", "held_out", language.language(model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes of every document, with sources weighing 5, 2 and 1 in turn."""
    return mixing.mix(table(spark, data_dir, "documents"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are removed."""
    cut = remove_repeats(table(spark, data_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids, `held_out`, is never learned from."""
    measured = stored(quality.with_statistics(table(spark, data_dir, "documents").select("doc_id", "text")), "statistics")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    ensemble = quality.fit(measured.join(labels, "doc_id"), "quality")
    score = ensemble.score()
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                           F.when(score >= 0.3, 1).otherwise(0).alias("predicted"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document is put under."""
    return find_licences(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract(table(spark, data_dir, "pages"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the tokens that a byte-level and a sentencepiece tokenizer make of every document.

    `tokenizers` is the folder of their files on every executor (default: `TOKENIZER_DIR`).
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of 20 or more words, drawn by how much their words are like the benchmark's."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=10, least_words=20)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it finds an edited copy and the next document."""
    return fingerprint_report(table(spark, data_dir, "documents"))
