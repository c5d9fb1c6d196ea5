"""Preparing a training corpus: one table of documents through five stages.

Each stage takes a session, the documents that the stage before it kept, and the folder of
tables, and returns a DataFrame. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import language, mixing, secrets
from gridlens.llm.decontaminate import contamination
from gridlens.llm.jobs import table
from gridlens.llm.near_text import near_duplicates
from gridlens.llm.storage import light, stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    A missing `lang` is filled in with the predicted one. The model learns from the documents
    that carry a label; if none does, `lang` stays null.
    """
    model = language.train(docs)
    return (docs.withColumn("_language", language.language(model))
            .where("_language.has_letter")
            .withColumn("lang", F.coalesce("lang", F.nullif("_language.lang_pred", F.lit(language.UNDETERMINED))))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates.

    Of rows that repeat a `doc_id` one is kept, the least by its columns; rows without an id all stay.
    """
    copies = stored(near_duplicates(docs, words=5, similarity="0.8").where("not kept").select("doc_id"), "copies")
    kept = docs.join(light(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    repeated = light(repeated)
    once = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
            .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    found = contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(light(stored(found, "contaminated")), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return (docs.withColumn("text", secrets.redacted())
            .withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the training mix takes of each document, at the sources' target weights."""
    return mixing.mix(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` of a folder; each stage's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
