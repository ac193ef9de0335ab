"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
lets through, with their columns unchanged; the last one returns packed pieces.
``run`` applies all stages and stores what each returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.language_id import UNDETERMINED, learn_languages
from shopflow.llm.mixture import longer_texts, mix_sources
from shopflow.llm.near_duplicates import without_near_duplicates
from shopflow.llm.packing import pack_documents
from shopflow.llm.queries import tokenizer_file
from shopflow.llm.toxicity import fit_toxicity
from shopflow.session import fresh_folder, table_path

# Text in a script that no known language uses falls into phrases of about one letter.
LEAST_PHRASE_LETTERS = 1.5


def _keeping_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage that adds columns of its own; those of ``docs``, whatever their names, come out as they were."""
    known = ("doc_id", "text", "lang", "source")
    aliases = {name: name if name in known else f"_column_{i}" for i, name in enumerate(docs.columns)}
    aliased = docs.select(*[F.col(f"`{name}`").alias(alias) for name, alias in aliases.items()])
    return stage(aliased).select(*[F.col(alias).alias(name) for name, alias in aliases.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half; the labels of any of them train the model."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _keeping_columns(docs, lambda rows: model.score(rows).filter("score < 0.5"))


def drop_unreadable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; those without letters go, and those that no known language describes."""
    model = learn_languages(docs)
    if not model.languages:  # no document says its language, so letters must do
        return docs.filter(F.col("text").rlike(r"[\p{L}\p{M}]"))
    described = (F.col("lang_pred") != UNDETERMINED) & (F.col("phrase_letters") >= LEAST_PHRASE_LETTERS)
    return _keeping_columns(docs, lambda rows: model.identify(rows).filter(described))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return _keeping_columns(docs, lambda rows: mix_sources(rows, preference=longer_texts()).filter("copies > 0").withColumn("_copy", copies))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
