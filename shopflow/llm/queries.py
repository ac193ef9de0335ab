"""The operators over whole tables; each function takes (spark, tables_dir).

``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet. Held-out rows, by a checksum of their id, are scored like all others
but never learned from.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.class_ngrams import score_texts
from shopflow.llm.language_id import learn_languages
from shopflow.llm.mixture import longer_texts, mix_sources
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.order_fingerprints import fingerprint_edits
from shopflow.llm.packing import pack_documents
from shopflow.llm.token_counts import count_tokens, ranked_vocabulary
from shopflow.llm.topk_search import search_top_k
from shopflow.llm.toxicity import fit_toxicity
from shopflow.llm.url_filter import ALLOW, BLOCK, judge_urls
from shopflow.session import table_path

URL_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _read(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.filter(~held_out(5, 0)).join(labels, "doc_id"))
    return model.score(docs).select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "strength")


def judged_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page, by its URL."""
    return judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mix_sources(_read(spark, tables_dir, "documents").select("doc_id", "text", "source"), preference=longer_texts())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, held out or not."""
    scored = score_texts(_read(spark, tables_dir, "documents"), ~held_out(7, 2))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    found = near_duplicates(_read(spark, tables_dir, "documents"), words_each=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy."""
    return fingerprint_edits(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return search_top_k(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.filter(~held_out(4, 2)))
    return model.identify(docs.select("doc_id", "text")).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "phrase_letters")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters and unigram tokens of every document."""
    return count_tokens(_read(spark, tables_dir, "documents"), ranked_vocabulary(tokenizer_file("piece_bpe_32k.model")))
