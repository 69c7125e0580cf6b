"""One function per operator, taking a SparkSession and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm import bpe, decontaminate, fluency, jaccard, languages, licenses, minhash, nearest, secrets, substrings, surrogates


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _vocabulary(folder: str | None) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to.

    ``tokenizers`` is the folder of the rank file, by default the one that TOKENIZER_DIR names.
    """
    vocabulary = _vocabulary(tokenizers)
    coded = _table(spark, root, "documents").select("doc_id", bpe.round_trip("text", vocabulary).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("coded.bytes", 256).alias("decoded_sha256"))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Documents whose CRC-32 of the id leaves remainder 2 by 4 are held out of learning.  A document without
    an id is neither held out nor learned from.
    """
    docs = _table(spark, root, "documents")
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = languages.learn_languages(docs.where(rest != 2))
    return languages.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(rest == 2, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return secrets.scan_secrets(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches for every fiftieth vector by the inner product of their 1/256 steps.

    Vectors that are null, empty or hold a null or non-finite component take no part.  Steps
    beyond 64 bits count as the largest that fit.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vectors = (_table(spark, root, "embeddings").where("vec_id IS NOT NULL AND size(embedding) > 0").where(whole)
               .select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector")))
    return nearest.search_trees(nearest.build_trees(vectors), vectors.where("vec_id % 50 = 0"), 5)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents.  The table gives an item as one text, which is taken as its question."""
    items = _table(spark, root, "benchmark").select("item_id", F.col("text").alias("question"))
    return decontaminate.find_leaks(_table(spark, root, "documents"), items)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least nine tenths of their runs of three words."""
    return jaccard.link_texts(_table(spark, root, "documents"), words=3, percent=90)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least four fifths of their runs of two words, and which of them stay."""
    return minhash.link_similar(_table(spark, root, "documents"), words=2, percent=80)


def fluency_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely the words of every document are between their neighbours."""
    return fluency.score_corpus(_table(spark, root, "documents"))


def personal_data_surrogates(spark: SparkSession, root: str, key: str = "change me") -> DataFrame:
    """Every document with keyed stand-ins for the personal data in its text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier ones have said already, with a digest of the rest."""
    return substrings.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
