"""The corpus operators with production settings, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, collocations, exact_dedup, filter_audit, lm_score, near_dedup, packing, quality, token_counts, topk_search, toxicity, web_archive
from ledgerline.sources import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Scores from here on count as label 1.
DECISION = 0.3


def remainder(parts: int) -> Column:
    """The checksum of the document id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def with_decisions(scores: DataFrame, held_out: Column) -> DataFrame:
    """Scores with whether the document's label was kept from training, and the predicted label."""
    predicted = (F.col("score") >= DECISION).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the equal document that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by integer inner product."""
    vectors = topk_search.scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return topk_search.search_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: each record's type and payload digest."""
    pages = read_table(spark, data_dir, "pages")
    packages = web_archive.write_archives(pages, web_archive.new_archive_folder(pages))
    return web_archive.read_archives(packages).drop("payload", "url")


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vocabulary pieces every document takes."""
    return token_counts.count_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out."""
    held_out = remainder(5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return with_decisions(quality.score_quality(read_table(spark, data_dir, "documents"), labels), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a quarter of the labels is held out."""
    held_out = remainder(4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return with_decisions(toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of the whole corpus."""
    return lm_score.score_documents(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def common_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))
