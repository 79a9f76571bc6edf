"""Corpus jobs over a folder of Parquet tables: each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm import (
    compression_bands, credentials, decontamination, language, main_text, packing, personal_data, repeated_passages,
    similarity_join, token_lengths,
)

VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, edited copies included."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into as few training sequences as possible."""
    return packing.pack_pieces(packing.token_pieces(table(spark, folder, "documents"), vocabulary()))


def credentials_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with the weak parts that complete a credential."""
    return credentials.find_credentials(table(spark, folder, "documents"))


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by pattern and by the classifier trained on the corpus."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that an earlier one has in a passage of 50, and a digest of the others."""
    return repeated_passages.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, compression ratio and verdict of every document."""
    return compression_bands.compression_verdicts(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out, to measure the accuracy on them.
    """
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = language.learn_languages(documents.where(~held_out))
    return language.identify_language(documents, languages).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by their length in tokens, and the corpus totals under every context limit."""
    return token_lengths.length_histogram(token_lengths.token_counts(table(spark, folder, "documents"), vocabulary()))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similarity_join.link_similar(table(spark, folder, "documents"))
