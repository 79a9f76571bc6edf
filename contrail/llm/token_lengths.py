"""Exact histogram of document lengths in tokens, with the totals of every context limit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, functions as F

from contrail.llm.common import map_batches, token_encoder, with_texts
from contrail.session import stored

# Neighbouring lengths summed together before the sums of whole blocks are added up.
BLOCK = 1_024


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document's whole text; a missing text has none."""

    def count(ids: list[int], texts: list[str]) -> Iterable[tuple]:
        return [(doc_id, len(found) // 4) for doc_id, found in zip(ids, token_encoder(tokenizer).encode(texts))]

    return map_batches(with_texts(documents), count, "doc_id long, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, and what any context limit in its range keeps.

    A row answers all limits from ``limit_from`` to ``n_tokens``. Truncated to a limit, the corpus has
    ``tokens_below + limit * documents_at_least`` tokens, which ``truncated_tokens`` gives for ``n_tokens``
    itself. ``quantile`` is the share of documents that are no longer. Documents without a count
    are left out; an empty table gives an empty result.
    """
    lengths = counts.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    # Needed twice; the distinct lengths are far fewer than the documents that had to be encoded for them.
    lengths = stored(lengths.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "lengths")
    tokens = F.col("n_tokens") * F.col("n_documents")
    # One row per thousand lengths: the longest document bounds their number, not the corpus.
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lengths.groupBy("block")
        .agg(F.sum("n_documents").alias("documents"), F.sum(tokens).alias("tokens"), F.max("n_tokens").alias("longest"))
        .select(
            "block",
            F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("later_documents"),
            F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("later_tokens"),
            F.lag("longest").over(Window.orderBy("block")).alias("shorter"),
            F.sum("documents").over(Window.partitionBy()).alias("all_documents"),
            F.sum("tokens").over(Window.partitionBy()).alias("all_tokens"),
        )
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    at_least = F.sum("n_documents").over(inside) + F.col("later_documents")
    below = F.col("all_tokens") - F.sum(tokens).over(inside) - F.col("later_tokens")
    previous = F.lead("n_tokens").over(inside)
    return (
        lengths.join(blocks, "block")
        .select(
            F.coalesce(previous + 1, F.col("shorter") + 1, F.lit(0)).alias("limit_from"),
            "n_tokens",
            "n_documents",
            at_least.alias("documents_at_least"),
            below.alias("tokens_below"),
            (below + F.col("n_tokens") * at_least).alias("truncated_tokens"),
            ((F.col("all_documents") - at_least + F.col("n_documents")) / F.col("all_documents")).alias("quantile"),
        )
    )
