"""Batches of documents of like length, with as little padding as possible.

A histogram of all document lengths goes to the driver; its number of cells depends on the
longest document only. Dynamic programming over the cells finds the bucket boundaries that
minimise the padding of the whole corpus. Inside a bucket, documents in random order fill
batches up to a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.llm.tables import join_lookup, store
from wattsight.sources.tables import read_table

BUCKETS = 16
TOKEN_BUDGET = 65_536
CELL_BITS = 7
ROWS_PER_RANGE = 50_000


def token_count(text: Column) -> Column:
    """Words, numbers and single marks of punctuation in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}_]+|[^\s\p{L}\p{M}\p{N}_]")), F.lit(0)).cast("long")


def length_cell(length: Column) -> Column:
    """Cell of the histogram: lengths that agree in their leading ``CELL_BITS`` + 1 bits."""
    drop = F.greatest(F.length(F.bin(length)) - F.lit(CELL_BITS + 1), F.lit(0))
    return F.struct(drop.alias("octave"), F.call_function("shiftright", length, drop).alias("head"))


def best_boundaries(longest: np.ndarray, counts: np.ndarray, lengths: np.ndarray, buckets: int) -> list[int]:
    """Upper boundaries of at most ``buckets`` length ranges that need the least padding.

    Cell i, in order of length, has ``counts[i]`` documents of ``lengths[i]`` tokens in all, of which
    the longest has ``longest[i]``. A bucket of cells i to j pads each document to ``longest[j]``.
    """
    n = len(longest)
    count = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    total = np.concatenate([[0], np.cumsum(lengths)]).astype(float)
    best, choices = np.full(n + 1, np.inf), []
    best[0] = 0.0
    for _ in range(min(buckets, n)):
        after, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        after[0] = 0.0
        for j in range(1, n + 1):
            padding = best[:j] + longest[j - 1] * (count[j] - count[:j]) - (total[j] - total[:j])
            choice[j] = int(np.argmin(padding))
            after[j] = padding[choice[j]]
        best = after
        choices.append(choice)
    boundaries, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        boundaries.append(int(longest[end - 1]))
        end = choice[end]
    return boundaries[::-1]


def length_batches(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS,
                   token_budget: int = TOKEN_BUDGET, keep: Sequence[str] = ()) -> DataFrame:
    """Assign every document to a batch of documents of like length.

    Returns ``doc_id``, the columns in ``keep``, ``n_tokens``, ``padded_tokens`` (the boundary of the bucket, to which the
    document is padded), ``batch_id`` (from 0 in each bucket) and ``slot`` (place in the batch). The
    padded tokens of a batch stay within ``token_budget``; a longer document is a batch of its own.

    Null and empty texts have no tokens and fall into the shortest bucket. Repeated rows are
    placed one by one, in an order drawn by their ids and places in the input. An empty table gives no rows.
    """
    length = token_count(F.col("text")) if length is None else length
    key = F.xxhash64(F.lit("batch"), "doc_id", F.monotonically_increasing_id())
    kept = F.struct(*[F.col(c) for c in ("doc_id", *keep)])
    sized = store(docs.select(kept.alias("doc"), length.alias("n_tokens"), key.alias("_key")), "document-lengths")
    cells = (
        sized.groupBy(length_cell(F.col("n_tokens")).alias("cell"))
        .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("count"), F.sum("n_tokens").alias("tokens"))
        .orderBy("longest").toPandas()
    )
    boundaries = best_boundaries(cells["longest"].to_numpy(), cells["count"].to_numpy(), cells["tokens"].to_numpy(), buckets)
    padded = F.lit(boundaries[-1] if boundaries else 0)
    for boundary in reversed(boundaries[:-1]):
        padded = F.when(F.col("n_tokens") <= boundary, boundary).otherwise(padded)

    # Numbering in two steps: within ranges of the random key, then by the sizes of the ranges before.
    ranges = max(1, int(cells["count"].sum()) // ROWS_PER_RANGE) if len(cells) else 1
    placed = (
        sized.withColumn("padded_tokens", padded.cast("long"))
        .withColumn("_range", F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * ranges))
    )
    ahead = Window.partitionBy("padded_tokens").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("padded_tokens", "_range").agg(F.count("*").alias("_rows"))
        .select("padded_tokens", "_range", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead"))
    )
    within = Window.partitionBy("padded_tokens", "_range").orderBy("_key", "n_tokens")
    numbered = join_lookup(placed.withColumn("_row", F.row_number().over(within) - 1), store(offsets, "batch-offsets"),
                           ["padded_tokens", "_range"])
    position = F.col("_row") + F.col("_ahead")
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    return numbered.select("doc.*", "n_tokens", "padded_tokens", F.floor(position / per_batch).alias("batch_id"),
                           (position % per_batch).alias("slot"))


def document_batches(spark: SparkSession, base: str) -> DataFrame:
    """Batches of all documents by length."""
    return length_batches(read_table(spark, base, "documents"))
