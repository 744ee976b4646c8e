"""Mixing text sources to target weights.

Every document gets a random key from a hash of its id and text. A source is cut along the order of
its keys where the running sum of its words reaches the words it should give; a source that
should give more than it has is repeated whole first. Running sums are taken in two steps, so
that no source has to fit one task: words are summed per key range, the ranges are added up,
and only the range that holds the cut is then sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.llm.tables import join_lookup, store
from wattsight.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
KEY_RANGE_BITS = 12
SEED = 20250131


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_key(doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """Random order key of a document, the same on every run.

    The text tells documents apart that have no id or share one.
    """
    return F.xxhash64(F.lit(seed), doc_id, text)


def cyclic_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Give ``weights`` in turn to the rows of ``sources``, by source name with null last."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return sources.withColumn("weight", F.get(cycle, turn))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words each source should give, from ``(source, source_size, weight)`` rows.

    Targets share the words of all sources by weight. None exceeds ``max_epochs`` times its
    source; what is cut off goes to the others by weight. All targets are then
    ``min(cap, level * weight)``. With the sources in order of ``cap / weight``, taking the first
    ones as capped gives one candidate for the level each, and the largest is the level.
    """
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("_cap", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn("_ratio", F.col("_cap") / F.col("weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) - capped) / F.sum("weight").over(rest))
        .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def source_cuts(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Where to cut each source; ``sizes`` has ``source``, ``size`` and ``key``.

    One row per source: its size and target, the number of whole ``epochs``, and the key at
    which the last, partial epoch ends. Documents with smaller keys belong to that epoch, and
    ``cut_share`` is the share that the ``cut_rows`` documents with this key still give.
    """
    key_range = F.shiftright("key", 64 - KEY_RANGE_BITS)
    ranges = store(sizes.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("words")), "key-ranges")
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(cyclic_weights(totals, weights), max_epochs)
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    targets = store(
        targets.withColumn("epochs", epochs).withColumn("rest", words - F.col("epochs") * F.col("source_size")),
        "source-targets")

    in_order = Window.partitionBy("source").orderBy("key_range")
    running = join_lookup(ranges.withColumn("upto", F.sum("words").over(in_order)), targets.select("source", "rest"), ["source"])
    holding = running.where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
    holding = store(holding.select("source", "key_range", F.col("rest") - F.col("upto") + F.col("words")), "cut-ranges")
    holding = holding.toDF("source", "key_range", "wanted")

    keyed = join_lookup(sizes.withColumn("key_range", key_range), holding, ["source", "key_range"])
    keyed = keyed.groupBy("source", "key", "wanted").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    by_key = Window.partitionBy("source").orderBy("key")
    cut = (
        keyed.withColumn("upto", F.sum("words").over(by_key))
        .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("words") < F.col("wanted")))
        .select("source", F.col("key").alias("cut_key"), F.col("rows").alias("cut_rows"),
                ((F.col("wanted") - F.col("upto") + F.col("words")) / F.col("words")).alias("cut_share"))
    )
    return store(join_lookup(targets, store(cut, "cut-keys"), ["source"], "left"), "source-cuts")


def with_mixing(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Add to each document what the mix takes of it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns pass through, or only those
    in ``columns``. Added are ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``taken`` (words taken, repeats counted) and ``copies`` (how often the whole document is repeated,
    which rounds the one partial copy at a source's cut).

    A null text has size 0, and documents of size 0 follow their key like any other. A null
    source is a source of its own. Rows with the same id and text share one key. If a cut falls on
    them, each takes its share rounded up or down at random by its place in the input, so that
    together they come near what is wanted.
    """
    docs = docs.select(*[F.col(c) for c in (columns or docs.columns)],
                       *[F.col(c).alias(f"_mix_{c}") for c in ("doc_id", "source", "text")],
                       F.monotonically_increasing_id().alias("_mix_place"))
    keyed = docs.select(F.col("_mix_source").alias("source"), word_count(F.col("_mix_text")).alias("size"),
                        document_key(F.col("_mix_doc_id"), F.col("_mix_text")).alias("key"))
    cuts = source_cuts(store(keyed, "document-sizes"), weights, max_epochs)
    cuts = cuts.select(F.col("source").alias("_mix_source"), "source_size", "target", "epochs", "cut_key", "cut_rows", "cut_share")
    rows = docs.drop("size", "source_size", "target", "taken", "copies", "epochs", "cut_key", "cut_rows", "cut_share")
    rows = join_lookup(rows.withColumn("size", word_count(F.col("_mix_text"))), cuts, ["_mix_source"])
    key = document_key(F.col("_mix_doc_id"), F.col("_mix_text"))
    share = F.when(key < F.col("cut_key"), 1.0).when(key == F.col("cut_key"), F.col("cut_share")).otherwise(0.0)
    chance = F.pmod(F.xxhash64(F.lit(SEED), "_mix_place"), F.lit(1_000_000)) / 1_000_000
    up = F.when((key == F.col("cut_key")) & (F.col("cut_rows") > 1), chance).otherwise(0.5)

    def whole(x: Column) -> Column:
        return F.floor(F.round(x, 6) + up)

    return (
        rows.withColumn("taken", F.col("epochs") * F.col("size") + whole(share * F.col("size")))
        .withColumn("copies", (F.col("epochs") + whole(share)).cast("int"))
        .drop("_mix_doc_id", "_mix_source", "_mix_text", "_mix_place", "epochs", "cut_key", "cut_rows", "cut_share")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    names = docs.columns
    marked = with_mixing(docs.select("doc_id", "text", "source", F.struct(*names).alias("_row")), weights, max_epochs, ["_row"])
    return marked.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of all documents by source weight takes of each document."""
    mixed = with_mixing(read_table(spark, base, "documents"), columns=["doc_id", "source"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
