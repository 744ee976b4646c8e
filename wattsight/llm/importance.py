"""Choosing the documents that look most like a target collection.

Documents and target texts are compared by their words and word runs, hashed into buckets. A bucket
gains by the log ratio of its share in the target to its share in the documents, and a document
weighs the sum of its buckets' gains. Random noise drawn from its id (Gumbel) turns the highest
scores into a sample without replacement, proportional to the weights' exponentials.

The scores are stored, and the lowest score to draw is found by bisection: each step counts the rows
above a threshold. Equal scores are cut by id in the same way. Only the drawn rows are then sorted,
in ranges, for their ranks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.tables import store
from wattsight.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
ADDED = ("n_features", "weight", "score", "rank")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def word_runs(found: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` neighbours in an array of words, joined by a space, repeats kept."""
    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(found) - size + 1)
        runs = F.transform(starts, lambda at: F.array_join(F.slice(found, at, size), " "))
        return F.when(F.size(found) >= size, runs).otherwise(F.array().cast("array<string>"))
    return reduce(F.concat, [found, *[of(size) for size in range(2, longest + 1)]])


def hashed_features(text: Column, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[Column, Column]:
    """Number of words in ``text``, and the bucket of each of its word runs."""
    found = words(text)
    return F.size(found), F.transform(word_runs(found, longest), lambda run: (F.crc32(run) % buckets).cast("int"))


def bucket_gains(features: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> Column:
    """Array with the gain of each bucket, in thousandths; both tables have an array column ``features``.

    The counts are added up on the cluster, and one number per bucket comes back.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.explode("features").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))

    every = features.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    both = (every.join(counts(features, "s"), "bucket", "left").join(counts(target, "t"), "bucket", "left")
            .fillna(0).select("bucket", F.col("s").cast("double"), F.col("t").cast("double")))
    rows = store(both, "bucket-counts")
    all_s, all_t = rows.agg(F.sum("s"), F.sum("t")).first()
    ratio = (F.col("t") + 1) * (all_s + buckets) / ((F.col("s") + 1) * (all_t + buckets))
    gains = rows.select("bucket", F.floor(F.log(ratio) * 1000).alias("gain")).orderBy("bucket").collect()
    # One text is one literal in the plan, which an array of literals isn't.
    return F.split(F.lit(" ".join(str(r["gain"]) for r in gains)), " ").cast("array<long>")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise of a document in thousandths, the same on every run; documents without id share one value."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.log(-F.log(share)) * -1000)


def bisect(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The largest value that at least ``wanted`` rows reach in ``column``, and how many rows exceed it.

    ``rows`` must be stored: each step counts them anew. They need at least ``wanted`` values.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        middle = (low + high + 1) // 2
        reached = rows.where(F.col(column) >= middle).count()
        if reached >= wanted:
            low = middle
        else:
            high, above = middle - 1, reached
    return low, above


def cut(rows: DataFrame, order: list[str], wanted: int) -> Column:
    """Condition for the first ``wanted`` rows by ``order``, whose columns are whole numbers, largest first.

    Rows that are equal in one column are cut by the next one; the last must tell all rows apart.
    """
    if wanted <= 0:
        return F.lit(False)
    chosen, tied = F.lit(False), F.lit(True)
    for column in order:
        value, above = bisect(rows.where(tied), column, wanted)
        chosen |= tied & (F.col(column) > value)
        tied &= F.col(column) == value
        wanted -= above
        if rows.where(tied).count() == wanted:
            break
    return chosen | tied


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank`` from 1 by ``order``, largest first: rows are sorted in ranges, and each range is moved on by the rows before it."""
    keys = [F.desc(c) for c in order]
    # Numbers given in order within a partition, whose number stands in the upper bits.
    placed = store(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("place", F.monotonically_increasing_id()), "drawn-documents")
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part").collect()
    before, moved = 0, {}
    for part, size in sizes:
        moved[part], before = before, before + size
    offsets = F.create_map(*[F.lit(v) for pair in moved.items() for v in pair]) if moved else F.create_map(F.lit(0), F.lit(0))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("rank", (offsets[F.shiftright("place", 33)] + within + 1).cast("long")).drop("place")


def with_importance(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
                    longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED,
                    columns: list[str] | None = None) -> DataFrame:
    """Weigh documents by their likeness to the ``text`` of ``target`` and draw ``percent`` of them.

    ``docs`` has a whole number ``doc_id`` and ``text``; its other columns pass through, or only those in
    ``columns``. Added are ``n_features`` (word runs), ``weight``, ``score`` and ``rank``, which is null for documents
    that are not drawn; columns of these names are replaced. Documents with fewer than ``least_words``
    words are never drawn.

    Null and empty texts have no features and weight 0. Equal scores are ranked by the smaller id, null
    last, and rows that share an id too are told apart by their place in the table. An empty target
    makes rare features worth a little more than frequent ones.
    """
    kept = [c for c in (columns or docs.columns) if c not in ADDED]
    n_words, features = hashed_features(F.col("text"), longest, buckets)
    hashed = store(docs.select(F.struct(*kept).alias("kept"), F.col("doc_id").cast("long").alias("id"),
                               n_words.alias("n_words"), features.alias("features")), "document-features")
    gains = bucket_gains(hashed, target.select(hashed_features(F.col("text"), longest, buckets)[1].alias("features")), buckets)
    weight = F.aggregate("features", F.lit(0).cast("long"), lambda total, bucket: total + F.get(gains, bucket))
    scored = store(
        hashed.select("kept", "n_words", F.size("features").cast("long").alias("n_features"), weight.alias("weight"),
                      (weight + gumbel_noise(F.col("id"), seed)).alias("score"),
                      # The smaller id comes first, a missing one last.
                      F.coalesce(-F.col("id"), F.lit(-(1 << 63))).alias("early"), F.monotonically_increasing_id().alias("row")),
        "document-scores")
    long_enough = F.col("n_words") >= least_words
    order = ["score", "early", "row"]
    fit = scored.where(long_enough)
    drawn = long_enough & cut(fit, order, percent * fit.count() // 100)
    added = ["kept.*", *[c for c in ADDED if c != "rank"], "rank"]
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked(scored.where(drawn), order).select(*added).unionByName(rest.select(*added))


def document_importance(spark: SparkSession, base: str) -> DataFrame:
    """Likeness of every document to the benchmark, and the tenth drawn by it."""
    return with_importance(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), columns=["doc_id"])
