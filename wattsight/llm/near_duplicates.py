"""Near-duplicate documents by weighted MinHash.

A document is the set of its runs of five words, each weighted by how often it occurs and how rare
its words are in the corpus. Improved consistent weighted sampling draws samples such that two
documents agree in one with a chance equal to their weighted Jaccard similarity. Samples are
banded; documents that share a band are candidates, and their similarity is worked out from
the whole texts before they are linked.

Within a band, documents are not all compared with each other. First each is compared with the
best connected one, which settles groups of close copies however large they are. Documents that
stay outside the largest group around them are then compared with all others that bands connect to
them. That is done in blocks, by a matrix product over the shingles, and only links that join
groups leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.components import connected_components
from wattsight.llm.tables import join_lookup, limit_batches, store
from wattsight.llm.words import SplitTexts, mixed
from wattsight.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4
WORD_SLOTS = 2 ** 16
DRAWS = 2 ** 16
BLOCK_CHARS = 1_000_000
FEATURES_AT_ONCE = 4_096


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Weight from 1 to 2 of each of ``WORD_SLOTS`` hashed words: 1 if all documents use it, 2 if one does."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(WORD_SLOTS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                uses[np.unique(SplitTexts([text]).hashes % np.uint64(WORD_SLOTS)).astype(np.int64)] += 1
        used = np.flatnonzero(uses)
        yield pd.DataFrame({"slot": used, "uses": uses[used]})

    uses = docs.select("text").mapInPandas(counted, "slot long, uses long").groupBy("slot").agg(F.sum("uses").alias("uses")).toPandas()
    n = max(2, docs.count())
    rarity = np.full(WORD_SLOTS, 2.0)
    rarity[uses["slot"]] = 1 + np.log(n / uses["uses"]) / np.log(n)
    return rarity


def shingles(text: str, rarity: np.ndarray, counted: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of the runs of ``SHINGLE`` words of ``text`` and their weights; a shorter text is one run.

    ``counted`` adds how often each occurs.
    """
    words = SplitTexts([text]).hashes
    if not len(words):
        return (words, np.zeros(0), np.zeros(0, np.int64))[: 2 + counted]
    n = min(SHINGLE, len(words))
    rare = rarity[(words % np.uint64(WORD_SLOTS)).astype(np.int64)]
    runs, weight = np.zeros(len(words) - n + 1, np.uint64), np.zeros(len(words) - n + 1)
    for i in range(n):
        runs = mixed(runs + words[i: len(words) - n + 1 + i])
        weight += rare[i: len(words) - n + 1 + i]
    unique, first, times = np.unique(runs, return_index=True, return_counts=True)
    return (unique, times * weight[first] / n, times)[: 2 + counted]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of shingles."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return common / max(a[1].sum() + b[1].sum() - common, 1e-12)


class Sampler:
    """Consistent weighted samples.

    Each sample needs, for every shingle, two gamma variables and a uniform one that depend on the
    shingle and the sample only. They are looked up in tables of ``DRAWS`` draws by hash.
    """

    def __init__(self, samples: int, seed: int = 3):
        random = np.random.default_rng(seed)
        self.odd = random.integers(0, 2 ** 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.scale = random.gamma(2, 1, DRAWS).astype(np.float32)
        self.shift = random.random(DRAWS, dtype=np.float32)
        self.offset = self.scale * (1 - self.shift)
        self.cost = np.log(random.gamma(2, 1, DRAWS)).astype(np.float32)

    def bands(self, hashes: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
        """One hash per band of ``rows`` samples."""
        log_weight, samples = np.log(weights).astype(np.float32), []
        for odd in np.array_split(self.odd, 1 + len(self.odd) * len(hashes) // 200_000):
            h = hashes * odd[:, None]
            at, other = (h >> np.uint64(48)).astype(np.int32), (h >> np.uint64(32)).astype(np.uint16)
            scale = self.scale[at]
            level = np.floor(log_weight / scale + self.shift[at])
            cost = self.cost[other] - self.offset[at] - scale * level
            least = cost.argmin(axis=1)
            samples.append(hashes[least] + level[np.arange(len(odd)), least].astype(np.int64).view(np.uint64))
        samples = mixed(np.concatenate(samples)).reshape(-1, rows)
        band = np.arange(len(samples), dtype=np.uint64)
        for column in samples.T:
            band = mixed(band + column)
        return band.view(np.int64)


def number(doc_id: Column, text: Column) -> Column:
    """The id of a document, or a hash of its text if it has none."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text))


def verified(pairs: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose texts are similar enough."""

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, against = None, None
        for frame in frames:
            similar = []
            for b, text_a, text_b in zip(frame["b"], frame["text_a"], frame["text_b"]):
                if b != last:
                    last, against = b, shingles(text_b, rarity.value)
                similar.append(similarity(shingles(text_a, rarity.value), against) >= least)
            yield frame.loc[similar, ["a", "b"]]

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(compared, "a long, b long")


def occurrences(texts: pd.Series, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and root of the weight for every occurrence of a shingle, and the sum of weights per text.

    The n-th occurrence of a shingle counts as a shingle of its own, so that products of these rows
    add up to the common weight of two texts.
    """
    number, feature, root, total = [], [], [], np.zeros(len(texts))
    for i, (hashes, weights, times) in enumerate(shingles(t, rarity, counted=True) for t in texts):
        again = np.repeat(np.arange(len(hashes)), times)
        nth = np.arange(len(again)) - np.repeat(np.cumsum(times) - times, times)
        number.append(np.full(len(again), i))
        feature.append(mixed(hashes[again] + nth.astype(np.uint64)))
        root.append(np.sqrt(weights / times)[again])
        total[i] = weights.sum()
    return np.concatenate(number), np.concatenate(feature), np.concatenate(root), total


def common_weight(left: tuple, right: tuple) -> np.ndarray:
    """Common weight of each text on the left with each on the right."""
    shared = np.intersect1d(left[1], right[1])
    sides = []
    for number, feature, root, _ in (left, right):
        place = np.searchsorted(shared, feature)
        known = shared[np.minimum(place, len(shared) - 1)] == feature if len(shared) else np.zeros(len(feature), bool)
        order = np.argsort(place[known], kind="stable")
        sides.append((number[known][order], place[known][order], root[known][order]))
    common = np.zeros((len(left[3]), len(right[3])), np.float64)
    for start in range(0, len(shared), FEATURES_AT_ONCE):
        parts = []
        for (number, place, root), texts in zip(sides, common.shape):
            a, b = np.searchsorted(place, [start, start + FEATURES_AT_ONCE])
            dense = np.zeros((texts, FEATURES_AT_ONCE), np.float32)
            dense[number[a:b], place[a:b] - start] = root[a:b]
            parts.append(dense)
        common += parts[0] @ parts[1].T
    return common


def joining(groups_a: np.ndarray, groups_b: np.ndarray) -> list[int]:
    """Places of those links between ``groups_a`` and ``groups_b`` that join groups not yet joined by the links before."""
    group: dict[int, int] = {}

    def top(x: int) -> int:
        while group.setdefault(x, x) != x:
            group[x] = x = group[group[x]]
        return x

    kept = []
    for i, (x, y) in enumerate(zip(groups_a, groups_b)):
        x, y = top(x), top(y)
        if x != y:
            group[x] = y
            kept.append(i)
    return kept


def links_outside(members: DataFrame, labels: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """Links between different components of documents that bands connect.

    Bands with members of several components form regions. Documents outside the largest component
    of their region are compared with all documents of the region.
    """
    grouped = members.join(labels, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    split = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("first")).where("low != high")
    split = store(grouped.join(split.select("bucket", "first"), "bucket"), "split-bands")
    regions = connected_components(split.select(F.col("node").alias("a"), F.col("first").alias("b")))
    placed = split.select("node", "component").distinct().join(regions.withColumnRenamed("component", "region"), "node")
    placed = store(placed.join(texts.select("node", F.length("text").alias("chars")), "node"), "regions")

    parts = placed.groupBy("region", "component").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    top = F.max(F.struct("n", "component", "chars"))
    blocks = parts.groupBy("region").agg(F.sum("chars").alias("chars"), top.alias("top")).select(
        "region", F.col("top.component").alias("largest"), F.ceil(F.col("chars") / BLOCK_CHARS).cast("int").alias("all_blocks"),
        F.ceil((F.col("chars") - F.col("top.chars")) / BLOCK_CHARS).cast("int").alias("outside_blocks")).where("outside_blocks > 0")
    rows = join_lookup(placed.drop("chars"), store(blocks, "region-blocks"), ["region"]).join(texts, "node")

    def block(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        dealt = df.select("region", mine, every, "node", "component", "text")
        return dealt.toDF(*dealt.columns).groupBy("region", "outside_blocks", "all_blocks")

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []})
        a, b = occurrences(left["text"], rarity.value), occurrences(right["text"], rarity.value)
        common = common_weight(a, b)
        similar = common >= (least - 1e-6) * (a[3][:, None] + b[3] - common)
        x, y = np.nonzero(similar & (left["component"].to_numpy()[:, None] != right["component"].to_numpy()))
        kept = joining(left["component"].to_numpy()[x], right["component"].to_numpy()[y])
        return pd.DataFrame({"a": left["node"].to_numpy()[x[kept]], "b": right["node"].to_numpy()[y[kept]]})

    outside = block(rows.where("component != largest"), "outside_blocks", "all_blocks")
    return outside.cogroup(block(rows, "all_blocks", "outside_blocks")).applyInPandas(compared, "a long, b long")


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Classes of documents (``doc_id``, ``text``) with the same or similar texts.

    Returns one row per text that is in a class of two or more documents: ``text_key``, as ``text_key``
    gives it, ``class_id``, the smallest id in the class, and ``first_text``, the ``a`` of the key of the text with
    that id. The latter tells classes apart even where different texts share an id. Documents are in one class if a chain of
    similar texts connects them. Null texts and texts without words are in no class.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    docs = docs.where(F.col("text").rlike(r"\S")).select(number(F.col("doc_id"), F.col("text")).alias("id"), "text", text_key(F.col("text")).alias("text_key"))
    rarity, sampler = spark.sparkContext.broadcast(word_rarity(docs)), Sampler(bands * rows)

    @F.pandas_udf("array<long>")
    def banded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (shingles(t, rarity.value) for t in texts)
            yield pd.Series([sampler.bands(*f, rows) if len(f[0]) else [] for f in found])

    # Equal texts are one node from here on, named by a hash, as different texts can have the same id.
    signed = docs.select("id", "text_key", banded("text").alias("bands"))
    nodes = store(signed.groupBy("text_key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                  .withColumn("node", F.col("text_key.a")), "signatures")
    members = nodes.select("node", F.posexplode("bands").alias("band", "hash")).select("node", F.xxhash64("band", "hash").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = store(members.join(sizes, "bucket"), "band-members")

    degrees = members.groupBy("node").agg(F.sum("size").alias("degree"))
    candidates = store(degrees.join(nodes.select("node", "text_key", "first_id"), "node"), "candidates")
    texts = join_lookup(docs.select("id", "text_key", "text"), candidates.select("text_key", "node", "first_id"), ["text_key"])
    texts = store(texts.where("id = first_id").select("node", "text").dropDuplicates(["node"]), "candidate-texts")

    best = F.max_by("node", F.struct("degree", "node")).alias("b")
    leaders = members.join(candidates.select("node", "degree"), "node").groupBy("bucket").agg(best)
    pairs = members.join(leaders, "bucket").select(F.col("node").alias("a"), "b").where("a != b").distinct()
    links = store(verified(pairs, texts, rarity, least), "similar")
    labels = connected_components(links)
    links = store(links.unionAll(links_outside(members, labels, texts, rarity, least)), "similar")
    labels = connected_components(links)
    classes = nodes.join(labels, "node", "left").where("component is not null or copies > 1")
    classes = store(classes.select("text_key", "first_id", "node", F.coalesce("component", "node").alias("component")), "class-texts")
    firsts = classes.groupBy("component").agg(F.min(F.struct("first_id", "node")).alias("first"))
    classes = join_lookup(classes.select("text_key", "component"), store(firsts, "class-firsts"), ["component"])
    return store(classes.select("text_key", F.col("first.first_id").alias("class_id"), F.col("first.node").alias("first_text")), "duplicate-classes")


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def with_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id`` from ``duplicate_classes``; null for a document that has no duplicate."""
    names = docs.columns
    keyed = docs.select(F.struct(*names).alias("_row"), text_key(F.col("text")).alias("text_key"))
    return join_lookup(keyed, classes, ["text_key"], "left").select("_row.*", F.col("class_id").alias("_class")).withColumnRenamed("_class", "class_id")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of duplicates, that with the smallest id."""
    keyed = docs.select(number(F.col("doc_id"), F.col("text")).alias("id"), text_key(F.col("text")).alias("text_key"), F.struct(*docs.columns).alias("_doc"))
    marked = join_lookup(keyed.withColumn("own", F.col("text_key.a")), duplicate_classes(docs), ["text_key"], "left")
    first = marked.where("id = class_id and own = first_text").dropDuplicates(["first_text"])
    return marked.where("class_id is null").unionAll(first).select("_doc.*")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Class of near duplicates of every document; a document without duplicates is its own class."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    marked = with_class(docs, duplicate_classes(docs))
    class_id = F.coalesce("class_id", number(F.col("doc_id"), F.coalesce("text", F.lit(""))))
    return marked.select("doc_id", class_id.alias("class_id"), F.col("class_id").isNotNull().alias("has_duplicates"))
