"""Phrases whose words occur together more often than their parts.

Texts are read twice. The first pass gives every run of 1 to 4 words a 64-bit fingerprint, a difference of
prefix polynomials (Rabin and Karp), and only the fingerprints and their counts are shuffled. The
frequent ones mark a bit array of fixed size. The second pass takes the runs that fall on a marked bit from
the texts and counts them by their words. So two phrases with one fingerprint, or a rare phrase
on a marked bit, cost some work but never change a count, and rare phrases never become text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.llm.tables import limit_batches, store
from wattsight.llm.words import BASE, INVERSE, mixed, powers
from wattsight.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
MOST_PHRASES = 2000
COVERED_PERCENT = 80
SCALE = 2_000_000
NO_LANGUAGE = "und"

# Words whose runs are counted together before they are shuffled.
BLOCK_WORDS = 1_500_000
# Text in bytes whose fingerprints one task adds up at once.
GROUP_BYTES = 1 << 23
# Bits that mark frequent fingerprints: 16 MB.
FILTER_BITS = 27
SEGMENT_BYTES = 1 << 19

WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = SPACE
KINDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Runs:
    """Words of a stretch of texts and the fingerprints of their runs.

    ``data`` holds UTF-8 bytes that begin and end with a piece break, and ``language`` a number for each byte offset
    in ``bounds``: text i reaches from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray):
        self.data = LOWER[data]
        kinds = KINDS[data]
        inside = kinds == WORD
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        self.ends = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
        breaks = np.concatenate([np.zeros(1, np.int64), np.cumsum(kinds == BREAK)])
        self.pieces = breaks[self.starts]
        self.languages = languages[np.searchsorted(bounds, self.starts, side="right") - 1]
        self.hashes = mixed(spans(self.data, self.starts, self.ends)) if len(self.starts) else np.zeros(0, np.uint64)

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside a piece, and the runs' fingerprints."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.pieces[:n] == self.pieces[size - 1:])
        prints = spans(self.hashes, first, first + size) + mixed(self.languages[first] + np.uint64(size << 32))
        return first, mixed(prints)


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomials over ``values[start:end]``, from differences of prefix sums."""
    terms = (values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return (prefix[ends] - prefix[starts]) * powers(INVERSE, len(values))[starts]


def read_runs(batch: pa.RecordBatch, names: dict[str, int]) -> Iterator[Runs]:
    """Runs of a batch of ``text`` and ``lang``, in segments cut at piece breaks; ``names`` numbers the languages."""
    languages = np.array([names.setdefault(name, len(names)) for name in batch["lang"].to_pylist()], np.uint64)
    texts = batch["text"].cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
    # A line feed before each text keeps words of different texts apart.
    data = np.insert(data, offsets[:-1] - offsets[0], 10)
    bounds = offsets - offsets[0] + np.arange(len(offsets))
    start = 0
    while start < len(data):
        stop = start + SEGMENT_BYTES
        while stop < len(data) and not (found := np.flatnonzero(KINDS[data[stop: stop + SEGMENT_BYTES]] == BREAK)).size:
            stop += SEGMENT_BYTES
        stop = stop + int(found[0]) if stop < len(data) else len(data)
        yield Runs(np.concatenate([[np.uint8(10)], data[start:stop], [np.uint8(10)]]), bounds - start + 1, languages)
        start = stop


def added_up(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different fingerprints in order, and how often each occurs; ``prints`` is sorted in place."""
    prints.sort()
    new = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])) if len(prints) else np.zeros(0, np.int64)
    return prints[new], np.diff(np.append(new, len(prints)))


def frequent_bits(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """Bit array that marks the fingerprints of all runs that occur at least ``least`` times.

    Runs are counted per block of texts, then by range of fingerprints. There are as many ranges as the
    texts need for each to stay small, whatever phrase is frequent: a block names it once.
    """
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    range_bits = max(int(size) // GROUP_BYTES, 1).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        block: list[list[np.ndarray]] = [[] for _ in range(longest)]
        words = 0

        def counted() -> Iterator[pa.RecordBatch]:
            # One size after the other, so that little is held twice.
            for collected in block:
                joined = np.concatenate(collected) if collected else np.zeros(0, np.uint64)
                collected.clear()
                prints, counts = added_up(joined)
                # Beyond the least count the exact one doesn't matter.
                counts = np.minimum(counts, least).astype(np.int32)
                ranges = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
                at = np.append(np.searchsorted(prints, ranges), len(prints)).astype(np.int32)
                full = np.flatnonzero(at[1:] > at[:-1])
                for i in np.array_split(full, max(1, len(prints) >> 18)):
                    if len(i):
                        lists = np.append(at[i], at[i[-1] + 1]) - at[i[0]]
                        part = slice(at[i[0]], at[i[-1] + 1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(i.astype(np.int64)), pa.ListArray.from_arrays(lists, prints[part].view(np.int64)),
                             pa.ListArray.from_arrays(lists, counts[part])], ["range", "prints", "counts"])

        for batch in batches:
            for runs in read_runs(batch, names):
                # Numbers of languages differ between tasks, their hashes don't.
                runs.languages = language_hashes(names)[runs.languages]
                for size, collected in enumerate(block, 1):
                    collected.append(runs.fingerprints(size)[1])
                words += len(runs.starts)
                if words >= BLOCK_WORDS:
                    yield from counted()
                    words = 0
        yield from counted()

    def frequent(group: pa.Table) -> pa.Table:
        prints, counts = [np.concatenate([c.flatten().to_numpy() for c in group[name].chunks]) for name in ("prints", "counts")]
        prints, counts = added_up(np.repeat(prints.view(np.uint64), counts))
        places = np.unique(prints[counts >= least] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return pa.table({"place": pa.array(places)})

    blocks = texts.mapInArrow(count, "range long, prints array<long>, counts array<int>")
    places = blocks.groupBy("range").applyInArrow(frequent, "place long")
    # 64 places to a number, so at most 2 ** (FILTER_BITS - 6) rows come back.
    marked = places.groupBy((F.col("place") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[marked["word"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return bits


def language_hashes(names: dict[str, int]) -> np.ndarray:
    """A hash of each language name, by its number."""
    return np.array([hash_of(name) for name in names], np.uint64)


def hash_of(name: str) -> int:
    h = 0
    for byte in name.encode("utf-8", "surrogatepass"):
        h = (h * 1_000_003 + byte + 1) % (1 << 31)
    return h


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Runs of 1 to ``longest`` words that occur at least ``least`` times in a language: ``lang``, ``phrase``, ``n``, ``size``.

    An empty phrase of size 0 holds the number of all words of a language.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    marked = spark.sparkContext.broadcast(frequent_bits(texts, longest, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        for batch in batches:
            # Each batch hands on its counts: Spark adds them up before the shuffle and spills if it has to.
            found: list[Counter] = []
            for runs in read_runs(batch, names):
                found += [Counter() for _ in range(len(names) - len(found))]
                count_marked(runs, marked.value, longest, names, found)
            for name, counter in zip(names, found):
                if counter:
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(counter)), pa.array(counter, pa.binary()).cast(pa.string()),
                                                      pa.array(counter.values(), pa.int64())], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counted.withColumn("size", size).where((F.col("n") >= least) | (F.col("size") == 0))


def count_marked(runs: Runs, bits: np.ndarray, longest: int, names: dict[str, int], found: list[Counter]) -> None:
    """Add the runs on marked bits to the counter of their language, and all words under an empty text.

    Runs are told apart by their words, which are numbered as texts: a run's number and the number of the next
    word make a longer run's.
    """
    languages = runs.languages.astype(np.int64)
    runs.languages = language_hashes(names)[languages]
    for language, n in enumerate(np.bincount(languages)):
        if n:
            found[language][b""] += int(n)
    data = runs.data.tobytes()
    words = [data[a:b] for a, b in zip(runs.starts.tolist(), runs.ends.tolist())]
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    before = languages
    for size in range(1, longest + 1):
        first, prints = runs.fingerprints(size)
        place = prints >> np.uint64(64 - FILTER_BITS)
        marked = (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        first = first[marked & (before[first] >= 0)]
        keys = before[first] << 32 | numbered[first + size - 1]
        _, example, run, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        before = np.full(len(words), -1)
        before[first] = run
        for at, language, n in zip(first[example].tolist(), languages[first[example]].tolist(), counts.tolist()):
            found[language][b" ".join(words[at: at + size])] += n


def part(phrase: str, start: Column | int, size: Column | int) -> Column:
    """``size`` words of ``phrase`` from word ``start`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of two or more words with the cut into two parts that scores least.

    The score is the share of the phrase in the mean count of its parts, in millionths.
    """
    counts = phrases.select("lang", "phrase", "n")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": part("phrase", 1, F.col("k")), "rest": part("phrase", F.col("k") + 1, F.col("size"))})
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = F.expr(f"cast({SCALE}BD * cast(a AS decimal(20)) div (cast(l AS decimal(20)) + r) AS long)")
    best = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(best).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that are mostly part of a longer one: at least ``percent`` of their occurrences lie in it."""
    longer = phrases.where("size > 2").select("lang", "size", "phrase", F.col("n").alias("longer"),
                                              F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner_size"))
    inner = longer.withColumn("start", F.explode(F.expr("sequence(1, size - inner_size + 1)")))
    inner = inner.groupBy("lang", part("phrase", F.col("start"), F.col("inner_size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    wide = [F.col(c).cast("decimal(20)") for c in ("longer", "n")]
    return inner.join(phrases.select("lang", "phrase", "n"), ["lang", "phrase"]).where(wide[0] * 100 >= wide[1] * percent).select("lang", "phrase")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, most: int = MOST_PHRASES,
                 percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``most`` best phrases of each language, from documents with ``text`` and ``lang``.

    A phrase has 2 to ``longest`` words, occurs at least ``least`` times and isn't mostly part of a longer one. ``a``,
    ``l``, ``r`` and ``n`` count the phrase, its two parts and all words of the language. Equal scores go by ``a``, then by
    the phrase.

    Null texts count as empty, and documents without a language form one of their own. Repeated documents count each
    time. Other columns don't matter, and without frequent phrases there are no rows.
    """
    phrases = store(phrase_counts(docs, longest, least), "phrase-counts")
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("n"))
    phrases = phrases.where("size > 0")
    kept = weakest_cuts(phrases).join(covered(phrases, percent), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each part of a language, so that no task sorts a whole language.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(read_table(spark, base, "documents"))
