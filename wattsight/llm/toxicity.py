"""Toxicity of texts by a small bidirectional recurrent network.

A text is read word by word in overlapping windows. Each word enters as a vector of its own and
one of its character 4-grams, both found by hashing; their first components say how much likelier
the word or gram is in toxic texts. A gated recurrent unit runs over the window in both
directions, attention pools its states, and the likeliest window gives the score of the text.

The network is fitted on the driver to a bounded sample of labelled texts. Scoring runs in Spark
tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.tables import limit_batches
from wattsight.llm.words import BASE, SplitTexts
from wattsight.sources.tables import read_table

SAMPLE_PER_CLASS = 1_500
THRESHOLD = 0.7
SLOT_BITS = 16
UNITS = 8
STEPS = 32
STRIDE = 16
WORD_INPUTS = 3
CHAR_INPUTS = 2
CHUNK_BYTES = 1_000_000
EPOCHS = 6
LEAST_STEPS = 150
FOLDS = 5
BATCH = 256
RATE = 0.02


def slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(BASE)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Words:
    """Words of several texts as hashed slots: one per word, and those of its character 4-grams."""

    def __init__(self, texts: list[str]):
        split = SplitTexts(texts)
        numbers, starts, ends = split.data.astype(np.uint64), split.starts, split.ends
        self.offsets, self.words = split.offsets, slots(split.hashes)
        # Grams of a word start at the space before it; those of short words reach into the spaces behind.
        grams = numbers[:-3] | numbers[1:-2] << np.uint64(8) | numbers[2:-1] << np.uint64(16) | numbers[3:] << np.uint64(24)
        self.grams = slots(grams)
        self.first, self.last = starts - 1, np.maximum(ends - 2, starts)

    def __len__(self) -> int:
        return len(self.words)

    def gram_means(self, table: np.ndarray) -> np.ndarray:
        """Mean of the rows of ``table`` over the grams of each word."""
        sums = np.vstack([np.zeros((1, table.shape[1])), np.cumsum(table[self.grams], axis=0, dtype=np.float64)])
        return ((sums[self.last] - sums[self.first]) / (self.last - self.first)[:, None]).astype(np.float32)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows, -1 beyond the end of a short text, and the text of each window."""
        starts, texts = [], []
        for text, (a, b) in enumerate(zip(self.offsets[:-1], self.offsets[1:])):
            if b > a:
                begin = np.append(np.arange(a, b - STEPS, STRIDE), max(a, b - STEPS))
                starts.append(begin)
                texts.append(np.full(len(begin), text))
        if not starts:
            return np.zeros((0, STEPS), np.int64), np.zeros(0, np.int64)
        texts = np.concatenate(texts)
        places = np.concatenate(starts)[:, None] + np.arange(STEPS)
        return np.where(places < self.offsets[texts + 1][:, None], places, -1), texts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent units, attention over their states, and one output."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        n, u = WORD_INPUTS + CHAR_INPUTS, UNITS
        self.word_table = np.zeros((2 ** SLOT_BITS, WORD_INPUTS), np.float32)
        self.char_table = np.zeros((2 ** SLOT_BITS, CHAR_INPUTS), np.float32)
        self.word_table[:, 1:] = 0.3 * random.standard_normal((2 ** SLOT_BITS, WORD_INPUTS - 1))
        self.weights = {
            "into": 0.4 * random.standard_normal((2, n, 3 * u)), "bias": np.zeros((2, 3 * u)),
            "back": 0.3 * random.standard_normal((2, u, 3 * u)),
            "look": 0.3 * random.standard_normal(2 * u), "out": 0.3 * random.standard_normal(2 * u), "base": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.fitted = False

    def inputs(self, words: Words) -> np.ndarray:
        """One row per word, and a row of zeros at the end for places beyond a text."""
        rows = np.hstack([self.word_table[words.words], words.gram_means(self.char_table)])
        return np.vstack([rows, np.zeros((1, rows.shape[1]), np.float32)])

    def forward(self, rows: np.ndarray, places: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Output before the sigmoid for each window; ``keep`` the steps for training."""
        w, u, n = self.weights, UNITS, len(places)
        states, steps = np.zeros((STEPS, n, 2 * u), np.float32), [[], []]
        for way in (0, 1):
            gates = rows @ w["into"][way] + w["bias"][way]
            h = np.zeros((n, u), np.float32)
            for t in range(STEPS) if way == 0 else range(STEPS - 1, -1, -1):
                x, back = gates[places[:, t]], h @ w["back"][way]
                zr = sigmoid(x[:, : 2 * u] + back[:, : 2 * u])
                z, r = zr[:, :u], zr[:, u:]
                new = np.tanh(x[:, 2 * u:] + r * back[:, 2 * u:])
                if keep:
                    steps[way].append((t, h, z, r, new, back[:, 2 * u:]))
                h = new + z * (h - new)
                states[t, :, way * u: (way + 1) * u] = h
        look = np.where(places.T >= 0, states @ w["look"], -1e9)
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnu->nu", share, states)
        return pooled @ w["out"] + w["base"], {"states": states, "steps": steps, "share": share, "pooled": pooled}

    def gradients(self, rows: np.ndarray, places: np.ndarray, labels: np.ndarray) -> dict:
        """Gradient of the mean log loss by every weight."""
        w, u = self.weights, UNITS
        out, kept = self.forward(rows, places, keep=True)
        error = ((sigmoid(out) - labels) / len(labels)).astype(np.float32)
        states, share = kept["states"], kept["share"]
        d = {k: np.zeros_like(v) for k, v in w.items()}
        d["out"], d["base"][0] = kept["pooled"].T @ error, error.sum()
        d_pooled = error[:, None] * w["out"]
        d_share = np.einsum("nu,tnu->tn", d_pooled, states)
        d_look = share * (d_share - (share * d_share).sum(axis=0))
        d["look"] = np.einsum("tn,tnu->u", d_look, states)
        d_states = share[:, :, None] * d_pooled + d_look[:, :, None] * w["look"]
        for way in (0, 1):
            d_h = np.zeros((len(places), u), np.float32)
            for t, h, z, r, new, back in reversed(kept["steps"][way]):
                d_h = d_h + d_states[t, :, way * u: (way + 1) * u]
                d_new = d_h * (1 - z) * (1 - new ** 2)
                d_gates = np.hstack([d_h * (h - new) * z * (1 - z), d_new * back * r * (1 - r), d_new])
                d_back = np.hstack([d_gates[:, : 2 * u], d_new * r])
                d["into"][way] += rows[places[:, t]].T @ d_gates
                d["bias"][way] += d_gates.sum(axis=0)
                d["back"][way] += h.T @ d_back
                d_h = d_h * z + d_back @ w["back"][way].T
        return d

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 1) -> Network:
        """Fit to ``texts`` with ``labels`` 0 or 1. Without texts of both kinds, all scores stay 0.5.

        While the recurrent part is fitted, each text is read with log odds from the other folds,
        as a new text would be.
        """
        toxic = labels == 1
        if toxic.all() or not toxic.any():
            return self
        random, fold = np.random.default_rng(seed), np.arange(len(texts)) // 2 % FOLDS
        uses = np.zeros((2, FOLDS, 2, 2 ** SLOT_BITS), np.float32)  # by words or grams, fold and label
        sizes = np.zeros((FOLDS, 2))
        for text, f, label in zip(texts, fold, toxic.astype(int)):
            words = Words([text])
            sizes[f, label] += 1
            for kind, used in enumerate((words.words, words.grams)):
                uses[kind, f, label, np.unique(used)] += 1

        inputs, present, wanted = [], [], []
        for f in range(FOLDS):
            self.set_odds(uses.sum(axis=1) - uses[:, f], sizes.sum(axis=0) - sizes[f])
            for i in np.flatnonzero(fold == f):
                words = Words([texts[i]])
                rows, places = self.inputs(words), words.windows()[0]
                # A toxic text shows in its most suspicious window; all windows of a clean text are clean.
                ranked = np.argsort(-(rows[:, 0] + 2 * rows[:, WORD_INPUTS])[places].max(axis=1, initial=-99), kind="stable")
                chosen = places[ranked[:1] if toxic[i] else np.concatenate([ranked[:2], random.choice(ranked, min(2, len(ranked)), False)])]
                inputs.append(rows[chosen])
                present.append(chosen >= 0)
                wanted.append(np.full(len(chosen), toxic[i], np.float32))
        inputs, present, wanted = (np.concatenate(x) for x in (inputs, present, wanted))
        self.set_odds(uses.sum(axis=1), sizes.sum(axis=0))

        moments, step = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}, 0
        order = np.arange(len(wanted))
        for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // max(1, len(wanted)))):
            random.shuffle(order)
            for start in range(0, len(order), BATCH):
                part = order[start: start + BATCH]
                rows = np.vstack([inputs[part].reshape(-1, inputs.shape[2]), np.zeros((1, inputs.shape[2]), np.float32)])
                places = np.where(present[part], np.arange(len(rows) - 1).reshape(-1, STEPS), -1)
                step += 1
                for k, g in self.gradients(rows, places, wanted[part]).items():
                    mean, square = moments[k]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    self.weights[k] -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        self.fitted = True
        return self

    def set_odds(self, uses: np.ndarray, sizes: np.ndarray) -> None:
        """Set how much likelier a slot is used in a toxic text than in a clean one, as a logarithm."""
        share = (uses + 0.5) / (sizes[:, None] + 1)
        odds = np.where(uses.sum(axis=1) > 0, np.log(share[:, 1] / share[:, 0]), 0)
        self.word_table[:, 0] = odds[0]
        self.char_table[:] = np.stack([odds[1], np.maximum(odds[1], 0)], axis=1)

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of each text: that of its most toxic window; of a text without words, that of no input."""
        if not self.fitted:
            return np.full(len(texts), 0.5)
        words = Words(texts)
        places, owner = words.windows()
        scores = np.zeros(len(texts))
        if len(places):
            np.maximum.at(scores, owner, sigmoid(self.forward(self.inputs(words), places)[0]).astype(float))
        return np.clip(scores, 0, 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network:
    """Fit a network to at most ``per_class`` toxic and as many clean texts of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null are left out. The sample is the same on each run.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64(F.lit("toxicity"), "doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == kind).orderBy(*order).limit(per_class) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    sample = sample.where(F.col("text").isNotNull()).toPandas().sort_values(["doc_id", "text", "toxic"])
    return Network().fit(sample["text"].tolist(), sample["toxic"].to_numpy())


def chunks(texts: pd.Series) -> Iterator[slice]:
    """Runs of rows with about ``CHUNK_BYTES`` characters each."""
    size = texts.str.len().fillna(0).cumsum().to_numpy() // CHUNK_BYTES
    edges = np.flatnonzero(np.diff(size, prepend=-1, append=np.inf))
    return (slice(a, b) for a, b in zip(edges[:-1], edges[1:]))


def with_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, from the whole of ``text``. Null and empty texts score 0."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("")
            yield pd.Series(np.concatenate([shared.value.score(texts.iloc[part].tolist()) for part in chunks(texts)] or [[]]))

    return docs.withColumn("score", score("text"))


def learnable(doc_id: str = "doc_id"):
    """Two thirds of all documents, whose labels may be learnt from; the others are held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of two thirds of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    network = fit_toxicity(docs, read_table(spark, base, "labels").where(learnable()))
    return with_toxicity(docs, network).select(
        "doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
