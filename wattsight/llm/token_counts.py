"""Token counts of texts under a byte-level pair encoding, without the tokens themselves.

A text is cut into pieces (words with the space before them, runs of digits, signs or white space).
Each piece starts as one symbol per UTF-8 byte. The adjacent pair that the vocabulary merges first,
leftmost among equals, is merged again and again, so a piece has as many tokens as it has bytes,
less its merges. A heap holds the pairs by rank and a linked list the neighbours, so that a piece of
n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.tables import limit_batches
from wattsight.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
# Pieces whose counts a worker keeps, and their greatest length.
KNOWN_PIECES = 1_000_000
KNOWN_LENGTH = 64

# The split pattern of byte-level vocabularies, with the likeliest pieces first.
PIECES = r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The letter by which vocabulary files write each byte: itself if it is visible, else one from 256 up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class PairMerges(dict):
    """Tokens by piece, worked out when a piece is first met, by the merges of a vocabulary file's text.

    Files with other settings than plain byte-level pair merges are refused.
    """

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        model, split = settings["model"], settings["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not settings["normalizer"] and not settings["truncation"]
                 and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
                 and not any(t[k] for t in settings["added_tokens"] for k in ("single_word", "lstrip", "rstrip")))
        if not plain:
            raise ValueError("the vocabulary is not a plain byte-level pair encoding")
        # Symbols are numbers: bytes first, then each merged string.
        symbols = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[symbols[a], symbols[b]] = rank, symbols.setdefault(a + b, len(symbols))
        self.pieces = regex.compile(PIECES)
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def piece_tokens(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges."""
        symbols = list(piece.encode("utf-8", "surrogatepass"))
        n = tokens = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merge_of = self.merges.get
        heap = [(merge[0], at) for at, merge in enumerate(map(merge_of, zip(symbols, symbols[1:]))) if merge]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            right = after[at]
            # Symbols that have merged since the pair was pushed form another pair by now, or none.
            merge = merge_of((symbols[at], symbols[right])) if right < n else None
            if merge is None or merge[0] != rank:
                continue
            symbols[at], symbols[right] = merge[1], -1
            after[at] = following = after[right]
            tokens -= 1
            if following < n:
                before[following] = at
                if merge := merge_of((symbols[at], symbols[following])):
                    heappush(heap, (merge[0], at))
            if (left := before[at]) >= 0 and (merge := merge_of((symbols[left], symbols[at]))):
                heappush(heap, (merge[0], left))
        return tokens

    def __missing__(self, piece: str) -> int:
        n = self.piece_tokens(piece)
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string inside it is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces.findall(part))) for part in parts)


_LOADED: dict[int, PairMerges] = {}


def token_count(text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of ``text`` under the vocabulary in ``vocabulary_file``, a path on the driver.

    No tokens are added at the ends and nothing is cut off. Null and empty texts have 0.
    """
    spark = SparkSession.active()
    limit_batches(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(vocabulary.value)
        merges = _LOADED.get(key) or _LOADED.setdefault(key, PairMerges(vocabulary.value))
        for texts in batches:
            yield pd.Series([merges.count(t) if t else 0 for t in texts], dtype="int64")

    return counts(text)


def with_token_counts(docs: DataFrame, vocabulary_file: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to documents with a ``text``.

    A null text counts as empty. Columns of these names are replaced, others pass through, and every
    row is counted on its own, so repeated rows and ids change nothing.
    """
    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                                "n_tokens": token_count(F.col("text"), vocabulary_file)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document under the vocabulary in the folder ``TOKENIZER_DIR``."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return with_token_counts(docs, vocabulary_file).drop("text")
