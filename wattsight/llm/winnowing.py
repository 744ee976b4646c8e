"""Fingerprints of texts by winnowing.

All runs of ``GRAM`` characters are hashed, and of every ``WINDOW`` neighbouring hashes the smallest
is kept, the rightmost of equal ones. Two texts that share a passage of ``GRAM + WINDOW - 1``
characters therefore share a hash, and the positions kept with the hashes tell where. Texts of less
than two such passages also keep hashes of shorter runs, so that half of such a text is enough to
share a hash with another one of about its length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.tables import limit_batches
from wattsight.llm.words import BASE, INVERSE, powers

GRAM = 40
WINDOW = 61
PLACES = 2 ** 24
FINGERPRINT = "hashes array<long>, positions array<int>"


def gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of ``gram`` numbers in ``points``.

    Differences of prefix sums of ``points[i] * BASE^i`` are polynomial hashes times a power of
    ``BASE``, which the inverse power takes away.
    """
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(points * powers(BASE, len(points)), dtype=np.uint64)])
    h = (prefix[gram:] - prefix[:-gram]) * powers(INVERSE, len(points) - gram + 1)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def window_minima(h: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest, then rightmost, hash of every ``window`` neighbours, without repeats.

    Hashes are compared by their leading bits. The others make room for the position, counted
    down, so that one minimum gives both; texts too long for that are taken in overlapping parts.
    """
    if len(h) > PLACES:
        starts = range(0, len(h) - window + 1, PLACES - window + 1)
        return np.unique(np.concatenate([start + window_minima(h[start: start + PLACES], window) for start in starts]))
    least = (h & ~np.uint64(PLACES - 1)) | np.arange(PLACES - 1, PLACES - 1 - len(h), -1, dtype=np.uint64)
    window, span = min(window, len(h)), 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = PLACES - 1 - (least & np.uint64(PLACES - 1)).astype(np.int64)
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of ``text`` and their positions, those of long runs first.

    Short texts take runs and windows of the largest power of two up to a quarter of their length, too.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    passage, short, kept = gram + window - 1, 1 << max(0, len(points).bit_length() - 3), []
    for run, neighbours, wanted in ((gram, window, len(points) >= passage), (short, short, len(points) < 2 * passage)):
        if wanted:
            h = gram_hashes(points, run)
            at = window_minima(h, neighbours)
            kept.append((h[at].view(np.int64), at))
    return np.concatenate([h for h, _ in kept]), np.concatenate([at for _, at in kept])


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Fingerprint of ``text``: the kept ``hashes`` and their ``positions``.

    Equal texts have equal fingerprints. A null or empty text has none of either.
    """
    limit_batches(SparkSession.active())

    # A plain series function: Spark evaluates several of these in one Python worker.
    @F.pandas_udf(FINGERPRINT)
    def fingerprints(texts: pd.Series) -> pd.DataFrame:
        kept = [winnow(t, gram, window) if t else ([], []) for t in texts]
        return pd.DataFrame({"hashes": [h for h, _ in kept], "positions": [p for _, p in kept]})

    return fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes of two fingerprints among all their hashes; 1 for two empty ones."""
    union = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / union)


def as_string(a: Column) -> Column:
    """A fingerprint as text: its hashes in order, 16 hexadecimal digits each."""
    return F.array_join(F.transform(a["hashes"], lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
