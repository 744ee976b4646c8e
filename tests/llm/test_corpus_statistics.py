"""Token counts, importance resampling and phrases, against plain computations over rows made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattsight.llm import importance, phrases, token_counts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Made-up texts with odd characters, special strings, runs of white space and very long pieces.
ODD_TEXTS = [None, "", " ", "\n\n  \t x", "it's WE'LL don't 'S", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "É é ß 漢字 🙂🙂 é",
             "x" * 30_000, "ab" * 10_000, "1234567 12,5 ...!?", "   z\x00\x1f", "no  double  space "]


def texts(n, seed=1, length=60):
    """Made-up texts of few words, so that phrases repeat."""
    random = np.random.default_rng(seed)
    vocabulary = ["the", "cat", "Sat", "on", "a", "mat,", "and", "élan", "ÉLAN", "ran.", "x1", "to", "be\n", "or", "not"]
    chance = np.arange(len(vocabulary), 0, -1) / sum(range(len(vocabulary) + 1))
    return [" ".join(random.choice(vocabulary, random.integers(0, length), p=chance)) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, token_counts.VOCABULARY)


def test_tokens_equal_those_of_the_tokenizer(spark, vocabulary_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary_file)
    rows = [(i % 7, t, "kept") for i, t in enumerate(ODD_TEXTS + texts(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = token_counts.with_token_counts(docs, vocabulary_file, 40)
    assert out.columns == ["doc_id", "text", "n_tokens", "n_bytes", "over_limit"]
    for row in out.collect():
        text = row["text"] or ""
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (expected, len(text.encode()), expected > 40)
    assert token_counts.with_token_counts(docs.limit(0), vocabulary_file).isEmpty()


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.PairMerges('{"model": {"type": "WordPiece"}, "pre_tokenizer": null, "normalizer": null, "truncation": null, "added_tokens": []}')


def expected_draw(rows, target, longest, least_words, percent):
    def features(text):
        found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(found[i: i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]

    docs = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for d in docs for b in d[2]), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + importance.BUCKETS, t.total() + importance.BUCKETS
    out = []
    for i, n, buckets in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        share = (int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        out.append([n, i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
    fit = sorted((r for r in out if r[0] >= least_words), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    for rank, row in enumerate(fit[: percent * len(fit) // 100], 1):
        row[5] = rank
    return Counter(tuple(r[1:]) for r in out)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_plain_computation(spark, longest):
    # Repeated rows and rows without id tie in their scores.
    rows = list(enumerate(texts(150))) + [(500, "the cat sat on the mat and ran")] * 40 + [(None, "to be or not to be")] * 30 + [(600, None), (601, ""), (-5, texts(1)[0])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, score int")
    target = spark.createDataFrame([("the cat ran",), (None,), ("a mat",)], "text string")
    for percent in (0, 30, 55, 100):
        out = importance.with_importance(docs, target, percent=percent, least_words=5, longest=longest)
        assert out.columns == ["doc_id", "text", "kept", "n_features", "weight", "score", "rank"]
        got = Counter(tuple(r) for r in out.drop("text", "kept").collect())
        assert got == expected_draw(rows, ["the cat ran", None, "a mat"], longest, 5, percent)


def test_draw_from_empty_tables(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts(30))], "doc_id long, text string")
    assert importance.with_importance(docs.limit(0), docs).isEmpty()
    assert importance.with_importance(docs, docs.limit(0), least_words=0).where("rank IS NOT NULL").count() == 3


def expected_phrases(rows, least, most, percent):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(zip(*[found[i:] for i in range(n)]))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i: i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= percent * a for b in inside):
                continue
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rows = [(["en", "fr", None, "und"][i % 4], t) for i, t in enumerate(texts(300))]
    rows += [("en", None), ("en", ""), ("fr", "  \t"), ("xx", "one two"), ("en", "New York City! " * 40), ("en", "new\tyork city, new  york,")]
    docs = spark.createDataFrame([(t, lang, 5, "x") for lang, t in rows], "text string, lang string, n int, phrase string")
    for least, most in ((4, 1000), (30, 7)):
        got = phrases.collocations(docs, least=least, most=most)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in got.collect()) == expected_phrases(rows, least, most, phrases.COVERED_PERCENT)
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_marked_bits_never_change_a_count(spark):
    docs = spark.createDataFrame([(t, "en") for t in texts(100)], "text string, lang string")
    batch = docs.toArrow().combine_chunks().to_batches()[0]
    everything = np.full(1 << (phrases.FILTER_BITS - 6), 2 ** 64 - 1, np.uint64)
    names, found = {}, [Counter()]
    for runs in phrases.read_runs(batch, names):
        phrases.count_marked(runs, everything, 4, names, found)
    exact = {r["phrase"]: r["n"] for r in phrases.phrase_counts(docs, least=10).collect()}
    assert exact == {p.decode(): n for p, n in found[0].items() if n >= 10}


def test_long_texts_are_cut_between_pieces(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(phrases, "SEGMENT_BYTES", 50)
    rows = ["aa bb cc. " * 30, "dd " * 100, "", "ee, ff"]
    batch = pa.record_batch({"text": rows, "lang": ["en", "fr", "en", "en"]})
    names, seen = {}, Counter()
    for runs in phrases.read_runs(batch, names):
        first, _ = runs.fingerprints(3)
        data = runs.data.tobytes()
        seen.update((int(runs.languages[i]), data[runs.starts[i]: runs.ends[i + 2]]) for i in first)
    assert seen == {(0, b"aa bb cc"): 30, (1, b"dd dd dd"): 98}
