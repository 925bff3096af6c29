"""Phrase mining against a plain recount of all word sequences."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, n int, rank string, key string"


def brute(rows, least, top, longest=4):
    count, words = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            held = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(held)
            for size in range(1, longest + 1):
                for i in range(len(held) - size + 1):
                    count[lang or "und", tuple(held[i : i + size])] += 1
    frequent = {k: n for k, n in count.items() if len(k[1]) > 1 and n >= least}
    covered = set()
    for (lang, phrase), n in frequent.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                part = lang, phrase[i : i + size]
                if 100 * n >= 80 * count[part]:
                    covered.add(part)
    out = {}
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in covered:
            cuts = [(count[lang, phrase[:k]], count[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2000000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return [
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, repeated words, two languages and none, blanks of all kinds, null and empty texts."""
    rng = random.Random(3)
    words = ["of", "the", "New", "YORK", "san", "Ünal", "x", "a-b", "(c)", "été", "z\x00"]
    phrases = ["New York City Hall", "in the end", "ha ha ha ha ha", "Ünal été"]
    out = []
    for i in range(240):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\r\n"]) for p in parts)
        out.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return [*out, ("", "en"), (None, None), (" .\n", "fr"), out[0], out[0]]


def table(spark, rows):
    return spark.createDataFrame([(i // 2, text, lang, 1, "r", "k") for i, (text, lang) in enumerate(rows)], SCHEMA)


def found(docs, **options):
    return sorted(tuple(r) for r in collocations.collocations(docs, **options).collect())


@pytest.mark.parametrize("least,top", [(5, 2000), (12, 7)])
def test_phrases_equal_a_recount(spark, rows, least, top):
    expected = sorted(brute(rows, least, top))
    assert len(expected) > 10
    assert found(table(spark, rows), least=least, top=top) == expected


def test_phrases_beyond_the_ranked_ones_count_too(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "HEAD", 6)
    assert found(table(spark, rows), least=5) == sorted(brute(rows, 5, 2000))


@pytest.mark.parametrize("overlap", [0, 1, 3])
def test_long_texts_are_cut_between_words(monkeypatch, overlap):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 40)
    rng = random.Random(4)
    words = ["".join(rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 90]))) for _ in range(400)]
    text = "".join(w + " " * rng.choice([1, 1, 1, 2, 150]) for w in words)
    seen, blocks = [], 0
    for _, data, _ in collocations._blocks(pa.array([text]), overlap):
        own = data.tobytes().decode().split()
        seen += [own[i : i + overlap + 1] for i in range(len(own) - overlap)]
        blocks += 1
    assert blocks > 20
    assert seen == [words[i : i + overlap + 1] for i in range(len(words) - overlap)]


def test_pair_counts_are_exact():
    rng = np.random.default_rng(2)
    left, right = (np.minimum(rng.geometric(0.002, 3_000_000), collocations.HEAD) - 1 for _ in range(2))
    pairs = collocations.PairCounts()
    for a in range(0, len(left), 700_000):
        pairs.add(left[a : a + 700_000], right[a : a + 700_000])
    a, b, n = pairs.take()
    codes, expected = np.unique(left * collocations.HEAD + right, return_counts=True)
    order = np.argsort(a * collocations.HEAD + b)
    assert np.array_equal((a * collocations.HEAD + b)[order], codes) and np.array_equal(n[order], expected)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_reads_the_documents(spark, rows, scratch):
    table(spark, rows * 8).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(tuple(r) for r in collocations.phrase_report(spark, scratch).collect()) == sorted(brute(rows * 8, 30, 2000))
