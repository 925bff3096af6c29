"""Mixing sources: shares, limits and the order of reading."""

import random
import re

import pytest

from ridgeline.llm import curriculum

SCHEMA = "doc_id bigint, source string, text string, size int, target string, section string, weight string"


def water_fill(sizes, weights, passes):
    """Share the sum of ``sizes`` by weight; what passes a source's limit goes to the others, until none is above."""
    full, total = {}, sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        rest = total - sum(full.values())
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: passes * sizes[s] for s in free if share[s] > passes * sizes[s]}
        if not above:
            return full | share
        full |= above


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a source with a third of all, tiny ones, one without words, a null source, odd blanks, repeated rows."""
    rng = random.Random(7)
    out = []
    for i in range(1500):
        source = "web" if i % 3 == 0 else rng.choice(["a", "B", "é", "tiny", None, "books", "code"]) if i % 50 else "less"
        if source == "tiny" and i % 20:
            source = "books"
        out.append((i, source, "".join(rng.choice(["w", "ü ", "\t", "x\n", " "]) for _ in range(rng.randint(0, 60)))))
    return [*out, (5000, "void", ""), (5001, "void", None), (None, "web", "a b"), out[7], out[7], (9999, "code", "word " * 5000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "t", "s", "w") for r in rows], SCHEMA)


def test_shares_and_limits(spark, docs, rows):
    sized = docs.select("doc_id", "source", curriculum.count_words("text").alias("size"), "weight")
    found = curriculum.schedule_documents(sized).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    key = lambda r: str(tuple(r))
    assert sorted([(r.doc_id, r.source, r.size) for r in found], key=key) == sorted([(i, s, words(t)) for i, s, t in rows], key=key)
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + words(text)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = water_fill(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    assert any(targets[s] == 3 * sizes[s] > 0 for s in sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(x.words for x in r.readings)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)

    again = curriculum.schedule_documents(sized.repartition(7, "size")).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_reading_follows_the_schedules(spark, docs):
    """Until any time, a source's words read are the integral of its weights, up to one document."""
    schedules = (((0, 0), (1, 2)), ((0, 3), (0.25, 0), (0.5, 0), (1, 1)))
    rising = lambda t: t * t
    dipping = lambda t: (3 * t - 6 * t * t if t < 0.25 else 0.375 if t < 0.5 else 0.375 + (t - 0.5) ** 2) / 0.625
    plain = docs.filter("source in ('books', 'web') and doc_id < 5000")
    read = curriculum.training_order(plain, schedules).collect()
    assert [r.position for r in read] == sorted(r.position for r in read)
    for source, demand in (("books", rising), ("web", dipping)):
        own = [r for r in read if r.source == source]
        total, done = sum(r.words for r in own), 0
        for r in own:
            assert demand(r.position) * total == pytest.approx(done, abs=1)
            done += r.words


def test_no_documents_and_no_words(spark, docs):
    assert curriculum.schedule_documents(docs.limit(0)).count() == 0
    found = curriculum.schedule_documents(docs.filter("source = 'void'").withColumn("size", curriculum.count_words("text"))).collect()
    assert [(r.taken, r.target, r.readings) for r in found] == [(0, 0.0, [])] * 2
    with pytest.raises(ValueError):
        curriculum.source_targets(docs, [[(0, 1), (0.9, 1)]])
