"""The corpus operators on small made-up documents, against plain Python versions."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from ridgeline.llm import (
    credentials,
    decontamination,
    fingerprints,
    host_trust,
    licenses,
    line_dedup,
    packing,
    quality,
    similarity_join,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, n int, keys string, node string, hits string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near and exact copies, shared lines, an empty and a null text, repeated ids and rows, a long text."""
    rng = random.Random(5)
    base = [sentence(rng, 120) for _ in range(6)]
    texts = list(base)
    for text in base[:3]:
        for changed in (1, 2, 3, 6, 12):
            words = text.split()
            for i in rng.sample(range(len(words)), changed):
                words[i] = "Changed" + str(i)
            texts.append(" ".join(words))
    texts += [base[0], base[0].upper(), "short", "SHORT", "one two three four", "", None, " \n\t ", "é" * 9 + " ü", sentence(rng, 6000)]
    texts += [f"{sentence(rng, 8)}\nA line that many hold\n tiny \n{sentence(rng, 5)}\na LINE that many hold \r" for _ in range(12)]
    out = [(i * 3 % 101, text) for i, text in enumerate(texts)]
    return [*out, out[4], (out[5][0], "another text under a repeated id"), (None, base[1]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 1, "k", "n", "h") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(got, expected):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_line_dedup(docs, rows, empty):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    place = lambda i: line_dedup.NO_ID if i is None else i
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), line_dedup.NO_ID), place(i))
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == place(i)]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    for batches, fanout in ((1, 2), (5, 2)):
        found = line_dedup.drop_repeated_lines(docs, batches, fanout)
        same(found.select("doc_id", "n_lines", "n_dropped", "text").collect(), expected)
    assert set(docs.columns) < set(found.columns)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    lowest = {}
    for g, (i, _) in zip(group, rows):
        if i is not None:
            lowest[g] = min(lowest.get(g, i), i)
    expected = [(i, len(s), lowest.get(g) if s else i) for g, s, (i, _) in zip(group, sets, rows)]
    found = similarity_join.near_duplicates(docs)
    same(found.select("doc_id", "n_shingles", "component_id").collect(), expected)
    kept = similarity_join.one_per_group(docs)
    assert kept.columns == docs.columns
    with_words = {g for g, s in zip(group, sets) if s}
    assert kept.count() == len(with_words) + sum(not s for s in sets)
    assert similarity_join.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(8)
    words = sentence(rng, 100).split()
    near = [(i, " ".join([*words[:i], f"x{i}", *words[i + 1 :]])) for i in range(60)]
    monkeypatch.setattr(similarity_join, "GROUP_SETS", 20)
    found = similarity_join.near_duplicates(spark.createDataFrame(near, "doc_id bigint, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_decontamination(spark, docs, rows, empty):
    items = [(1, rows[0][1][30:200]), (10, rows[1][1]), (2, "one TWO three, four"), (3, ""), (4, None), (None, rows[2][1]), (1, rows[0][1][30:200])]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(i)
    expected = []
    for i, text in rows:
        w, hit, named = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    named |= windows[tuple(w[k : k + n])]
        expected.append((i, len(w), len(hit), sorted(str(x) for x in named if x is not None)))
    for block in (decontamination.BLOCK_WINDOWS, 50):
        found = decontamination.find_benchmark(docs, bench, block).collect()
        same([(r.doc_id, r.hits.n_words, sum(s.end - s.first for s in r.hits.spans), list(r.hits["items"])) for r in found], expected)
    assert decontamination.remove_benchmark(docs, bench).count() == sum(not e[2] for e in expected)
    cut = decontamination.remove_benchmark(docs, bench, spans_only=True)
    assert cut.count() == len(rows) and cut.filter(cut.text.contains("one two three")).count() == 0
    assert decontamination.find_benchmark(empty, bench).count() == 0
    assert decontamination.remove_benchmark(docs, empty.selectExpr("doc_id AS item_id", "text")).count() == len(rows)


def test_packing_is_an_exact_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    vocabulary = packing.Vocabulary.read(folder)
    special = docs.limit(1).selectExpr("1000L AS doc_id", "'a <|endoftext|> b' AS text")
    both = docs.select("doc_id", "text").union(special)
    texts = [*rows, (1000, "a <|endoftext|> b")]
    expected = [[*exact.encode(text or "", add_special_tokens=False).ids, 1] for _, text in texts]
    for shard in (packing.SHARD_TOKENS, 3000):
        pieces = packing.pack_documents(both, vocabulary, size=256, shard_tokens=shard, partition_tokens=shard).collect()
        assert sum(p.length for p in pieces) == sum(map(len, expected))
        alone = {i: ids for (i, _), ids in zip(texts, expected) if sum(i == j for j, _ in texts) == 1}
        for p in pieces:
            assert len(p.ids) == p.length <= 256 and p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p.ids))
            if p.doc_id in alone:
                assert list(p.ids) == alone[p.doc_id][p.start : p.start + p.length] and p.doc_tokens == len(alone[p.doc_id])
        ends = {}
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert p.offset == ends.get(p.sequence_id, 0)
            ends[p.sequence_id] = p.offset + p.length
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_packing_finds_neighbours_in_the_whole_corpus(spark):
    """Made-up pairs share most words, but each text also has a rare word of its own; a shard holds few of the texts."""
    rng = random.Random(4)
    texts = []
    for i in range(60):
        words = sentence(rng, 40)
        texts += [(i, f"{words} {rng.choice('αβγδεζηθ')}{i}"), (i + 60, f"{words} {rng.choice('жзийклмн')}{i}")]
    rng.shuffle(texts)
    vocabulary = packing.Vocabulary.read(os.environ["TOKENIZER_DIR"])
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    pieces = packing.pack_documents(frame, vocabulary, size=2048, shard_tokens=4000, partition_tokens=50000, seed_every=1).collect()
    sequences = {p.doc_id: p.sequence_id for p in pieces}
    assert len(set(sequences.values())) > 5
    assert sum(sequences[i] == sequences[i + 60] for i in range(60)) >= 50


def test_every_seed_gets_its_best_neighbour(spark):
    """Against BM25 scores of all pairs, whatever the number of shards."""
    rng = random.Random(9)
    texts = {i: sentence(rng, rng.randint(5, 60)) for i in range(0, 400, 2)}
    texts |= {i + 1: " ".join(rng.sample(texts[i].split(), 5)) + sentence(rng, 10) for i in range(0, 400, 2)}
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*exact.encode(text, add_special_tokens=False).ids, 1]) for i, text in texts.items()}
    df = np.bincount(np.concatenate([np.unique(x) for x in ids.values()]), minlength=65536)
    idf = np.log1p((len(ids) - df + 0.5) / (df + 0.5))
    mean = sum(map(len, ids.values())) / len(ids)
    weights = np.zeros((len(ids), 65536))
    for i, own in ids.items():
        counts = np.bincount(own, minlength=65536)
        weights[i] = idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * len(own) / mean))
    tokens = spark.createDataFrame([(i, own.astype("<u2").tobytes(), len(own)) for i, own in ids.items()], "row bigint, ids binary, n bigint")
    sent = spark.sparkContext.broadcast(idf)
    for shards in (1, 9):
        hits = packing.seed_hits(tokens, tokens.filter("row % 20 = 0"), shards, sent, mean).collect()
        assert sorted(h.row for h in hits if h.n) == sorted(ids)
        for seed in range(0, 400, 20):
            scores = weights[:, np.argsort(-weights[seed], kind="stable")[: packing.QUERY_TERMS]].sum(axis=1)
            scores[seed] = 0
            assert max(h.score for h in hits if h.seed == seed and h.n is None) == pytest.approx(scores.max(), rel=1e-4)


def test_packing_takes_very_long_runs_of_blanks(spark):
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_000_000
    vocabulary = packing.Vocabulary.read(os.environ["TOKENIZER_DIR"])
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), vocabulary, with_ids=False).collect()
    assert sum(p.length for p in pieces) == pieces[0].doc_tokens > 100


def test_fingerprints(docs, rows, empty):
    found = fingerprints.fingerprint_documents(docs).collect()
    order = sorted(((fingerprints.NO_ID if i is None else i, (text or "")) for i, text in rows), key=lambda r: (r[0], r[1].encode()))
    changed = [fingerprints.with_next_tail(text, order[(k + 1) % len(order)][1]) for k, (_, text) in enumerate(order)]
    same([(r.n_chars, r.edited_sha256) for r in found], [(len(text), hashlib.sha256(c.encode()).hexdigest()) for (_, text), c in zip(order, changed)])
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_winnowing_guarantee():
    rng = random.Random(2)
    shared = sentence(rng, 60)[: fingerprints.GRAM + fingerprints.WINDOW - 1]
    for _ in range(20):
        a, b = (sentence(rng, 30) + shared + sentence(rng, 30) for _ in range(2))
        common = {v >> 32 for v in fingerprints.winnow(a).tolist()} & {v >> 32 for v in fingerprints.winnow(b).tolist()}
        assert common
    repeated = fingerprints.winnow("a" * 500)
    assert len({v >> 32 for v in repeated.tolist()}) == 1 and (repeated & 0xFFFFFFFF).tolist()[0] == fingerprints.WINDOW - 1


def test_short_texts_stay_like_their_edited_text():
    rng = random.Random(6)
    for n in range(24, 200):
        text, following = (sentence(rng, 100)[:n] for _ in range(2))
        own = fingerprints.winnow(text)
        assert fingerprints.likeness(own, fingerprints.winnow(fingerprints.with_next_tail(text, following))) > 0
        stored, place = base64.b64decode(fingerprints.as_text(own)), 0
        for k, value in enumerate(own.tolist()):
            place += stored[5 * k + 4]
            assert (int.from_bytes(stored[5 * k : 5 * k + 4]), place) == (value >> 32, value & 0xFFFFFFFF)


def labelled(spark, good, bad, column):
    rng = random.Random(3)
    texts = [(i, bad(rng) if i % 4 == 0 else good(rng), int(i % 4 == 0)) for i in range(900)]
    frame = spark.createDataFrame(texts, f"doc_id bigint, text string, {column} int").cache()
    return frame.select("doc_id", "text"), frame.select("doc_id", column)


def test_toxicity_learns_pairs(spark, empty):
    """Neither word is toxic alone, only both together; the words are made up."""
    clean = lambda rng: sentence(rng, 20) + rng.choice([" zork", " blim", "", ""])
    docs, labels = labelled(spark, clean, lambda rng: f"zork {sentence(rng, 20)} blim", "toxic")
    model = toxicity.train(docs, labels)
    scored = docs.join(labels, "doc_id").filter(toxicity.held_out()).withColumn("score", toxicity.toxicity(model)).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in scored) > 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert all(0 <= r.s <= 1 for r in odd.select(toxicity.toxicity(model).alias("s")).collect())
    assert toxicity.remove_toxic(empty, labels).count() == 0
    assert toxicity.remove_toxic(odd, labels.limit(0)).count() == 2


def test_toxicity_learns_words_that_tell_only_together(spark):
    """Both made-up words stand in half of the clean and half of the toxic texts; only toxic ones hold both or neither."""
    either = lambda rng: f"{rng.choice(['zork', 'blim'])} {sentence(rng, 20)}"
    both = lambda rng: rng.choice(["zork blim ", ""]) + sentence(rng, 20)
    docs, labels = labelled(spark, either, both, "toxic")
    model = toxicity.train(docs, labels)
    assert len(model.terms) >= 2
    scored = docs.join(labels, "doc_id").filter(toxicity.held_out()).withColumn("score", toxicity.toxicity(model)).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) > 0.95 * len(scored)


def test_quality_finds_one_bad_passage(spark, empty):
    good = lambda rng: sentence(rng, 200)
    docs, labels = labelled(spark, good, lambda rng: sentence(rng, 100) + " $$$ ###" * 30 + sentence(rng, 70), "quality")
    model = quality.train(docs, labels)
    scored = docs.join(labels, "doc_id").filter(quality.held_out()).withColumn("score", quality.quality(model)).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) > 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string").union(empty.select("doc_id", "text"))
    assert all(0 <= r.s <= 1 for r in odd.select(quality.quality(quality.train(odd, labels.limit(0))).alias("s")).collect())


def test_credentials_need_their_complement(spark, docs, empty):
    """All names and secrets here are made up for the test."""
    texts = {
        1: "é token = 'abcdefgh01234567' end",
        2: "user: smith, password: hunter2x",
        3: "password: hunter2x alone",
        4: "user: smith" + " " * 300 + "password: hunter2x",
        5: "secret: token: abcdefghijklmnop",
        6: "AKIA" + "B" * 14 + " deadbeefdeadbeef",
        7: None,
        8: "token: " + "Zz" * 450 + " user: smith",
        9: "see https://github.com/x/commit/0123456789abcdef0123",
        10: "https://db.example.org/x 0123456789abcdef0123",
    }
    rows = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id bigint, text string")
    found = {r.doc_id: [(s.start, credentials.KINDS[s.kind], s.end) for s in r.spans] for r in credentials.find_credentials(rows).collect()}
    assert found == {
        1: [(2, "assign", 27)],
        2: [(0, "identifier", 11), (13, "secret", 31)],
        3: [],
        4: [],
        5: [],
        6: [(0, "access", 18), (19, "hex", 35)],
        7: [],
        8: [(0, "assign", 907), (908, "identifier", 919)],
        9: [(32, "hex", 52)],
        10: [(0, "endpoint", 22), (25, "hex", 45)],
    }
    assert credentials.find_credentials(rows).count() == 11 and credentials.find_credentials(empty).count() == 0


def test_license_expressions():
    assert licenses.evaluate("GPL-3.0-only OR (MIT AND BSD-3-Clause)").labels == {"mit", "bsd"}
    assert licenses.evaluate("MIT OR GPL-2.0-only AND Apache-2.0").labels == {"mit"}
    assert licenses.evaluate("GPL-2.0-only WITH Classpath-exception-2.0").labels == {"gpl"}
    assert licenses.evaluate("(MIT") is None and licenses.evaluate("AND") is None and licenses.evaluate("") is None
    long = licenses.scan_text("SPDX-License-Identifier: " + "MIT AND " * 900 + "ISC\n")
    assert long["labels"] == "isc,mit"
    found = licenses.scan_text("Under the MIT-License;\nApache license. # SPDX-License-Identifier: ISC")
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"], found["labels"]) == (2, 2, 4, "apache,mit", "apache,isc,mit")
    assert licenses.scan_text("")["first_word"] is None


def test_host_trust(spark, empty):
    pages = [
        (1, "https://A.bad.net/x?y", "<a href='//c.example.org/'>"),
        (2, "http://friend.io/p", "<a href='https://a.bad.net/'>"),
        (3, "http://c.example.org/fr/1", "<a href='https://liked.io'>"),
        (4, "http://liked.io", None),
        (5, "http://example.net/en/", ""),
        (6, None, ""),
        (7, "no scheme", ""),
        (8, "http://x.net", ""),
    ]
    found = {r.page_id: r for r in host_trust.judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [(r.host, r.path, r.rule, r.verdict) for r in (found[k] for k in (1, 3, 5, 6, 7, 8))] == [
        ("a.bad.net", "/x", "net/", "block"),
        ("c.example.org", "/fr/1", "org/fr/", "allow"),
        ("example.net", "/en/", "example.net/en/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("x.net", "", None, "allow"),
    ]
    assert found[2].distrust > 0 and found[2].verdict == "block" and found[4].trust > 0 and found[4].verdict == "allow"
    assert host_trust.judge_pages(empty.selectExpr("doc_id AS page_id", "text AS url", "text AS html")).count() == 0


def test_distrust_does_not_shrink_with_the_number_of_linkers(spark):
    pages = [(0, "http://bad.net/", "")] + [(i, f"http://friend{i}.io/", "<a href='http://bad.net/'>") for i in range(1, 31)]
    pages.append((31, "http://directory.io/", "<a href='http://bad.net/'>" + "".join(f"<a href='http://other{i}.io/'>" for i in range(9))))
    found = {r.page_id: r.verdict for r in host_trust.judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {i: "allow" if i == 31 else "block" for i in range(32)}


def test_style_sheets_are_no_links(spark):
    style = "<style>@media screen {} @import url('x.css'); @font-face {}</style> https://named.only.in.text/"
    pages = [(0, "http://bad.net/", ""), (1, "http://friend.io/", f"{style}<a href='http://bad.net/'>")]
    found = {r.page_id: r.verdict for r in host_trust.judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {0: "block", 1: "block"}


def test_columns_of_any_name_pass_through(spark):
    names = ["owner", "dropped", "kept", "score", "doc", "set", "hits", "_doc", "_set", "_score", "own_hits"]
    docs = spark.createDataFrame([(i, f"text number {i} of the test", *names) for i in range(3)], ["doc_id", "text", *names])
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    bench = spark.createDataFrame([(1, "nothing of it")], "item_id bigint, text string")
    for kept in (toxicity.remove_toxic(docs, labels), line_dedup.drop_repeated_lines(docs).select(docs.columns), similarity_join.one_per_group(docs), decontamination.remove_benchmark(docs, bench)):
        assert sorted(kept.collect()) == sorted(docs.collect())
