"""The corpus reports over small written tables, compared with literal loops over random texts."""

import hashlib
import random
import re

import pytest

from ridgeline.llm import credentials, decontamination, fingerprints, host_trust, licenses, line_dedup

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def random_texts(parts, seed, n=150, longest=40):
    rng = random.Random(seed)
    return [None, "", " \n "] + ["".join(rng.choices(parts, k=rng.randrange(1, longest))) for _ in range(n)]


@pytest.fixture()
def folder_of(spark, scratch):
    def write(name, fields, rows):
        spark.createDataFrame(rows, fields).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_winnowing_takes_the_rightmost_least_hash_of_every_window():
    for text in random_texts(["a", "b", "ab ", "é", "\U0001f600"], 1)[1:]:
        grams = [text[i : i + fingerprints.GRAM] for i in range(max(1, len(text) - fingerprints.GRAM + 1))] if text else []
        hashes = [int(fingerprints.winnow(g)[0]) >> 32 for g in grams]
        windows = range(max(1, len(hashes) - fingerprints.WINDOW + 1)) if hashes else ()
        expected = {min((hashes[i], -i) for i in range(w, min(w + fingerprints.WINDOW, len(hashes)))) for w in windows}
        found = [(v >> 32, -(v & 0xFFFFFFFF)) for v in fingerprints.winnow(text).tolist()]
        assert sorted(found) == sorted(expected)


def test_licence_phrases(spark, folder_of):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = random_texts(["MIT ", "license", " License\n", "apache-", "general ", "PUBLIC ", "é", ", ", "1 "], 2)
    folder = folder_of("documents", "doc_id bigint, text string", list(enumerate(texts)))
    found = {r.doc_id: r for r in licenses.license_notices(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORDS.findall(lower(text or ""))
        places = [(k, label) for k in range(len(words)) for phrase, label in phrases.items() if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        own = found[i]
        assert (own.n_words, own.n_base, own.first_word, own.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert own.base_labels == ",".join(sorted({label for _, label in places}))


def test_url_rules(spark, folder_of):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = random_texts(["http", "://", "/", "?", "#", "Example", ".", "net", "com", "org", "/en/", "/de/", "/fr/", "\n"], 3, 300, 9)
    rng = random.Random(4)
    hosts = ["net", "a.NET", "anet", "example.net", "www.example.com", "example.com", "x.org", "org.x"]
    urls += [f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/en/a', '/de/', '/fr/?q', '/fr', '?/fr/', '#'])}" for _ in range(100)]
    folder = folder_of("pages", "page_id bigint, url string, html string", [(i, url, None) for i, url in enumerate(urls)])
    found = {r.page_id: r for r in host_trust.page_verdicts(spark, folder).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = lower(host)
        fitting = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fitting, key=len, default=None)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert rule is None or found[i].verdict == rules[rule]


def test_kept_lines(spark, folder_of):
    texts = random_texts(["A line of some length", "a line of some length ", "another long line", "short", "\n", "\n", "\r\n"], 5, 60, 8)
    folder = folder_of("documents", "doc_id bigint, text string", list(enumerate(texts)))
    keys = [[lower(line.strip(" \t\n\v\f\r")) for line in (t or "").split("\n")] for t in texts]
    first = {}
    for i, own in enumerate(keys):
        for key in own:
            first.setdefault(key, i)
    expected = set()
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i], strict=True) if len(key) < 10 or first[key] == i]
        expected.add((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert {(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.repeated_lines(spark, folder).collect()} == expected


def test_benchmark_windows(spark, folder_of):
    rng = random.Random(6)
    items = [(f"i{k}", " ".join(rng.choices("abc", k=rng.choice([0, 3, 9, 10, 12])))) for k in range(12)] + [("none", None)]
    texts = random_texts(["a ", "B ", "c-", "a b c "], 7, 80, 30)
    texts += [f"x {rng.choice(items[:-1])[1]} y" for _ in range(20)]
    folder_of("benchmark", "item_id string, text string", items)
    folder = folder_of("documents", "doc_id bigint, text string", list(enumerate(texts)))
    expected = set()
    for i, text in enumerate(texts):
        words, hit, names = WORDS.findall(lower(text or "")), set(), set()
        for name, item in items:
            own = WORDS.findall(lower(item or ""))
            size = min(10, len(own))
            windows = [own[k : k + size] for k in range(len(own) - size + 1)] if own else []
            for k in range(len(words) - size + 1):
                if words[k : k + size] in windows:
                    hit.update(range(k, k + size))
                    names.add(name)
        expected.add((i, len(words), len(hit), len(names), sha256(",".join(sorted(names))), bool(hit)))
    found = decontamination.benchmark_hits(spark, folder).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == expected


def test_credential_digests(spark, folder_of):
    # Made-up keys and passwords, strung together at random for this test.
    parts = ["token", "API_key", "'", ": ", "=", "0123456789ab", "abcdef", "AKIA", "ABCDEFGHIJ0123", " ", "é", "\n", "/x.y"]
    texts = random_texts(parts, 8, 300, 14)
    folder = folder_of("documents", "doc_id bigint, text string", list(enumerate(texts)))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    expected = set()
    for i, text in enumerate(texts):
        text = text or ""
        spans = [("assign", m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        counts = [sum(kind == k for kind, _ in spans) for k in ("assign", "access", "hex")]
        spans.sort(key=lambda s: s[1][0])  # stable, so equal starts stay in the order of the kinds
        expected.add((i, *counts, sha256(",".join(f"{kind}:{a}:{b}" for kind, (a, b) in spans))))
    found = credentials.credential_spans(spark, folder).collect()
    assert {(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found} == expected
