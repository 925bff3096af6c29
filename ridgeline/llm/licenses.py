"""Find licence notices and evaluate licence expressions.

One Aho-Corasick automaton finds all notice phrases and identifier tags in the
normalised words of a text.  The expression behind a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, is parsed
with the shunting-yard algorithm and evaluated.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ridgeline.llm.text import ALNUM_TRANSLATION, read_table

# Phrases that are counted one by one, with the licence family that they name.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further notices, which only add labels.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
IDENTIFIER_TAG = "spdx license identifier"

# How freely a text under such a licence may be reused, by the beginning of the licence's label.
FREEDOM = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "apache": 0.9,
    "isc": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6,
    "cc-by-sa": 0.5,
    "lgpl": 0.5,
    "gpl": 0.3,
    "agpl": 0.2,
    "cc-by-nd": 0.1,
    "cc-by-nc": 0.1,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5

_TAGGED = re.compile(r"SPDX-License-Identifier\s*:\s*([^\r\n]+)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """The licences that apply, and how freely they let the text be reused."""

    labels: frozenset[str]
    freedom: float


def freedom(label: str) -> float:
    fitting = [name for name in FREEDOM if label.startswith(name)]
    return FREEDOM[max(fitting, key=len)] if fitting else UNKNOWN_FREEDOM


def _licence(identifier: str) -> Terms:
    label = identifier.lower()
    family = re.match(r"(mit|apache|gpl|lgpl|agpl|mpl|bsd)\b", label)
    label = family[1] if family else label
    return Terms(frozenset([label]), freedom(label))


def _apply(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "or":
        return left if left.freedom >= right.freedom else right
    if operator == "and":
        return Terms(left.labels | right.labels, min(left.freedom, right.freedom))
    return Terms(left.labels, min(1.0, left.freedom + 0.1))  # an exception only permits more


def evaluate(expression: str) -> Terms | None:
    """Terms of a licence expression; ``with`` binds closer than ``and``, ``and`` closer than ``or``.

    Of a choice the freer side applies, of a conjunction both.  The expression ends
    where another operand would have to follow without an operator, as in a comment's
    closing marks; None if no complete expression stands there.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def reduce_to(binding: int) -> None:
        while operators and operators[-1] != "(" and _BINDING[operators[-1]] >= binding:
            right, left = values.pop(), values.pop()
            values.append(_apply(operators.pop(), left, right))

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _BINDING:
                return None
            else:
                values.append(_licence(token))
                operand_next = False
        elif word in _BINDING:
            reduce_to(_BINDING[word])
            operators.append(word)
            operand_next = True
        elif word == ")":
            reduce_to(0)
            if not operators:
                break
            operators.pop()
        else:
            break
    if operand_next or "(" in operators:
        return None
    reduce_to(0)
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICE_PHRASES, IDENTIFIER_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


_PHRASES = _automaton()


def scan_text(text: str) -> dict:
    """Notices, expressions and what they permit, for one text."""
    words = text.encode().translate(ALNUM_TRANSLATION).split()
    line = f" {b' '.join(words).decode()} "
    places, base, notices = [], set(), {}
    at = word = 0
    tagged = False
    for end, phrase in _PHRASES.iter(line):
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            word, at = word + line.count(" ", at, start), start
            places.append(word)
            base.add(BASE_PHRASES[phrase])
        elif phrase == IDENTIFIER_TAG:
            tagged = True
        else:
            notices[end - len(phrase)] = NOTICE_PHRASES[phrase]  # of notices that start together, the longest
    terms = [Terms(frozenset([label]), freedom(label)) for label in base.union(notices.values())]
    if tagged:
        terms += filter(None, map(evaluate, _TAGGED.findall(text)))
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(frozenset().union(*(t.labels for t in terms)))),
        "score": min((t.freedom for t in terms), default=UNKNOWN_FREEDOM),
    }


_COUNTS, _LABELS = ("n_words", "n_base", "first_word", "last_word"), ("base_labels", "labels")
_FOUND = T.StructType([*(T.StructField(c, T.LongType()) for c in _COUNTS), *(T.StructField(c, T.StringType()) for c in _LABELS), T.StructField("score", T.DoubleType())])
_FOUND_ARROW = pa.struct([*((c, pa.int64()) for c in _COUNTS), *((c, pa.string()) for c in _LABELS), ("score", pa.float64())])


@arrow_udf(_FOUND)
def license_terms(texts: pa.Array) -> pa.Array:
    """:func:`scan_text` of each text; null counts as empty, which holds no notice."""
    return pa.array([scan_text(text.as_py() or "") for text in texts], _FOUND_ARROW)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which licences its notices and tags name, where, and how freely it may be reused."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", license_terms.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")
