"""Find secrets in documents, and weak candidates that only their neighbours give away.

Assigned secrets, access keys and long hexadecimal numbers are reported wherever
they stand.  A user name, a short password or an address alone says little, so
these are reported only if the part that completes them stands within the same
scope: an interval join links identifiers and addresses with secrets nearby.

Everything is Spark SQL functions, joins and windows.  A match's place is the
length of all that stands before it, summed over the pieces between the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ridgeline.llm.text import read_table
from ridgeline.session import cut_lineage

# Most characters between the end of a part and the start of a later one that belongs to it.
SCOPE = 200

_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = r"((?i:password|passwd|secret|token|api_?key))" + _GIVEN + r"([A-Za-z0-9+/_.=-]+)"
# Runs of a fixed alphabet are matched whole, so a least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
IDENTIFIER = r"(?i:user(?:name|_?id)?|login|account|client_?id)" + _GIVEN + r"[A-Za-z0-9@._-]{3,}"
# The first group is the endpoint, the rest its path.
ADDRESS = r"((?i:[a-z][a-z0-9+.-]{1,15})://[A-Za-z0-9._~:@\[\]-]+)[^\x00-\x20\"'<>]*"

SECRET_CHARS = 12
WEAK_SECRET_CHARS = 6

# Kinds in the order in which spans of equal start are listed; the last three are reported only if complete.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE_KINDS = KINDS[:3]

_MATCH = T.ArrayType(T.StructType().add("gap", "integer").add("size", "integer").add("value", "integer"))


def _matches(text: str, pattern: str, value_group: int = 0) -> Column:
    """For each match: characters since the previous one, its own, and those of its value."""
    gaps = F.split(text, pattern, -1)
    value = (lambda m: F.length(F.regexp_extract(m, pattern, value_group))) if value_group else F.length
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(found, lambda m, i: F.struct(F.length(gaps[i]).alias("gap"), F.length(m).alias("size"), value(m).alias("value"))).cast(_MATCH)


def find_parts(texts: DataFrame) -> DataFrame:
    """(key columns, kind, start, end, reach) of every part in distinct ``texts`` (h1, h2, text).

    ``reach`` is where an endpoint's whole address ends, else the part's own end.
    """
    by_kind = F.create_map(
        F.lit("assign"), _matches("text", ASSIGN, 2),
        F.lit("access"), _matches("text", ACCESS),
        F.lit("hex"), _matches("text", HEX),
        F.lit("identifier"), _matches("text", IDENTIFIER),
        F.lit("endpoint"), _matches("text", ADDRESS, 1),
    )
    matched = texts.select("h1", "h2", F.explode(by_kind).alias("kind", "found"))
    rows = matched.select("h1", "h2", "kind", F.posexplode("found").alias("i", "m"))
    so_far = Window.partitionBy("h1", "h2", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(so_far)
    placed = rows.select("h1", "h2", "kind", (end - F.col("m.size")).alias("start"), end.alias("end"), "m.value")
    weak = (F.col("kind") == "assign") & (F.col("value") < SECRET_CHARS)
    own_end = F.when(F.col("kind") == "endpoint", F.col("start") + F.col("value")).otherwise(F.col("end"))
    return placed.filter(~weak | (F.col("value") >= WEAK_SECRET_CHARS)).select(
        "h1", "h2", F.when(weak, "secret").otherwise(F.col("kind")).alias("kind"), "start", own_end.alias("end"), F.col("end").alias("reach")
    )


def complete_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``parts`` without weak ones that no complementary part stands near to.

    Identifiers and addresses need a secret, and a weak secret needs one of them,
    with at most ``scope`` characters between them.  A hexadecimal number in an
    address, such as the name of a revision, is no secret of that address.
    """
    secret = F.col("kind").isin("assign", "hex", "secret")
    # A part enters every block that it covers, and the parts that may complete it also the blocks beside theirs.
    blocks = lambda beside: F.explode(F.sequence(F.floor(F.col("start") / scope) - beside, F.floor(F.col("end") / scope) + beside)).alias("block")
    near = parts.select("h1", "h2", blocks(1), (~secret).alias("is_secret"), F.col("kind").alias("other_kind"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    sided = parts.filter(~F.col("kind").isin(*BASE_KINDS)).select("*", secret.alias("is_secret"), blocks(0))
    gap = F.greatest(F.col("start") - F.col("other_end"), F.col("other_start") - F.col("end"))
    in_path = (F.col("kind") == "endpoint") & (F.col("other_kind") == "hex") & F.col("other_start").between(F.col("start"), F.col("reach"))
    weak = sided.join(near, ["h1", "h2", "block", "is_secret"]).filter((gap <= scope) & ~in_path)
    return parts.filter(F.col("kind").isin(*BASE_KINDS)).unionByName(weak.select(parts.columns).distinct())


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``spans``, an array of (start, kind, end) by start and kind.

    Places count characters from 0, the end is exclusive; ``kind`` is the place in
    ``KINDS``.  Null and empty texts have no spans.  Equal texts are searched once,
    and repeated rows each give a row.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    suspect = F.col("text").rlike(ASSIGN) | F.col("text").contains("AKIA") | F.col("text").rlike(HEX)
    parts = cut_lineage(find_parts(keyed.filter(suspect).dropDuplicates(["h1", "h2"])))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    spans = complete_parts(parts).groupBy("h1", "h2").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("kind"), "end"))).alias("spans"))
    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")
    return keyed.select("doc_id", "h1", "h2").join(spans, ["h1", "h2"], "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where secrets stand, and how many there are of each kind that needs no context."""
    found = find_credentials(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
