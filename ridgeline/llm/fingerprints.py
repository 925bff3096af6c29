"""Document fingerprints by winnowing.

The hashes of all runs of ``GRAM`` characters are cut down to the smallest of every
``WINDOW`` consecutive ones, the rightmost among equals.  Whatever two texts share
over ``GRAM + WINDOW - 1`` characters or more then leaves a common hash in both
fingerprints, and its positions tell where.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.text import read_table, span_hashes

# Together they guarantee a common hash from 18 shared characters on, so that short texts are told too.
GRAM = 10
WINDOW = 9
# Stands for the id of documents without one, which come last.
NO_ID = (1 << 63) - 1

_LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str) -> np.ndarray:
    """The selected hashes of a text in order, each 32 bits of hash above 32 bits of position.

    A text shorter than ``GRAM`` is one gram, an empty one has none; fewer than
    ``WINDOW`` grams make one window.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(codes):
        return codes
    starts = np.arange(max(1, len(codes) - GRAM + 1))
    hashes = span_hashes(codes + np.uint64(1), starts, np.minimum(starts + GRAM, len(codes)))
    # Positions count downwards below the hash, so that the smallest value is the rightmost of equal hashes.
    least = (hashes & ~_LOW) | (_LOW - starts.astype(np.uint64))
    width, window = 1, min(WINDOW, len(least))
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
    return (chosen & ~_LOW) | (_LOW - (chosen & _LOW))


def as_text(fingerprint: np.ndarray) -> str:
    """Base64 of five bytes for each selected gram: its hash, high byte first, and how far it stands behind the previous one.

    The first counts from the text's beginning.  No distance exceeds ``WINDOW``.
    """
    entries = np.empty((len(fingerprint), 5), np.uint8)
    entries[:, :4] = (fingerprint >> np.uint64(32)).astype(">u4").view(np.uint8).reshape(-1, 4)
    entries[:, 4] = np.diff((fingerprint & _LOW).astype(np.int64), prepend=0)
    return base64.b64encode(entries.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the hashes of either fingerprint that are in both; 1 for two empty ones."""
    a, b = (np.unique(x >> np.uint64(32)) for x in (a, b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def with_next_tail(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of the ``following`` one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple | None]]:
    """Each row of this slot with the one after it; a slot ends with a copy of the next one's first row."""
    last = None
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("slot", "guest", "doc_id", "text")), strict=True):
            row = tuple(x.as_py() for x in row)
            if last is not None and not last[1]:
                yield last, row
            last = row


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    ready: tuple[str, np.ndarray] = ("", winnow(""))
    for (_, _, doc_id, text), (_, _, _, following) in _in_order(batches):
        own = ready[1] if ready[0] == text else winnow(text)
        ready = following, winnow(following)
        changed = with_next_tail(text, following)
        edited = winnow(changed)
        rows.append(
            {
                "doc_id": doc_id,
                "n_chars": len(text),
                "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
                "fingerprint": as_text(own),
                "edited_fingerprint": as_text(edited),
                "near_edited": likeness(own, edited),
                "near_next": likeness(own, ready[1]),
            }
        )
        if len(rows) == 1000:
            yield pa.RecordBatch.from_pylist(rows, _FIELDS)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _FIELDS)


_FIELDS = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, with their likeness and that to the next document.

    The next document is the one of the next ``doc_id``, after the last the first;
    the edited text ends with its beginning.  Null texts count as empty; rows without
    an id come last, and rows of equal id follow one another by text.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("place"))
    # Documents are dealt out by ranges of their id.  Each range also gets the first
    # document of the next one, so no range needs to see another.
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx("place", [i / slots for i in range(1, slots)] or [1.0], 10_000)).first()[0] or []
    slot = F.size(F.filter(F.array(*[F.lit(c).cast("bigint") for c in sorted(set(cuts))]), lambda c: c < F.col("place")))
    firsts = sorted((r.slot, r.first) for r in rows.groupBy(slot.alias("slot")).agg(F.min("place").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    guests = rows.filter(F.col("place").isin(list(before)))
    at = F.create_map(*[F.lit(x).cast("bigint") for pair in before.items() for x in pair]) if before else F.create_map(F.lit(0), F.lit(0))
    both = rows.select(slot.cast("bigint").alias("slot"), F.lit(0).alias("guest"), "doc_id", "place", "text").unionByName(
        guests.select(at[F.col("place")].cast("bigint").alias("slot"), F.lit(1).alias("guest"), "doc_id", "place", "text")
    )
    return (
        both.repartition(slots, "slot")
        .sortWithinPartitions("slot", "guest", "place", "text")
        .select("slot", "guest", "doc_id", "text")
        .mapInArrow(_fingerprint_rows, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and how like it stays after its end is replaced by text of the next document."""
    return fingerprint_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
