"""Document fingerprints that follow edit distance: Order MinHash.

The k-mers of a text are numbered by occurrence, so that a repeated one counts each time, and hashed. The
hash deals them to ``SKETCHES`` sketches; each takes its smallest few, puts them back in the order of the text
and hashes that tuple. Two texts agree in a sketch if they share these k-mers in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

# Length of a k-mer in code points, sketches of a fingerprint (a power of two), k-mers in each sketch.
KMER = 8
SKETCHES = 64
TUPLE = 2

# Low bits of a sort key that hold the position in the text; the hash has the others.
PLACE_BITS = np.uint64(28)
PLACE = np.uint64((1 << 28) - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash an array of 64-bit integers in place."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= SPREAD
    return values


def fingerprint(text: str) -> bytes:
    """``SKETCHES`` 16-bit values; 0 stands for a sketch that no k-mer fell into."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    out = np.zeros(SKETCHES, "<u2")
    if not len(points):
        return out.tobytes()
    grams = points if len(points) >= KMER else np.append(points, np.zeros(KMER - len(points), np.uint64))
    width, odd = 1, ODD
    while width < KMER:
        grams = grams[:-width] * odd + grams[width:]
        width, odd = width * 2, odd ^ (odd << np.uint64(width))
    places = np.arange(len(grams), dtype=np.uint64)
    order = mixed(grams)
    order &= ~PLACE
    order |= places
    order.sort()
    values = order >> PLACE_BITS
    # Where a k-mer repeats the one before, its number is the distance from the first of its kind.
    again = np.flatnonzero(values[1:] == values[:-1]) + 1
    values *= ODD
    if len(again):
        run = np.concatenate(([0], np.flatnonzero(np.diff(again) > 1) + 1))
        starts = np.repeat(again[run] - 1, np.diff(run, append=len(again)))
        values[again] += (again - starts).astype(np.uint64)
    values = mixed(values)
    values &= ~PLACE
    order &= PLACE
    order |= values
    order.sort()
    bounds = np.searchsorted(order, np.arange(SKETCHES, dtype=np.uint64) * np.uint64(2**64 // SKETCHES))
    sizes = np.minimum(np.diff(bounds, append=len(order)), TUPLE)
    # A row for each sketch, its smallest k-mers in the order of the text and zeros behind them.
    columns = np.arange(TUPLE)
    there = columns < sizes[:, None]
    chosen = np.where(there, order[np.minimum(bounds[:, None] + columns, len(order) - 1)], PLACE)
    chosen = np.take_along_axis(chosen, np.argsort(chosen & PLACE, axis=1, kind="stable"), 1) >> PLACE_BITS
    value = np.zeros(SKETCHES, np.uint64)
    for column in chosen.T:
        value = mixed(value * ODD + column + np.uint64(1))
    out[:] = np.where(sizes > 0, value % np.uint64(65535) + np.uint64(1), 0)
    return out.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal sketches, of those that either text has; 1 for two empty texts."""
    x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    used = np.count_nonzero(x | y)
    return np.count_nonzero((x == y) & (x > 0)) / used if used else 1.0


@arrow_udf(BinaryType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array((fingerprint(t.as_py() or "") for t in texts), pa.binary())


@arrow_udf(DoubleType())
def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array((likeness(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)), pa.float64())


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next row by descending ``key`` (after the last row: of the first).

    ``key`` is a long without NULL. The rows are cut into slices of the key range, and the first row of every
    slice also visits the slice before it, so no task sees more than its slices. Rows of equal key
    follow each other by the hash of their columns.
    """
    slices = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / slices for i in range(1, slices)], 10 * slices)).first()[0]
    cuts = sorted(set(cuts or [0]))
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    # A binary search: the number of cuts below the key.
    inside = F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(F.lit(cuts), at + step - 1) < F.col(key), at + step).otherwise(at),
    )
    ids = docs.select(key, inside.alias("slice"))
    # One row for each slice.
    firsts = sorted(ids.groupBy("slice").agg(F.max(key)).collect())
    visits = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]
    visits = docs.sparkSession.createDataFrame(visits, "first long, visited int")
    own, guest = F.struct(inside.alias("slice"), F.lit(False).alias("guest")), F.struct(F.col("visited").alias("slice"), F.lit(True).alias("guest"))
    rows = docs.join(F.broadcast(visits), F.col(key) == F.col("first"), "left").withColumn(
        "stay", F.explode(F.when(F.col("first").isNull(), F.array(own)).otherwise(F.array(own, guest)))
    )
    order = Window.partitionBy("stay.slice").orderBy("stay.guest", F.desc(key), F.xxhash64(*columns))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return rows.withColumns(following).filter("not stay.guest").drop("stay", "first", "visited")


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, to see how likeness follows edits.

    The edit replaces the last third of a text by as many code points from the start of the next document, by
    descending id. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint`` (hex),
    ``near_edited`` and ``near_next``, the likeness to the edited text and to the next document. NULL
    counts as an empty text; a NULL id comes last. Rows may repeat. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("key"),
        text.alias("text"),
        fingerprints(text).alias("print"),
    )
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.left("text", size - third), F.left("next_text", third))
    return (
        with_next(rows, "key", ["text", "print"])
        .select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprints("edited"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            F.lower(F.hex("print")).alias("fingerprint"),
            F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
            likenesses("print", "edited_print").alias("near_edited"),
            likenesses("print", "next_print").alias("near_next"),
        )
    )
