"""Packing documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the largest length and dealt to groups at random.
Each group is packed by itself: the largest piece left opens a bin; every permitted length that holds it
is tried out, filled up each time with the piece that leaves the least room; and the length that costs
least for each unit packed is opened. At last each bin shrinks to the smallest length that holds
its contents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Permitted sequence lengths, in characters unless another length is given.
CAPACITIES = (4096, 8192, 16384, 32768)
# Pieces that are packed together; a thousandth of them at most ends up in a poorly filled bin.
GROUP_PIECES = 50_000

LAYOUT = "doc_id long, start long, end long, bin_id long, capacity int, position int"


def pack(lengths: Sequence[int], capacities: Sequence[int], price=float) -> list[tuple[int, list[int]]]:
    """Bins as (capacity, indexes of the pieces in them). ``price`` maps a capacity to its cost.

    No length may exceed the largest capacity. Equal input gives equal bins.
    """
    left: dict[int, list[int]] = {}
    for i, length in enumerate(lengths):
        left.setdefault(length, []).append(i)
    sizes, capacities, bins = sorted(left), sorted(capacities), []

    def filled(capacity: int) -> list[int]:
        """Lengths that fill a bin, each time the largest that fits."""
        chosen, room, at = [], capacity, len(sizes)
        while (at := bisect_right(sizes, room, 0, at)) > 0:
            size = sizes[at - 1]
            n = min(len(left[size]), room // size)
            chosen += [size] * n
            room -= n * size
            at -= 1
        return chosen

    while sizes:
        trials = [(c, filled(c)) for c in capacities if c >= sizes[-1]]
        _, chosen = min(trials, key=lambda trial: price(trial[0]) / sum(trial[1]))
        used = sum(chosen)
        bins.append((next(c for c in capacities if c >= used), [left[size].pop() for size in chosen]))
        for size in set(chosen):
            if not left[size]:
                sizes.pop(bisect_right(sizes, size) - 1)
    return bins


def pack_documents(
    docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, start, end, bin_id, capacity, position``.

    ``length`` is the length of a document in the unit of ``capacities``, such as a count of tokens; by default
    the characters of its text. ``start`` and ``end`` cut the document and ``position`` is the place in the
    sequence ``bin_id``. Empty and NULL texts have one row of length 0 without a bin. Repeated rows
    are packed as often as they occur; an empty table gives no rows. Only ids and lengths are shuffled.
    """
    most = max(capacities)
    size = F.coalesce(length if length is not None else F.length(text_col), F.lit(0)).cast("long")
    pieces = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), size.alias("size"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(most))))
        .select("doc_id", "start", F.least("size", F.col("start") + most).alias("end"))
    )
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        # A fixed order, so that a task that runs again makes the same bins.
        rows.sort(key=lambda r: (r[2] - r[1], r[0] is None, r[0], r[1]))
        empty = next((i for i, r in enumerate(rows) if r[2] > r[1]), len(rows))
        out = [(*r, None, None, None) for r in rows[:empty]]
        first = TaskContext.get().partitionId() << 32
        for n, (capacity, members) in enumerate(pack([r[2] - r[1] for r in rows[empty:]], capacities)):
            position = 0
            for i in members:
                row = rows[empty + i]
                out.append((*row, first + n, capacity, position))
                position += row[2] - row[1]
        if out:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            names = [field.split()[0] for field in LAYOUT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return pieces.repartition(groups, F.xxhash64("doc_id", "start")).mapInArrow(pack_group, LAYOUT)
