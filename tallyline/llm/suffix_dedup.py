"""Long passages that occur more than once anywhere, byte for byte.

A passage is a string of ``LENGTH`` bytes, and the suffixes that may begin one are sorted deep-shallow: to a
shallow depth by their words, and what still agrees by blind tries, which branch only where texts first differ.

Not all suffixes have to be sorted. Every passage has one anchor, the ``GRAM`` bytes in it with the smallest
hash, so that copies of a passage have the same anchor in the same place. An anchor with the stretch of text whose
passages it stands for is one item. Items whose whole stretch occurs again need no sorting; neither
do anchors that occur once. The others are sorted from the anchor outwards, in both directions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from tallyline.llm.order_minhash import ODD, PLACE, mixed
from tallyline.plans.workspace import scratch_path

LENGTH = 200
GRAM = 32
REACH = LENGTH - GRAM
# Items that are sorted together; larger groups are first split by more of their text.
GROUP = 5000

ITEM = "gram:long,whole:long,at:int,low:int,high:int"
SPANS = "array<struct<low:int,high:int>>"


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """Hash and place of each anchor, and the first and last start of the passages that it stands for."""
    grams = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    width, odd = 1, ODD
    while width < GRAM:
        grams = grams[:-width] * odd + grams[width:]
        width, odd = width * 2, odd ^ (odd << np.uint64(width))
    grams = mixed(grams)
    # The smallest hash of each window, the first of equals: from minima up to and from the bounds of blocks.
    window, count = REACH + 1, len(text) - LENGTH + 1
    keys = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.append(keys, np.full(-len(keys) % window, ~np.uint64(0))).reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:count], ahead[window - 1 : window - 1 + count]) & PLACE).astype(np.int64)
    low = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
    at = chosen[low]
    return grams[at].view(np.int64), at, low, np.append(low[1:], count) - 1


def items(text: str | None) -> list[dict]:
    data = (text or "").encode()
    if len(data) < LENGTH:
        return []
    out = []
    for gram, at, low, high in zip(*(a.tolist() for a in anchors(data)), strict=True):
        whole = hashlib.blake2b(data[low : high + LENGTH], digest_size=8, salt=(at - low).to_bytes(2, "little")).digest()
        out.append({"gram": gram, "whole": int.from_bytes(whole, "little", signed=True), "at": at, "low": low, "high": high})
    return out


def shallow_groups(contexts: np.ndarray) -> Iterator[np.ndarray]:
    """Multikey quicksort of the suffixes from the anchor on, word by word; yields those that agree to ``GRAM`` bytes."""
    words = np.ascontiguousarray(contexts[:, REACH : REACH + GRAM]).view(">u8")
    parts = [(np.arange(len(words)), 0)]
    while parts:
        members, depth = parts.pop()
        if depth == words.shape[1]:
            yield members
            continue
        word = words[members, depth]
        pivot = word[len(word) // 2]
        for part, deeper in ((members[word < pivot], depth), (members[word == pivot], depth + 1), (members[word > pivot], depth)):
            if len(part) > 1:
                parts.append((part, deeper))


def trie_runs(contexts: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (item, first, last) of starts whose passage occurs in another item too.

    ``contexts`` has a row for each item with its anchor at ``REACH``; starts count from there, too. The first item
    of a branch is compared with all others. Passages of an item that reach over its first difference go to the branch
    of that place and byte, where all items that may share them are.
    """
    runs = []
    branches = [(members, low[members], high[members]) for members in shallow_groups(contexts)]
    while branches:
        members, low, high = branches.pop()
        others = contexts[members[1:]]
        differ = others != contexts[members[0]]
        left = REACH - 1 - np.argmax(differ[:, REACH - 1 :: -1], 1)
        left[~differ[:, :REACH].any(1)] = -1
        right = LENGTH + np.argmax(differ[:, LENGTH:], 1)
        right[~differ[:, LENGTH:].any(1)] = contexts.shape[1]
        first, last = np.maximum(left + 1, low[1:]), np.minimum(right - LENGTH, high[1:])
        for i in np.flatnonzero(first <= last).tolist():
            runs.append((int(members[i + 1]), int(first[i]), int(last[i])))
        first, last = np.maximum(left + 1, low[0]), np.minimum(right - LENGTH, high[0])
        runs += {(int(members[0]), int(f), int(t)) for f, t in zip(first, last, strict=True) if f <= t}
        if len(members) == 2:
            continue
        for place, start, end in (
            (right, np.maximum(low[1:], right - LENGTH + 1), high[1:]),
            (left, low[1:], np.minimum(np.minimum(high[1:], left), right - LENGTH)),
        ):
            open_ = np.flatnonzero((start <= end) & (place >= 0) & (place < contexts.shape[1]))
            code = place[open_] * 256 + others[open_, place[open_]]
            order = np.argsort(code, kind="stable")
            for part in np.split(open_[order], np.flatnonzero(np.diff(code[order])) + 1):
                if len(part) > 1:
                    branches.append((members[1:][part], start[part], end[part]))
    return runs


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts in all groups of a partition that is sorted by group."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out: list[tuple] = []

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["key", "id", "low", "high"])

    for _, group in groupby(rows, key=lambda row: row[:2]):
        group = list(group)
        contexts = np.zeros((len(group), REACH + LENGTH), np.uint8)
        for i, (_, _, _, _, at, low, _, text, _, _) in enumerate(group):
            begin = REACH - at + low
            contexts[i, begin : begin + len(text)] = np.frombuffer(text, np.uint8)
        # Starts relative to the anchor's place in the context; the last two columns are the range left to look at.
        low, high = (np.array([row[c] for row in group]) for c in (8, 9))
        for i, first, last in trie_runs(contexts, low, high):
            shift = group[i][4] - REACH
            out.append((group[i][2], group[i][3], first + shift, last + shift))
        if len(out) > 50_000:
            yield made()
            out.clear()
    if out:
        yield made()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder as Parquet and read again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


@arrow_udf(BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    """Texts in UTF-8 as they are shuffled, in about half the space."""
    pack = zstandard.ZstdCompressor().compress
    return pa.array((pack(t.as_py().encode()) for t in texts), pa.binary())


def split_large(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows in groups of bounded size, and rows that are known to repeat.

    A group (``gram, part``) that is too large is split by halves of its range of starts: the text that all passages of
    a half have in common tells apart those that can be equal. Only rows that met in a half of one start
    (``exact``) have the whole passage in common and so are known to repeat.
    """
    rows = rows.withColumn("exact", F.lit(False))
    ready, known = None, None
    join = lambda a, b: b if a is None else a.union(b)
    while True:
        sizes = rows.groupBy("gram", "part").agg(F.count("*").alias("size")).filter("size > 1")
        rows = stored(rows.join(sizes, ["gram", "part"]), "passage-groups")
        ready = join(ready, rows.filter(F.col("size") <= GROUP).drop("size", "exact"))
        rows = rows.filter(F.col("size") > GROUP).drop("size")
        if rows.isEmpty():
            return ready, known
        known = join(known, rows.filter("exact"))
        rows = rows.filter("not exact")
        # All items of a group are halved at the same start, which its smallest and largest ones give.
        bounds = rows.groupBy("gram", "part").agg(F.min("first").alias("from"), F.max("last").alias("to"))
        middle = F.floor((F.col("from") + F.col("to")) / 2).cast("int")
        halves = F.array(
            F.struct(F.col("from").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("to").alias("b"))
        )
        rows = rows.join(bounds, ["gram", "part"]).withColumn("half", F.explode(halves))
        first, last = F.greatest("first", "half.a"), F.least("last", "half.b")
        origin = F.col("at") - F.col("low") - REACH
        common = F.substring("text", F.col("half.b") + origin + 1, F.col("half.a") + LENGTH - F.col("half.b"))
        exact = F.col("half.a") == F.col("half.b")
        rows = rows.withColumns({"part": F.xxhash64("part", "half.a", common), "first": first, "last": last, "exact": exact})
        rows = rows.filter("first <= last").drop("from", "to", "half")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte of a ``LENGTH``-byte string that also starts elsewhere, in any document or the same.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` with what is left of the text in UTF-8, as binary (a
    cut may fall inside a character). All occurrences go, also overlapping ones. NULL counts as an empty text. Repeated rows
    are occurrences like others. Ids are whole numbers or NULL; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    texts = docs.select(F.xxhash64(id_, text).alias("key"), id_.alias("id"), text.alias("text"))

    @arrow_udf(f"array<struct<{ITEM}>>")
    def cut(values: pa.Array) -> pa.Array:
        kind = pa.struct([("gram", pa.int64()), ("whole", pa.int64()), *((n, pa.int32()) for n in ("at", "low", "high"))])
        return pa.array((items(v.as_py()) for v in values), pa.list_(kind))

    found = texts.select("key", "id", F.inline(cut("text")))
    repeated = found.groupBy("gram").agg(F.count("*").alias("total")).filter("total > 1").select("gram")
    met = stored(found.join(repeated, "gram"), "passage-anchors")
    place = F.struct("key", "id", "at", "low", "high")
    kinds = stored(met.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "passage-kinds")
    whole = met.join(kinds.filter("copies > 1").select("gram", "whole"), ["gram", "whole"]).select("key", "id", "low", "high")
    # One item of each kind is sorted with the other kinds of its anchor.
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("gram")
    wanted = kinds.join(several, "gram").select("gram", "place.*").groupBy("key", "id").agg(F.collect_set(F.struct("gram", "at", "low", "high")).alias("wanted"))

    @arrow_udf("array<binary>")
    def stretches(values: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for value, rows in zip(values, places, strict=True):
            data = zstandard.decompress(value.as_py())
            out.append([data[r["low"] : r["high"] + LENGTH] for r in rows.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    packed = texts.select("key", "id", compressed("text").alias("text"))
    pieces = packed.join(wanted, ["key", "id"]).dropDuplicates(["key", "id"])
    pieces = pieces.select("key", "id", F.inline(F.arrays_zip("wanted", stretches("text", "wanted").alias("text"))))
    start = lambda c: (F.col(f"wanted.{c}") - F.col("wanted.at") + REACH).cast("int")
    rows = pieces.select(
        "wanted.gram", F.lit(0).cast("long").alias("part"), "key", "id", "wanted.at", "wanted.low", "wanted.high", "text",
        start("low").alias("first"), start("high").alias("last"),
    )
    ready, known = split_large(rows)
    columns = ["gram", "part", "key", "id", "at", "low", "high", "text", "first", "last"]
    ready = ready.select(columns).repartition("gram", "part").sortWithinPartitions("gram", "part")
    runs = whole.union(ready.mapInArrow(sorted_runs, "key long, id long, low int, high int"))
    if known is not None:
        shifted = lambda c: (F.col(c) + F.col("at") - REACH).cast("int")
        runs = runs.union(known.select("key", "id", shifted("first"), shifted("last")))
    spans = runs.groupBy("key", "id").agg(F.collect_set(F.struct("low", "high")).alias("runs"))

    @arrow_udf("struct<bytes:long,removed:long,spans:long,kept:binary>")
    def strip(values: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, runs in zip(values, found, strict=True):
            data = np.frombuffer(zstandard.decompress(value.as_py()), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py() or ():
                depth[run["low"]] += 1
                depth[run["high"] + LENGTH] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            begins = np.count_nonzero(np.diff(gone, prepend=False) & gone)
            out.append({"bytes": len(data), "removed": int(gone.sum()), "spans": begins, "kept": data[~gone].tobytes()})
        kind = pa.struct([("bytes", pa.int64()), ("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())])
        return pa.array(out, kind)

    left = packed.join(spans, ["key", "id"], "left").select("id", strip("text", "runs").alias("left"))
    return left.select(
        F.nullif("id", F.lit(-(2**63))).alias("doc_id"),
        F.col("left.bytes").alias("n_bytes"),
        F.col("left.removed").alias("n_removed"),
        F.col("left.spans").alias("n_spans"),
        F.col("left.kept").alias("kept"),
    )
