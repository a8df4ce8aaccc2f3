"""Near-duplicate documents by a chosen-path set similarity join with an exact second step.

A document is the set of its shingles, and a minwise signature stands for the set. Each of many trees
branches the documents: a node picks one place of the signature, and those that agree there go on
together. Like documents part in one tree but hardly in all, so a document that meets no like one in any tree
has no links. These are most, and only their signatures are ever moved.

The others are joined on their full sets. Shingles are put in order, rarest first. Two linked documents have
so much in common that they share one of the first few, whatever the size of their group. Documents with too
many shingles of their own drop out, as do pairs that can't reach the similarity by their counts alone.

Documents with equal sets are folded into one beforehand. In a large group of near copies each is first compared with
a single leader. Only documents that this leaves apart are compared with all others that they may be like.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tallyline.llm.components import connected, roots
from tallyline.llm.order_minhash import ODD, mixed
from tallyline.plans.workspace import checkpoint_root, shuffles_freed

WORDS = 5
SIMILARITY = 75  # percent
# Places of a signature, trees and their depth. Two in a million pairs at the threshold meet in none of the trees.
PLACES = 64
TREES = 24
DEPTH = 3
# The most members of a node whose signatures are compared; all members of a larger one count as having like ones.
SMALL = 100
# Equal places from which a pair is worth confirming: about five standard deviations below the threshold.
LIKELY = 30
# Stands for a NULL id.
LAST_KEY = 2**63 - 1

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
TREE_SEEDS = mixed(np.arange(1, TREES + 1, dtype=np.uint64))
PLACE_FACTORS = mixed(np.arange(1001, PLACES + 1001, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``WORDS`` words; of the whole if it has fewer words."""
    raw = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    edges = np.flatnonzero(np.diff(BLANK[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word is the sum of its bytes, hashed together with their places in it.
    inside = np.arange(len(raw)) - np.repeat(np.append(starts, 0), np.diff(np.concatenate(([0], starts[1:], [len(raw)])), append=len(raw)))
    letters = mixed((inside.astype(np.uint64) << np.uint64(8)) + raw + np.uint64(1))
    letters[BLANK[raw]] = 0
    words = mixed(np.add.reduceat(letters, starts))
    count = min(WORDS, len(words))
    sums = np.zeros(len(words) - count + 1, np.uint64)
    for i in range(count):
        sums = sums * ODD + words[i : len(words) - count + 1 + i]
    return np.unique(mixed(sums + np.uint64(count)))


def signature(found: np.ndarray) -> np.ndarray:
    """For each place the smallest of all shingles under its own hash, cut to 32 bits."""
    return np.array([(found * factor).min() >> np.uint64(32) for factor in PLACE_FACTORS], np.uint32)


def ends(signatures: np.ndarray) -> np.ndarray:
    """The nodes that documents reach in every tree, as (documents, trees)."""
    nodes = np.tile(TREE_SEEDS, (len(signatures), 1))
    for _ in range(DEPTH):
        place = (nodes >> np.uint64(40)) % np.uint64(PLACES)
        nodes = mixed(nodes * ODD + np.take_along_axis(signatures, place.astype(np.int64), 1))
    return nodes.view(np.int64)


def likely(groups: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Equal places of all pairs of a small node; 0 where they are too few or the two are in one group."""
    equal = np.stack([np.count_nonzero(signatures == row, axis=1) for row in signatures])
    equal[(equal < LIKELY) | (groups == groups[:, None])] = 0
    return equal


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= SIMILARITY * (len(x) + len(y) - both)


def candidates(nodes: np.ndarray, groups: np.ndarray, signatures: np.ndarray) -> list[list[int]]:
    """The members of a small node that have likely partners in other groups, as sets with no such pair between them."""
    near = likely(groups, signatures) > 0
    left, found = near.any(axis=1), []
    while left.any():
        part = np.arange(len(nodes)) == left.argmax()
        while (more := part | near[part].any(axis=0)).sum() > part.sum():
            part = more
        found.append(np.unique(nodes[part]).tolist())
        left &= ~part
    return found


def new_links(groups: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray]) -> list[dict]:
    """Confirmed links between the groups of some documents, as few as it takes to join them."""
    equal, groups, links = likely(groups, signatures), groups.copy(), []
    for i, j in zip(*np.nonzero(np.triu(equal)), strict=True):
        if groups[i] != groups[j] and similar(sets[i], sets[j]):
            links.append({"a": int(groups[i]), "b": int(groups[j])})
            groups[groups == groups[i]] = groups[j]
    return links


def digest(found: np.ndarray) -> bytes:
    return np.array([np.bitwise_xor.reduce(mixed(found * factor)) for factor in PLACE_FACTORS[:2]]).tobytes()


def columns(members: pa.Array) -> list:
    """Ids, then signatures and sets of shingles if there are any, of documents to compare."""
    out = []
    for i, field in enumerate(members.type):
        values = members.field(i)
        if field.name == "signature":
            out.append(np.frombuffer(b"".join(values.to_pylist()), np.uint32).reshape(-1, PLACES))
        elif field.name == "set":
            out.append([s.values.to_numpy() for s in values])
        else:
            out.append(np.array(values))
    return out


@arrow_udf(StructType().add("n", LongType()).add("digest", BinaryType()).add("signature", BinaryType()))
def sketch(texts: pa.Array) -> pa.Array:
    found = [shingles(t.as_py()) for t in texts]
    columns = [len(s) for s in found], map(digest, found), (signature(s).tobytes() if len(s) else None for s in found)
    kinds = pa.int64(), pa.binary(), pa.binary()
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n", "digest", "signature"])


@arrow_udf(StructType().add("digest", BinaryType()).add("set", ArrayType(LongType())))
def shingle_sets(texts: pa.Array) -> pa.Array:
    found = [shingles(t.as_py()) for t in texts]
    sets = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(map(digest, found), pa.binary()), sets], ["digest", "set"])


@arrow_udf(ArrayType(LongType()))
def tree_nodes(signatures: pa.Array) -> pa.Array:
    found = ends(np.stack([np.frombuffer(s.as_py(), np.uint32) for s in signatures])) if len(signatures) else []
    return pa.array(list(found), pa.list_(pa.int64()))


@arrow_udf(ArrayType(ArrayType(LongType())))
def worth_comparing(members: pa.Array) -> pa.Array:
    found = (columns(node.values) for node in members)
    return pa.array((candidates(ids, ids, signatures) for ids, signatures in found), pa.list_(pa.list_(pa.int64())))


@arrow_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
def links(members: pa.Array) -> pa.Array:
    return pa.array((new_links(*columns(pair.values)) for pair in members), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def with_company(classes: DataFrame) -> DataFrame:
    """The ``id`` of all documents of ``classes`` (``id, signature``) that meet a like one in some tree."""
    rows = classes.select("id", F.explode(tree_nodes("signature")).alias("bucket"))
    met = rows.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).filter("size > 1").checkpoint()
    small = met.filter(F.col("size") <= SMALL).join(classes.select("id", "signature"), "id")
    compared = small.groupBy("bucket").agg(F.collect_list(F.struct("id", "signature")).alias("members"))
    alike = compared.select(F.explode(F.flatten(worth_comparing("members"))).alias("id"))
    return alike.union(met.filter(F.col("size") > SMALL).select("id")).distinct()


def rare_shingles(sets: DataFrame) -> DataFrame:
    """The shingles by which documents of ``sets`` (``id, set``) find all that they are linked with.

    Returns ``shingle, id, n, shared``: the size of the set, and how many of it occur in other documents, too. Linked
    documents have three quarters of each in common, so one of these comes before the last three quarters of both.
    """
    rows = sets.select("id", F.size("set").alias("n"), F.explode("set").alias("shingle"))
    rows = rows.withColumn("documents", F.count("*").over(Window.partitionBy("shingle"))).filter("documents > 1")
    one = Window.partitionBy("id")
    rows = rows.withColumns({"place": F.row_number().over(one.orderBy("documents", "shingle")), "shared": F.count("*").over(one)})
    return rows.filter(100 * (F.col("shared") - F.col("place") + 1) >= SIMILARITY * F.col("n")).select("shingle", "id", "n", "shared")


def within_reach(a: str, b: str) -> Column:
    """Whether two documents would reach the similarity if they had all in common that either shares with any."""
    most = F.least(f"{a}.shared", f"{b}.shared")
    return (100 + SIMILARITY) * most >= SIMILARITY * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of documents whose full sets reach the similarity."""
    a, b = (sets.select(F.col("id").alias(c), F.struct("id", "signature", "set").alias(f"of_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").select(F.inline(links(F.array("of_a", "of_b")))).checkpoint()


def all_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all linked documents of ``sets`` (``id, signature, set``)."""
    doc = F.struct("id", "n", "shared")
    # The leader has the fewest shingles of its own: in a group of edited copies, that is the one closest to the original.
    first = F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "id", "n", "shared")).over(Window.partitionBy("shingle"))
    rows = rare_shingles(sets).select("shingle", doc.alias("doc"), first.alias("leader")).checkpoint()
    led = rows.filter((F.col("doc.id") != F.col("leader.id")) & within_reach("doc", "leader"))
    led = led.groupBy(F.col("doc.id").alias("a"), F.col("leader.id").alias("b")).count()
    first_links = confirmed(led.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")), sets)

    # Any two groups that are still apart are linked, if at all, by a document outside the leader's group.
    groups = roots(first_links)
    group = lambda side: groups.select(F.col("node").alias(f"{side}_id"), F.col("component").alias(f"{side}_group"))
    rows = rows.withColumns({"doc_id": F.col("doc.id"), "leader_id": F.col("leader.id")})
    rows = rows.join(group("doc"), "doc_id", "left").join(group("leader"), "leader_id", "left")
    rows = rows.select("shingle", "doc", F.coalesce("doc_group", "doc_id").alias("group"), F.coalesce("leader_group", "leader_id").alias("main")).checkpoint()
    outside = rows.filter("group != main").select("shingle", F.col("doc").alias("other"), F.col("group").alias("other_group"))
    apart = rows.join(outside, "shingle").filter((F.col("group") != F.col("other_group")) & within_reach("doc", "other"))
    pairs = apart.select(F.least("doc.id", "other.id").alias("a"), F.greatest("doc.id", "other.id").alias("b")).distinct()
    return first_links.union(confirmed(pairs, sets))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``WORDS``-word shingles have a Jaccard similarity of ``SIMILARITY``
    percent. ``component_id`` is the smallest id that links lead to, and that document is kept. NULL,
    empty and blank texts have no shingles and stand alone. Ids are whole numbers; NULL ids come last and count
    as one. Repeated rows have equal results. Texts of one id and different sets are one document if
    that id is the smallest that has them. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    with shuffles_freed(docs.sparkSession):
        sketches, members = sketches_and_components(docs, id_col, text_col)
    last = F.lit(LAST_KEY)
    return (
        sketches.join(members.select("digest", "component"), "digest", "left")
        .withColumn("component", F.coalesce("component", "key"))
        .select(
            F.nullif("key", last).alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.nullif("component", last).alias("component_id"),
            (F.col("key") == F.col("component")).alias("kept"),
        )
    )


def sketches_and_components(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``key, n, digest`` of every document, and the ``component`` of every ``digest``."""
    last = F.lit(LAST_KEY)
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("key"), F.col(text_col).alias("text"))
    sketches = keyed.select("key", sketch("text").alias("s")).select("key", "s.*").checkpoint()
    # Different texts may have the same key, so they are told apart by their digests.
    classes = sketches.filter("n > 0").groupBy("digest").agg(F.min("key").alias("key"), F.max("signature").alias("signature"))
    classes = classes.withColumn("id", F.xxhash64("digest")).checkpoint()
    company = classes.join(with_company(classes), "id").checkpoint()
    sets = keyed.join(company.select("key").distinct(), "key").select(shingle_sets("text").alias("s")).select("s.*")
    sets = sets.dropDuplicates(["digest"]).join(company.drop("key"), "digest").select("id", "signature", "set").checkpoint()
    a, b = (company.select(F.col("id").alias(c), F.col("key").alias(f"key_{c}")) for c in "ab")
    joined = connected(all_links(sets).join(a, "a").join(b, "b").select(F.col("key_a").alias("a"), F.col("key_b").alias("b")))
    members = classes.join(joined, F.col("key") == F.col("node"), "left")
    return sketches.drop("signature"), members.select("digest", F.coalesce("component", "key").alias("component")).checkpoint()
