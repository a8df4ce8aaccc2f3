"""Phrases whose words stand together more often than their parts would by chance.

The words of the corpus are cut into shards of one language. Each shard gets an FM-index over its word ids,
ordered by the next four words, as no phrase has more than five. In it, all places where a phrase begins are
one interval. The Burrows-Wheeler transform tells which words stand to the left of an interval and where the
intervals of the phrases so extended lie. Each of these lies within the interval of the phrase that it extends to
the right, so one step tells both extensions apart. After each step the counts of all shards are added up,
and only phrases that are frequent in the whole corpus are extended further.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.workspace import scratch_path, shuffles_freed

# Words after which a shard is closed; a language with fewer of them in a task has a smaller one.
SHARD_WORDS = 1_500_000
# Bytes of text that are cut into words at a time.
SLICE_BYTES = 4_000_000
LONGEST = 5
# Spark writes no table with more.
MOST_BUCKETS = 100_000
# Stands in a shard wherever no phrase may continue.
BREAK = "\n"
BREAKS = r"[.,;:!?\x0A-\x0D]+"

INDEX = "shard long, lang string, words array<string>, starts array<int>, sizes array<int>, bwt binary"
# A place is a shard and the start of an interval in it, in one number.
START_BITS = 31
EXTENSIONS = "prefix long, suffix long, place long, size int"


def words_of(texts: pa.Array) -> pa.Array:
    """The words of all texts, one after another, with a ``BREAK`` after each piece of text."""
    plain = pc.replace_substring(pc.ascii_lower(texts), "\t", " ")
    cut = pc.split_pattern(pc.binary_join_element_wise(pc.replace_substring_regex(plain, BREAKS, f" {BREAK} "), BREAK, " "), " ")
    words = pc.list_flatten(cut)
    return words.filter(pc.not_equal(words, ""))


def transform(ids: np.ndarray) -> np.ndarray:
    """The word before each place, the places being ordered by the four words from there on.

    The end of the words joins up with their beginning.
    """
    rank, order = ids.astype(np.int64), np.arange(len(ids))
    for step in (1, 2):
        key = rank * (rank.max() + 1) + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return np.roll(ids, 1)[order]


def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An index row for every ``SHARD_WORDS`` words of a language in this task, and one for the rest."""
    waiting: dict[str, list[pa.Array]] = {}
    made = 0

    def index(lang: str) -> pa.RecordBatch:
        nonlocal made
        coded = pa.concat_arrays([pa.array([BREAK]), *waiting.pop(lang)]).dictionary_encode()
        ids = coded.indices.to_numpy()
        sizes = np.bincount(ids).astype(np.int32)
        starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        row = [(TaskContext.get().partitionId() << 12) + made, lang, coded.dictionary.to_pylist(), starts, sizes, transform(ids).tobytes()]
        made += 1
        del coded, ids
        pa.default_memory_pool().release_unused()
        kinds = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], [f.split()[0] for f in INDEX.split(", ")])

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            slices = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(slices)) + 1):
                waiting.setdefault(lang, []).append(words_of(texts.slice(part[0], len(part))))
                while sum(len(w) for words in waiting.values() for w in words) >= SHARD_WORDS:
                    yield index(max(waiting, key=lambda x: sum(map(len, waiting[x]))))
    for lang in list(waiting):
        yield index(lang)


def extend(bwt: np.ndarray, starts: np.ndarray, sizes: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, ...]:
    """All phrases that are one word longer than the given ones and begin and end with one of these.

    A phrase is given by its interval and its name. Returns the name of the phrase without its last word, that
    without its first word, and the start and size of the interval.
    """
    order = np.argsort(starts)
    starts, sizes, names = starts[order].astype(np.int64), sizes[order].astype(np.int64), names[order]
    n, distinct = len(bwt), int(bwt.max()) + 1
    parents = np.repeat(np.arange(len(starts)), sizes)
    rows = np.arange(len(parents)) + (starts - np.cumsum(sizes) + sizes)[parents]
    pairs, counts = np.unique(parents * distinct + bwt[rows], return_counts=True)
    parents, words = pairs // distinct, pairs % distinct
    # Words before the interval in the transform, in order of word and row: the place in it is that of the new interval.
    ranks = np.sort(bwt * np.int64(n) + np.arange(n))
    begin = np.searchsorted(ranks, words * n + starts[parents])
    around = np.searchsorted(starts, begin, "right") - 1
    known = (around >= 0) & (begin < starts[around] + sizes[around])
    return names[around[known]], names[parents[known]], begin[known], counts[known]


def extend_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in EXTENSIONS.split(", ")]
    for batch in batches:
        for i in range(len(batch)):
            bwt = np.frombuffer(batch["bwt"][i].as_buffer(), np.int32)
            places, sizes, known = (batch["known"][i].values.field(x).to_numpy() for x in ("place", "size", "name"))
            prefix, suffix, begin, counts = extend(bwt, places & (1 << START_BITS) - 1, sizes, known)
            places = (batch["shard"][i].as_py() << START_BITS) + begin
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (prefix, suffix, places, counts.astype(np.int32))], names)


def frequent(places: DataFrame, keys: list[str], least: int, path: str) -> DataFrame:
    """The rows of ``places`` whose phrase occurs ``least`` times or more in all shards together.

    ``n`` is that count, and ``name`` a number for the phrase: its first place in the first shard.
    """
    same = Window.partitionBy(*keys)
    found = places.withColumns({
        "n": F.sum(F.col("size").cast("long")).over(same),
        "name": F.min("place").over(same),
    })
    found.filter(F.col("n") >= least).write.parquet(path)
    return places.sparkSession.read.parquet(path)


def frequent_phrases(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of two to five words that occur ``least`` times or more in a language, and the words of each language.

    The phrases have the columns ``lang, phrase, n_words, n, heads, tails, name, prefix, suffix``: ``heads[i]`` and ``tails[i]`` say how often
    the first and the last i + 1 words occur; ``prefix`` and ``suffix`` are the names of the phrases without the last and
    without the first word. The second table has ``lang`` and ``n``, the number of all its words.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Shards stay where they are when intervals are joined to them: in buckets, about one for each task.
    table = f"phrase_index_{uuid.uuid4().hex}"
    written = texts.mapInArrow(index_shards, INDEX).write.option("compression", "zstd").option("path", f"{folder}/index")
    buckets = max(1, min(texts.rdd.getNumPartitions(), MOST_BUCKETS))
    written.bucketBy(buckets, "shard").saveAsTable(table)
    shards = spark.table(table)
    words = shards.select("shard", "lang", F.inline(F.arrays_zip("words", "starts", "sizes"))).toDF("shard", "lang", "word", "start", "size")
    place = F.shiftleft("shard", START_BITS) + F.col("start")
    words = words.filter(F.col("word") != BREAK).select("lang", "word", place.alias("place"), "size")
    words.groupBy("lang").agg(F.sum("size").alias("n")).write.parquet(f"{folder}/totals")

    places = frequent(words, ["lang", "word"], least, f"{folder}/places-1")
    known = places.dropDuplicates(["name"]).select("name", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    phrases = None
    for size in range(2, LONGEST + 1):
        located = places.select(F.shiftright("place", START_BITS).alias("shard"), F.struct("place", "size", "name").alias("known"))
        intervals = located.repartition(buckets, "shard").groupBy("shard").agg(F.collect_list("known").alias("known"))
        longer = shards.select("shard", "bwt").join(intervals, "shard").select("shard", "bwt", "known").mapInArrow(extend_shards, EXTENSIONS)
        places = frequent(longer, ["prefix", "suffix"], least, f"{folder}/places-{size}")
        begin = known.select(F.col("name").alias("prefix"), "lang", F.col("phrase").alias("begin"), "heads")
        end = known.select(F.col("name").alias("suffix"), "last", "tails")
        (
            places.dropDuplicates(["name"])
            .join(begin, "prefix")
            .join(end, "suffix")
            .select(
                "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), F.lit(size).alias("n_words"), "n",
                F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"), "name", "prefix", "suffix", "last",
            )
            .write.parquet(f"{folder}/phrases-{size}")
        )
        known = spark.read.parquet(f"{folder}/phrases-{size}")
        phrases = known if phrases is None else phrases.unionByName(known)
    # Only the entry in the catalogue goes; the files lie in the checkpoint folder.
    spark.sql(f"DROP TABLE {table}")
    return phrases.drop("last"), spark.read.parquet(f"{folder}/totals")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to five words that occurs ``a >= least`` times scores ``floor(1000 * a * n / (l * r))``, where n counts the
    words of its language, and l and r how often its two parts occur. It is cut where it scores lowest, and
    first of all where several cuts do. Phrases that only occur within the same longer one are left out.

    Only A-Z are put in lower case, so letters such as É keep theirs. Texts without a language count as ``und``. NULL and empty texts
    hold no words, repeated rows count as often as they occur, and an empty table gives no rows. Other columns are not read.
    """
    with shuffles_freed(docs.sparkSession):
        phrases, totals = frequent_phrases(docs, least, text_col, lang_col)
    within = phrases.select((F.col("n_words") - 1).alias("n_words"), F.explode(F.array("prefix", "suffix")).alias("name"), "n")
    whole = phrases.join(within, ["n_words", "name", "n"], "left_anti").withColumnRenamed("n", "a").join(totals, "lang")
    # Products of counts may pass 64 bits; decimals of 38 digits hold them exactly.
    cut = """transform(sequence(1, n_words - 1), k -> struct(
        (cast(1000 * a as decimal(20, 0)) * cast(n as decimal(18, 0)))
            div (cast(heads[k - 1] as decimal(18, 0)) * cast(tails[n_words - k - 1] as decimal(18, 0))) as score,
        k, heads[k - 1] as l, tails[n_words - k - 1] as r))"""
    scored = whole.withColumn("cut", F.array_min(F.expr(cut))).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
