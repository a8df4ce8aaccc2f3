"""Passages that repeat across documents: the sentences of all lines are normalised, hashed and grouped over the whole corpus.

The earliest occurrence of a passage stays and the others can be removed. Occurrences are first grouped
within shares of the corpus and then across these, and the decision goes back the same way, so a
passage in every document is spread over the shares.
"""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyline.llm.secret_scan import redact
from tallyline.plans.workspace import checkpoint_root

# Words from which on repeated sentences that stand next to each other are a passage; less repeats by chance or as a heading.
# A passage whose first and last sentence are shared in part only is found by the sentences between them.
LEAST_WORDS = 20
SHARES = 256
SENTENCE_END = re.compile(r"[.!?]+(?:\s+|$)")
# Words from which on a sentence ends a unit. Shorter ones go with the next, as they repeat by chance.
SENTENCE_WORDS = 8
WORD = re.compile(r"[^\W_]+")
PASSAGES = "array<struct<start:int,end:int,place:int,words:int,digest:binary>>"


def sentences(line: str) -> list[str]:
    """A line cut into units; each cut depends on the sentence before it alone, so equal passages are cut alike."""
    cuts, before = [0], 0
    for end in SENTENCE_END.finditer(line):
        if len(line[before : end.start()].split()) >= SENTENCE_WORDS:
            cuts.append(end.end())
        before = end.end()
    return [line[a:b] for a, b in pairwise([*cuts, len(line)])]


def passages(text: str, separator: str, least_words: int) -> list[dict]:
    """Offsets, sizes and digests of the units of a text; case, punctuation and blanks do not count.

    Units without words are left out. The others have even places, and the odd places between them stand for two
    neighbours together, without words of their own. Lines are cut into sentences, each a unit. Paragraphs of several lines with
    ``least_words`` or more follow, at places that have no neighbours.
    """
    found: list[dict] = []
    paragraphs: list[dict] = []

    def add(to: list[dict], start: int, end: int, place: int, words: int, plain: str) -> None:
        digest = hashlib.blake2b(plain.encode(), digest_size=16).digest()
        to.append({"start": start, "end": end, "place": place, "words": words, "digest": digest})

    start, lines, together, before = 0, 0, [], ""
    for unit in [*text.split(separator), ""]:
        end, at, words = start + len(unit), start, []
        for part in sentences(unit) if separator == "\n" else [unit]:
            if own := WORD.findall(part.lower()):
                plain = " ".join(own)
                if found:
                    add(found, at, at + len(part), len(found), 0, f"{before}\n{plain}")
                add(found, at, at + len(part), len(found), len(own), plain)
                before = plain
                words += own
            at += len(part)
        if unit.strip():
            first, last = (first if lines else start), end
            lines += 1
            together += words
        else:
            if separator == "\n" and lines > 1 and len(together) >= least_words:
                add(paragraphs, first, last, -2 * len(paragraphs) - 2, len(together), " ".join(together))
            lines, together = 0, []
        start = end + len(separator)
    return found + paragraphs


def repeated_passages(
    docs: DataFrame, separator: str = "\n", least_words: int = LEAST_WORDS, widespread: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per unit of each repeated passage: ``doc_id, start, end, keep_id, keep_start, copies, kept``.

    Offsets are code points of the original text. ``kept`` marks the occurrence that stays, the one with the smallest
    id and then offset (``keep_id, keep_start``; a NULL id comes last), also if a text repeats its own lines. ``copies``
    counts all occurrences. Units are the sentences of each line. Repeated ones are listed if they have ``least_words`` together with those that are next
    to them elsewhere, too; with ``widespread``, so are shorter ones that occur that often. Paragraphs of ``least_words``
    are compared as well, however they are broken into lines, so passages may overlap. With
    ``separator="\\n\\n"`` the units are paragraphs only.

    NULL and empty texts have no passages, and an empty table gives no rows. Rows that repeat an id and its text are the
    same document: what stays in one stays in all. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)

    @arrow_udf(PASSAGES)
    def cut(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("place", pa.int32()), ("words", pa.int32()), ("digest", pa.binary())]))
        return pa.array((passages(t.as_py() or "", separator, least_words) for t in texts), kind)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = rows.select("row", "doc_id", F.inline(cut("text"))).withColumnRenamed("place", "number").checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "start")
    found = found.withColumns({"place": place, "share": F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARES))})
    shares = found.groupBy("digest", "share").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n"))
    places = shares.groupBy("digest").agg(F.min("first").alias("keep"), F.max("last").alias("last"), F.sum("n").alias("copies"))
    repeated = places.filter(~F.col("keep").eqNullSafe(F.col("last"))).drop("last")
    # The number less the rank among the repeated units of a row is the same for neighbours only.
    run = F.col("number") - F.row_number().over(Window.partitionBy("row").orderBy("number"))
    together = F.sum("words").over(Window.partitionBy("row", "run"))
    return (
        found.join(shares.select("digest", "share").join(repeated, "digest"), ["digest", "share"])
        .withColumn("run", run)
        .withColumn("together", together)
        .filter((F.col("words") > 0) & ((F.col("together") >= least_words) | (F.lit(widespread is not None) & (F.col("copies") >= (widespread or 0)))))
        .select(
            "doc_id", "start", "end", F.col("keep.doc_id").alias("keep_id"), F.col("keep.start").alias("keep_start"), "copies",
            F.col("place").eqNullSafe(F.col("keep")).alias("kept"),
        )
    )


def remove_passages(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages in ``repeats`` that don't stay; ``removed_spans`` keeps their original offsets."""
    spans = repeats.filter(~F.col("kept")).groupBy(F.col("doc_id").alias(id_col)).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed_spans"))
    joined = docs.drop("removed_spans").join(spans, id_col, "left")
    text = F.when(F.col("removed_spans").isNull(), F.col(text_col)).otherwise(redact(F.col(text_col), F.col("removed_spans"), ""))
    return joined.withColumn(text_col, text)
