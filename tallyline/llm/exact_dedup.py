"""Exact duplicates: a tree merge of sorted digest runs.

Every document is reduced to a digest of its text without white space and dealt to one of
many runs. Rounds then merge ``FAN_IN`` neighbouring runs at a time: each round sorts and merges
the entries of equal digest and keeps the best document and the number of copies, until one
run is left. The decision travels back down the same tree, so a text that makes up a third of
the corpus is spread over its runs both ways and never meets in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.plans.workspace import checkpoint_root

# Blanks that do not count when texts are compared: space, tab and the line breaks.
BLANKS = r"[\x20\x09-\x0D]+"
# Rounds of the merge and how many runs each one merges: FAN_IN ** ROUNDS runs to begin with.
ROUNDS = 3
FAN_IN = 16


def normalised(text: Column) -> Column:
    """The text as it is compared: without blanks; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def merge_round(runs: DataFrame) -> DataFrame:
    """Merge every ``FAN_IN`` neighbouring runs into one, an entry per digest in each."""
    return runs.groupBy("text_sha256", F.floor(F.col("run") / FAN_IN).alias("run")).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the longest
    original stays, then the smallest id; a NULL id comes last. NULL, empty and blank texts are
    all equal. Rows that repeat an id and its text count as copies and share one decision.
    Other columns are ignored; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    entries = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
    ).checkpoint()
    run = F.pmod(F.xxhash64("doc_id", "chars"), F.lit(FAN_IN**ROUNDS))
    best = F.struct((-F.col("chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    leaves = entries.withColumns({"run": run, "best": best, "copies": F.lit(1).cast("long")})

    levels = [merge_round(leaves)]
    for _ in range(ROUNDS - 1):
        levels.append(merge_round(levels[-1]))

    def hand_down(decided: DataFrame, level: DataFrame) -> DataFrame:
        """Give each entry of a level the decision of the run that it was merged into."""
        below = level.select("text_sha256", "run", F.floor(F.col("run") / FAN_IN).alias("parent"))
        return below.join(decided.withColumnRenamed("run", "parent"), ["text_sha256", "parent"]).drop("parent")

    decided = reduce(hand_down, reversed(levels[:-1]), levels[-1])
    return (
        leaves.select("doc_id", "text_sha256", F.floor(F.col("run") / FAN_IN).alias("run"))
        .join(decided, ["text_sha256", "run"])
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
            "text_sha256",
        )
    )
