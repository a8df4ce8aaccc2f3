"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the stage before it kept, and its result is written as Parquet
and read again, so that a lost executor costs no more than part of one stage.

NULL texts count as empty. Repeated rows are copies, of which one stays. Columns beyond those that the stages read
are carried along whatever their names, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import exact_dedup, near_dedup, packing, queries, secret_scan, toxicity
from tallyline.plans.workspace import scratch_path
from tallyline.sources.tables import read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value ``row``, so that no stage mistakes a column of the documents for its own."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_key``, as ids may be missing or repeated.

    They are written and read again, so that every later use sees the same keys. ``place`` is the order in which
    equals are kept: smallest ``doc_id`` first and NULL last.
    """
    path = scratch_path(docs.sparkSession, "corpus-rows")
    whole_rows(docs).withColumn("row_key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    place = F.struct(F.isnull("row.doc_id").alias("no_id"), "row.doc_id", "row_key")
    return docs.sparkSession.read.parquet(path).withColumn("place", place)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = queries.toxicity_labels(spark, sf_dir)
    scores = toxicity.toxicity_scores(whole_rows(docs), labels, id_col="row.doc_id", text_col="row.text")
    return scores.filter("predicted = 0").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    rows = numbered(docs)
    kept = exact_dedup.exact_duplicates(rows, "place", "row.text").filter("kept").select("doc_id.row_key")
    return rows.join(kept, "row_key", "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = numbered(docs)
    groups = near_dedup.near_duplicates(rows, "row_key", "row.text").select(F.col("doc_id").alias("row_key"), "component_id")
    kept = groups.join(rows.select("row_key", "place"), "row_key").groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(kept.select("first.row_key"), "row_key", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every secret; ``n_chars`` follows the new text."""
    scanned = secret_scan.scan_secrets(whole_rows(docs), text_col="row.text")
    masked = scanned.select("row", secret_scan.redact(F.col("row.text"), F.col("secret_spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the last stage's result, read from where it was written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
