"""The corpus operators applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    bpe_automaton,
    collocations,
    exact_dedup,
    html_extraction,
    licence_scan,
    line_dedup,
    near_dedup,
    order_minhash,
    packing,
    secret_scan,
    suffix_dedup,
    token_alignment,
    toxicity,
)
from tallyline.sources.tables import read_table


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stands for all documents of the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, base, "documents"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document, as counts and spans."""
    return secret_scan.secret_report(read_table(spark, base, "documents"))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from these."""
    encode, decode = bpe_automaton.codec(spark)
    return (
        read_table(spark, base, "documents")
        .select("doc_id", encode("text").alias("ids"))
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2(decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """The lines and paragraphs that repeat earlier ones anywhere in the corpus, with their offsets."""
    return line_dedup.repeated_passages(read_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The training sequence and position of every piece of every document."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices in all documents."""
    return licence_scan.licence_notices(read_table(spark, base, "documents"))


def edit_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness."""
    return order_minhash.edit_fingerprints(read_table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one of it stays."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"))


def held_out() -> Column:
    """Whether a document belongs to the quarter whose labels only serve to measure scores."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_labels(spark: SparkSession, base: str) -> DataFrame:
    """The labels to learn toxicity from."""
    return read_table(spark, base, "labels").filter(~held_out()).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is, and whether its label was held out."""
    scores = toxicity.toxicity_scores(read_table(spark, base, "documents"), toxicity_labels(spark, base))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is long strings that occur elsewhere too, and a digest of the rest."""
    left = suffix_dedup.remove_repeats(read_table(spark, base, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return html_extraction.main_text(pages, html_extraction.fit_extractor(spark)).withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words stand together most notably."""
    return collocations.collocations(read_table(spark, base, "documents"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.alignment_report(read_table(spark, base, "documents"))
