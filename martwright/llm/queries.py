"""Queries that run each operator with its production settings over a full table in a Parquet data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    archive_reader,
    archive_writer,
    decontamination,
    jaccard_join,
    line_dedup,
    ngram_model,
    piece_coding,
    piece_model,
    quality_rules,
    site_templates,
    toxicity,
)
from martwright.llm.steps import store_compacted
from martwright.session import make_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically, based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and its remaining text's SHA-256."""
    deduplicated = line_dedup.dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    results = quality_rules.evaluate_quality(read_table(spark, sf_dir, "documents"))
    return results.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "out_of_range"
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs = read_table(spark, sf_dir, "documents")
    items = read_table(spark, sf_dir, "benchmark")
    return decontamination.flag_contaminated(docs, items)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, sf_dir, "documents")
    ).drop("n_rows")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on 80% of the labels, holding out the rest for evaluation."""
    return toxicity.train(docs, read_table(spark, sf_dir, "labels").where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted label and whether it was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    score = toxicity.score(F.col("text"), train_toxicity_model(spark, docs, sf_dir))
    scored = docs.select(
        "doc_id", (fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    extracted = site_templates.extract_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then summarize each page's record and resolved payload using only the written packages."""
    pages = read_table(spark, sf_dir, "pages")
    packages = archive_writer.write_packages(
        pages, make_scratch_path(spark, "archives"), datetime.now(UTC)
    )
    records = archive_reader.read_records(archive_reader.locate_records(packages))
    page_id = F.col("headers")[archive_writer.PAGE_ID_HEADER.lower()].cast("long")
    read_error = F.raise_error(F.concat_ws(": ", "path", "error"))
    summaries = records.select(
        F.when(F.isnull("error"), page_id).otherwise(read_error).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved = archive_reader.resolve_revisits(
        store_compacted(summaries), "page_id", "payload_bytes", "payload_digest"
    )
    payload_cols = [
        F.coalesce(f"original.{name}", name).alias(name)
        for name in ("payload_bytes", "payload_digest")
    ]
    return resolved.select(
        "page_id",
        *payload_cols,
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold(7) == 2
    model = ngram_model.train(
        docs.where(~held_out), make_scratch_path(spark, "ngram-model")
    )
    scores = ngram_model.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize `docs`, replacing `text` with `ids` and `n_tokens`, and flag whether the ids decode to the input text.

    The model defaults to `PIECE_MODEL` in the directory set by the TOKENIZER_DIR environment variable.
    """
    model = piece_model.load(
        docs.sparkSession,
        model_path or f"file://{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}",
    )
    # Carry a hash instead of the full text. `round_trips` holds it until the comparison result overwrites it.
    encoded = piece_coding.encode(
        docs.withColumn("round_trips", F.xxhash64(F.coalesce("text", F.lit("")))), model
    )
    hash_matches = F.xxhash64(piece_coding.decode(F.col("ids"), model)) == F.col(
        "round_trips"
    )
    return encoded.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "round_trips": hash_matches}
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
