"""The corpus pipeline: from crawled documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns the packed pieces.  Between
stages the documents are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, line_spread, packing, quality_model, simhash
from marketlens.llm.jobs import MIN_QUALITY
from marketlens.llm.shared import settled
from marketlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    scored = quality_model.with_quality(rows, quality_model.fit_quality_model(docs))
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that ten or more sites share; ``n_chars`` follows the new text."""
    cleaned = line_spread.remove_shared_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first_of_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    packed = packing.pack_documents(docs, packing.default_rank_file())
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
