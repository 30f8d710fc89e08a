"""The text pipeline: from raw documents to a deduplicated, mixed and tokenised corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.line_dedup import drop_common_lines
from cuadre.llm.mixing import cyclic_weights, mix_documents
from cuadre.llm.near_text import keep_one_of_each
from cuadre.llm.quality import keep_good_texts
from cuadre.llm.shared import written
from cuadre.llm.subwords import decode_documents, encode_documents


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_texts(docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share."""
    columns = docs.columns
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample each source's documents to its target weight."""
    return mix_documents(docs, cyclic_weights(docs, (5, 2, 1)))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with merge dropout, beside the text that the pieces decode to."""
    return decode_documents(encode_documents(docs)).select("doc_id", "pieces", F.col("decoded").alias("text"))


STAGES = [("quality rules", good_texts), ("line dedup", without_common_lines), ("near-duplicates", one_of_each),
          ("source mix", mixed), ("subword pieces", pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
