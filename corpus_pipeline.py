"""Turns the raw documents of a table folder into packed training windows.

Toxic documents go first, then near-copies, then passages that earlier documents have too, then
documents that hold benchmark passages; what is left is packed. Every stage but the last returns
the columns it got, and its result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.components import stored
from cohortcast.llm.decontamination import find_benchmark_passages, with_contamination
from cohortcast.llm.jobs import learned_toxicity
from cohortcast.llm.packing import pack
from cohortcast.llm.passages import repeated_passages, without_passages
from cohortcast.llm.simhash import near_duplicates
from cohortcast.llm.toxicity import without_toxic
from cohortcast.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the classifier, learned from the folder's labels, scores 0.7 or more."""
    return without_toxic(docs, learned_toxicity(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(copies, "near_copies"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too, and count the characters anew."""
    rest = without_passages(docs, stored(repeated_passages(docs), "repeats"))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which benchmark passages make up a twentieth or more."""
    found = with_contamination(find_benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))
    return docs.join(stored(found.where("contaminated").select("doc_id"), "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows of 1024."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
