"""Jobs over a folder of text tables: each applies one operator to a whole table.

Token ids come from the tokenizer files in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.components import stored
from cohortcast.llm.decontamination import find_benchmark_passages, with_contamination
from cohortcast.llm.hard_negatives import hard_negatives
from cohortcast.llm.language import identify_languages, train_languages
from cohortcast.llm.packing import pack
from cohortcast.llm.passages import repeated_passages
from cohortcast.llm.phrases import collocations
from cohortcast.llm.quality import learn_rules, text_statistics, verdict, with_features
from cohortcast.llm.simhash import near_duplicates
from cohortcast.llm.token_files import read_token_files, write_token_files
from cohortcast.llm.toxicity import ToxicityModel, labelled_sample, score_toxicity, train_toxicity
from cohortcast.llm.vector_packing import pack_vectors
from cohortcast.session import run_dir
from cohortcast.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training windows of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose parts most often stand together, over all documents."""
    return collocations(_table(spark, folder, "documents"))


def fewest_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in as few windows of 2048 tokens as possible, with a checksum of each piece's ids."""
    pieces = pack_vectors(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th embedding, by inner products in steps of 1/256.

    Embeddings without a label, or with a null or non-finite component, take no part. Where the id is
    divisible by 7 the label moves on by one of ten.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").where(finite).select(
        "vec_id", label.cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives(rows, rows.where("vec_id % 50 = 0"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    target = run_dir(spark, "token_files")
    write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), target)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document: fingerprints of 4-word runs, linked at 4 bits or fewer."""
    found = near_duplicates(_table(spark, folder, "documents"), radius=4, words=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in 13-word benchmark passages, the items found, and the verdict."""
    found = with_contamination(find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def _fold(folds: int) -> Column:
    """A document's part of ``folds``, from the checksum of its id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def learned_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """The classifier, learned from labelled documents outside the held-out third."""
    labels = _table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return train_toxicity(labelled_sample(_table(spark, folder, "documents"), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and 1 where it is 0.7 or more."""
    scored = score_toxicity(_table(spark, folder, "documents"), learned_toxicity(spark, folder))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    documents = _table(spark, folder, "documents")
    found = identify_languages(documents, train_languages(documents.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Texts of under 10 words, or with over a fifth of their words in repeated runs, fail. The others
    are judged by rules learned from the labelled ones among them.
    """
    repeated = 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    found = stored(text_statistics(_table(spark, folder, "documents")).withColumn("base_failed", (F.col("n_words") < 10) | repeated), "quality")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    rules = learn_rules(with_features(found.where("not base_failed")).join(labels, "doc_id"))
    kept = ~F.col("base_failed") & verdict(rules)
    return with_features(found).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of 50 words or more that an earlier document has too, with that document."""
    return repeated_passages(_table(spark, folder, "documents"))
