"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), docs being what the stage before it
kept, and returns a DataFrame. All but the last return the columns of docs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jaccard, language, mixing, packing, quality
from tillroll.llm.tokens import tokenizer_path
from tillroll.sources.tables import read_source


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a learned language; drops those without letters or with no language ahead of the others."""
    found = language.language_of(F.col("text"), language.fit_languages(docs))
    return docs.withColumn("_found", found).where("_found.score >= 0.3").drop("_found")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs, read_source(spark, sf_dir, "labels"))
    return docs.withColumn("_score", quality.quality_score(F.col("text"), model)).where("_score >= 0.3").drop("_score")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates, once.

    Documents without an id, or with an id that another text has too, are kept
    unless they are near-duplicates themselves.
    """
    groups = jaccard.duplicate_groups(docs)
    kept = groups.where("row_key = kept_key").select("kept_key")
    return docs.join(kept, jaccard.row_key(docs) == kept["kept_key"], "left_semi").dropDuplicates(["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights, in training order."""
    whole = docs.select("doc_id", "text", "source", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return mixing.in_training_order(mixing.mix_sources(whole)).select("document.*")


def in_stored_order(docs: DataFrame) -> DataFrame:
    """The ids and texts of a stored table in the order they were written in; Spark itself reads large files first."""
    texts = ["doc_id", "text"]
    if not docs.inputFiles():
        return docs.select(*texts)
    stored = docs.metadataColumn("_metadata")
    file = F.regexp_extract(stored["file_name"], r"^part-(\d+)", 1).try_cast("long")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.select(*texts, file.alias("file"), stored["row_index"].alias("row"))
        .repartitionByRange(tasks, "file", "row")
        .sortWithinPartitions("file", "row")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 2048; sequence ids follow the training order."""
    return packing.pack_documents(in_stored_order(docs), tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is stored in the shared checkpoint folder and read again."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    folder = f"{base}/corpus-{uuid.uuid4().hex}"
    docs = read_source(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
