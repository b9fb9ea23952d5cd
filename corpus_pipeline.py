"""Turns a table of documents into packed training sequences.

Each stage gets the documents that the stage before it kept. ``run`` applies them in order;
the output of every stage is written to shared storage and read again, so a later failure
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.language import UNDETERMINED, identify_languages, learn_languages
from turnstile.llm.packing import Capacity, pack_pieces, token_pieces
from turnstile.llm.quality import fit_quality, grade_documents
from turnstile.llm.queries import vocabulary, quality_grades
from turnstile.llm.similarity_join import similar_documents
from turnstile.session import materialize, run_dir
from turnstile.sources.tables import table_path

#: A training sequence. The limit on documents keeps very short ones from filling whole
#: sequences. A document may fill a sequence alone, so attention has no lower limit.
SEQUENCE = Capacity(tokens=2048, documents=32)


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely junk or abusive than good."""
    model = fit_quality(docs, quality_grades(spark.read.parquet(table_path(tables, "labels"))))
    return grade_documents(docs, model, 2).where("selected").select(docs.columns)


def select_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a language: those with no letters, or no text."""
    named = identify_languages(docs, learn_languages(docs))
    return named.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Ids only choose within a group: documents without an id, or with the id of another
    text, stay unless their text is a near copy. A document without an id is kept only
    where none of its group has one."""
    key = F.xxhash64("doc_id", "text")
    groups = similar_documents(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    ids = docs.groupBy(key.alias("_key"), "doc_id").agg(F.count("*").alias("_rows")).join(groups.distinct(), "_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = materialize(ids.groupBy("component_id").agg(F.min(F.struct(order.alias("order"), "_rows")).alias("first")))
    kept = kept.select(F.col("first.order._key").alias("_key"), F.col("first._rows").alias("_rows"))
    rows = docs.withColumn("_key", key).join(kept, "_key")
    # Only rows that repeat both id and text are left to thin out.
    once = rows.where("_rows = 1").unionByName(rows.where("_rows > 1").dropDuplicates(["_key"]))
    return once.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every token of the remaining documents in sequences of 2048, with pieces of at
    most 32 documents in each."""
    pieces = token_pieces(docs, vocabulary("byte_bpe_50k.json"), 0, SEQUENCE.tokens)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece", "start", "ids_crc32"], SEQUENCE)


STAGES = [
    ("quality classifier", select_quality),
    ("language identification", select_language),
    ("near-duplicate join", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, folder = spark.read.parquet(table_path(tables, "documents")), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
