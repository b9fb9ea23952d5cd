"""Jobs over landed tables with the settings used in production: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.chat import format_conversations, loss_text, parse_conversation
from turnstile.llm.inner_product import largest_products, to_integers
from turnstile.llm.language import identify_languages, learn_languages
from turnstile.llm.packing import pack_pieces, token_pieces
from turnstile.llm.page_text import extract_main_text
from turnstile.llm.posting_lists import nearest_neighbours
from turnstile.llm.personal_data import find_personal_data
from turnstile.llm.quality import fit_quality, grade_documents
from turnstile.llm.resampling import resample
from turnstile.llm.sentencepieces import encode_pieces
from turnstile.llm.similarity_join import similar_documents
from turnstile.llm.token_files import read_token_files, write_token_files
from turnstile.session import run_dir
from turnstile.sources.tables import table_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    """A quarter of the ids, kept out of learning to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_grades(labels: DataFrame) -> DataFrame:
    """Ratings as grades: 0 for junk, 1 for readable but abusive text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic"))
    return labels.where("quality is not null and toxic is not null").select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document, the probability that it is good, and whether it is
    selected for training."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = fit_quality(docs, quality_grades(_table(spark, tables, "labels")))
    return grade_documents(docs, model, 2).drop("text")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding."""
    vectors = _table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"))


def largest_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 embeddings with the largest integer inner product with every hundredth one."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", to_integers().alias("embedding"))
    return largest_products(vectors, vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to nine tenths."""
    return similar_documents(_table(spark, tables, "documents"), 3, (90, 100))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text."""
    read = format_conversations(turns).withColumn("turns", parse_conversation(F.col("formatted")))
    read = read.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens packed into as few sequences of 2048 as possible."""
    pieces = token_pieces(_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"), 0, 2048)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, ["doc_id", "piece", "start", "ids_crc32"])


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place and checksum in the binary token files of the corpus."""
    folder = run_dir(spark, "token-files")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{os.path.abspath(folder)}"
    files = write_token_files(_table(spark, tables, "documents"), folder, vocabulary("word_bpe_49k.json"), 1)
    rows = read_token_files(spark, folder, files)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(_table(spark, tables, "pages"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(_held_out(F.col("doc_id")), F.lit(False))
    model = learn_languages(docs.where(~held_out))
    named = identify_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sentence_piece_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SentencePiece token count and checksum, with the parity check."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    rows = encode_pieces(docs, vocabulary("piece_bpe_32k.model"))
    return rows.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "verified")


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn towards the wording of the benchmark texts."""
    rows = resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds addresses, card and phone numbers, with a digest of those
    in their usual forms."""
    rows = find_personal_data(_table(spark, tables, "documents"))
    digest = F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256")
    return rows.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans")
