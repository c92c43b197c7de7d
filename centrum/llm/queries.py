"""Whole-table jobs of this package: (spark, root) in, one row per document, page or vector out.

``root`` holds the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Token vocabularies are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import (decontamination, encoding, language_id, line_quality, main_text, neighbour_graph, packing,
                         personal_data, phrases, shared_lines, shingle_join, token_alignment,
                         token_files)
from centrum.session import output_path, write_table
from centrum.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2


def word_vocabulary() -> str:
    return encoding.vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def fold(parts: int) -> Column:
    """The part, from 0, that a document's id puts it in."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = language_id.fit(docs.where(fold(5) != 0))
    return (language_id.identify(docs, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    model = line_quality.fit(docs, read_table(spark, root, "labels").where(fold(3) != 1))
    return (line_quality.score(docs, model)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    every = [F.col(f"found_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *[F.size(f"found_{kind}").cast("bigint").alias(f"n_{kind}") for kind in base],
                        F.sha2(personal_data.listed(*every[:len(base)]), 256).alias("base_sha256"),
                        personal_data.listed(*every).alias("spans"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token files and report every document as the files hold it."""
    path = output_path(spark, "token_files")
    path = path if "://" in path or path.startswith("file:") else os.path.abspath(path)
    token_files.write_token_files(read_table(spark, root, "documents"), path, word_vocabulary(), END_ID)
    return token_files.read_token_files(spark, path)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece, its ids as a checksum."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), word_vocabulary(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it comes from."""
    found = decontamination.find_benchmark_text(read_table(spark, root, "documents"),
                                                read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    found = main_text.extract_main_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, directly or through others."""
    return shingle_join.near_duplicates(read_table(spark, root, "documents"), width=3, similarity=0.9)


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    return neighbour_graph.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents have; the text as a checksum."""
    kept = shared_lines.drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of two or three words that keep together best in each language."""
    return phrases.strongest_phrases(read_table(spark, root, "documents").select("lang", "text"))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document; the groups as a checksum."""
    a = encoding.vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    b = Path(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY).read_bytes()
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"), a, b)
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    aligned = write_table(aligned.withColumn("groups", digest), output_path(spark, "token_alignments"))
    return token_alignment.weigh_links(aligned, a, b).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
