"""Training-data jobs over a folder of source tables.

Every function takes a session and the folder that holds ``documents``, ``benchmark``,
``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``, and returns a DataFrame
over the whole table. Vocabularies are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from procnet.llm.collocations import collocations
from procnet.llm.decontamination import contamination_report
from procnet.llm.license_scan import license_report
from procnet.llm.near_duplicates import near_duplicates
from procnet.llm.neighbours import nearest_vectors
from procnet.llm.packing import packing_report
from procnet.llm.page_text import page_report
from procnet.llm.piece_encoding import piece_report
from procnet.llm.quality import quality_report
from procnet.llm.repeated_text import repeat_report
from procnet.llm.token_counts import token_counts
from procnet.llm.token_files import token_file_report, write_token_files
from procnet.session import scratch_path

# Vocabulary and end-of-document id for packed sequences, and for token files.
SEQUENCE_VOCABULARY, SEQUENCE_END = "word_bpe_49k.json", 2
FILE_VOCABULARY, FILE_END = "byte_bpe_50k.json", 0
# Model of the merge type for piece ids.
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names, here and on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document belongs to benchmark items."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    return page_report(table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing_report(table(spark, folder, "documents"), vocabulary_path(SEQUENCE_VOCABULARY), SEQUENCE_END)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return near_duplicates(table(spark, folder, "documents")).drop("version")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts(table(spark, folder, "documents"), vocabulary_path(SEQUENCE_VOCABULARY))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in each document."""
    return license_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document from a model fitted to the labelled ones."""
    return quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and describe each document from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, vocabulary_path(FILE_VOCABULARY), FILE_END)
    return token_file_report(spark, path)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the corpus holds before it."""
    return repeat_report(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document and the text that they stand for, as counts and digests."""
    return piece_report(table(spark, folder, "documents"), vocabulary_path(PIECE_MODEL))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words are most drawn to each other."""
    return collocations(table(spark, folder, "documents"))
