"""From raw documents to training sequences, in stages that each work on what the last one kept.

Texts that the quality model rejects go; one document of each group of near duplicates
stays; passages that the corpus holds already are cut out; documents with benchmark items
go; the rest is packed into sequences. Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procnet.llm.decontamination import without_contaminated
from procnet.llm.jobs import SEQUENCE_END, SEQUENCE_VOCABULARY, table, vocabulary_path
from procnet.llm.near_duplicates import one_of_each
from procnet.llm.packing import pack
from procnet.llm.quality import good_documents
from procnet.llm.repeated_text import remove_repeats
from procnet.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also start earlier in the corpus."""
    return remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark items are no part of, or a small one."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in training sequences."""
    return pack(docs, vocabulary_path(SEQUENCE_VOCABULARY), SEQUENCE_END)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
