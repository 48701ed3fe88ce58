"""A training corpus from raw documents: filter, remove copies, mix sources, encode.

``STAGES`` are applied in order.  Each result is written to the shared folder and read again by the next
stage, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm import exact_dedup, ngram_join, piece_lattice, quality_rules, source_mixing
from eventlearn.llm.storage import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the numbers that bring each source to its target share."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document that is left, with its next best segmentations and a checksum of the decoded text."""
    pieces = piece_lattice.encoded(docs, piece_lattice.vocabulary_path())
    return pieces.select("doc_id", "pieces", "others", F.size("pieces").alias("n_pieces"), "score",
                         F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [("quality rules", keep_good), ("exact dedup", keep_one_copy), ("near duplicates", keep_one_variant),
          ("source mix", mix_sources), ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
