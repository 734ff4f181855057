"""From raw documents to token ids: drop poor texts and near-duplicates, even out the mix, encode.

Each stage takes the session, the documents that the one before it kept, and the folder of
tables; what it returns is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushlake.llm import mixing, piece_encoder, quality, similar_documents
from plushlake.llm.queries import tokenizer_file
from plushlake.llm.storage import saved
from plushlake.session import configure_session
from plushlake.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that rank above the threshold learned from all labels."""
    configure_session(spark)
    return quality.good_documents(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    configure_session(spark)
    return similar_documents.one_of_each(docs)


def even_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards evened-out shares of sources, languages and topics."""
    configure_session(spark)
    return mixing.sample_documents(docs, mixing.text_topic(F.col("text")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    configure_session(spark)
    return piece_encoder.encode_documents(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("drop poor documents", drop_poor),
    ("drop near-duplicates", drop_similar),
    ("even out the mix", even_out),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
