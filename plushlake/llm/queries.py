"""Runnable jobs on the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plushlake.llm import (
    host_reputation,
    language_model,
    mixing,
    piece_encoder,
    quality,
    repeated_passages,
    similar_documents,
    token_store,
    top_products,
    transcripts,
    vector_links,
)
from plushlake.session import configure_session, work_root
from plushlake.sources.tables import read_table

# Sites judged by hand, before any reputation.
RULES = (
    host_reputation.Rule("allow", "org"),
    host_reputation.Rule("block", "example.org", "/es/"),
    host_reputation.Rule("block", "example.org", "/en/1"),
    host_reputation.Rule("allow", "com", "/fr/"),
    host_reputation.Rule("block", "com", "/de/"),
)
END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page allowed or blocked by hand-made rules and its host's reputation.

    The number in a page's path is the document made from it; where that document has a
    quality label, it is the page's outcome.
    """
    configure_session(spark)
    pages = read_table(spark, root, "pages").select("page_id", "url")
    document = F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?(\d{1,18})", 1)
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    outcomes = pages.select("url", document.try_cast("long").alias("doc_id"))
    return host_reputation.judge_pages(pages, outcomes.join(labels, "doc_id").select("url", "good"), RULES)


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded into a token store, and its index read back with checksums."""
    configure_session(spark)
    path = f"{work_root(spark, 'tokens')}/chunks.parquet"
    token_store.write_tokens(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_store.token_index(spark.read.parquet(path))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, linked at cosine 0.98."""
    configure_session(spark)
    return vector_links.link_vectors(read_table(spark, root, "embeddings"), least_cosine=0.98)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    configure_session(spark)
    return top_products.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def fold(parts: int) -> Column:
    """Which of so many parts of the documents a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels."""
    configure_session(spark)
    documents = read_table(spark, root, "documents")
    model = quality.fit_quality(documents, read_table(spark, root, "labels").where(fold(5) != 0))
    return quality.score_documents(documents, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability, learned from nine tenths of the documents."""
    configure_session(spark)
    found = language_model.score_texts(read_table(spark, root, "documents"), fold(10) != 0, fold(10) == 1)
    return found.select("doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def join_similar(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by 85% equal runs of four words."""
    configure_session(spark)
    found = similar_documents.similar_documents(read_table(spark, root, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def parse_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation turn with its recovered role, in one chat format."""
    configure_session(spark)
    return transcripts.parse_transcripts(read_table(spark, root, "conversations"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability and draw in a sample with evened-out sources, languages and topics."""
    configure_session(spark)
    documents = read_table(spark, root, "documents")
    return mixing.mix_documents(documents, mixing.text_topic(F.col("text"))).drop("text")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    configure_session(spark)
    encoded = piece_encoder.encode_documents(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document before and after cutting passages of 20 words that occur earlier."""
    configure_session(spark)
    found = repeated_passages.drop_repeated_passages(read_table(spark, root, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
