"""One (spark, data_dir) function per text job; data_dir holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm import divergence, html_text, langid, mixing, neighbours, outliers, packing, pieces, pii, secret_scan, simhash, url_rules
from precinct.llm.common import read


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it fits its language and source."""
    return outliers.judge(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    return simhash.near_copies(read(spark, data_dir, "documents")).drop("root")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    mixed = mixing.mix(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of the training."""
    docs = read(spark, data_dir, "documents")
    rows = docs.select("doc_id", "text", langid.held_out().alias("held_out"))
    return langid.identify(rows, langid.learn(docs), ["doc_id", "held_out"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the exact spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    return pii.personal_data(docs, pii.learn(docs))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read(spark, data_dir, "pages"), ["page_id", "url"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by curated rules and rules mined from those."""
    return url_rules.judge(read(spark, data_dir, "pages"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the exact spans, and all spans."""
    return secret_scan.scan(read(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of a language's sources lie apart, and the terms that mark each source."""
    return divergence.audit(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences, by the word tokenizer in the folder TOKENIZER_DIR names."""
    pieces = packing.cut(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, ["doc_id", "piece"])


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document with the merging model in the folder TOKENIZER_DIR names."""
    return pieces.encode(read(spark, data_dir, "documents"), pieces.Transducer.load(piece_model()), ["doc_id"])


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
