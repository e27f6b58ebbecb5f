"""From raw documents to token ids: five stages, each working on all that the one before kept.

    python -c "import corpus_pipeline as c; c.run(spark, '/data').write.parquet('/data/tokens')"

A stage takes (spark, docs, data_dir) and returns a table that is stored before the next one
reads it. All but the last return the columns of ``docs``, extra ones included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm import langid, mixing, pieces, pii, simhash
from precinct.llm.common import read
from precinct.llm.jobs import piece_model
from precinct.session import shared_dir


def _with_text_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: null, empty and letterless texts."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return langid.identify(rows, langid.learn(docs), ["row"]).where(F.col("lang_pred") != langid.UNKNOWN).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once if it is repeated."""
    # Ids may repeat, so two hashes of id and text tell rows apart. The row travels as one value, so that its columns may have any name.
    keys = {"one": F.xxhash64("doc_id", "text"), "two": F.hash("doc_id", "text")}
    named = [c.alias(k) for k, c in keys.items()]
    marked = simhash.near_copies(docs.select("doc_id", "text", *named), keep=["doc_id", *keys])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys))
    kept = marked.groupBy("root").agg(first.alias("first")).select("first.one", "first.two")
    return docs.select(F.struct("*").alias("row"), *named).join(kept, [*keys], "left_semi").dropDuplicates([*keys]).select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each span of personal data by its kind."""
    return _with_text_length(pii.redact(docs, pii.learn(docs)))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that the words of each source come near its target."""
    mixed = mixing.mix(docs.select("doc_id", "text", "source", F.struct("*").alias("row")))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each text by its piece ids."""
    return pieces.encode(docs, pieces.Transducer.load(piece_model()), [c for c in docs.columns if c != "text"])


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("personal data", without_personal_data),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents under ``data_dir``; each result is a table in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
