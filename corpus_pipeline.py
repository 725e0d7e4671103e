"""From raw documents to packed training sequences.

Toxic documents go first, then those of poor quality; of near-duplicates one stays; secrets are
masked; what remains is packed into sequences. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm import grams, packing, quality, secrets, toxicity
from lapidary.llm.joins import if_small
from lapidary.session import ensure_checkpoint_dir, work_dir

#: Score from which a document is toxic, and what stands in place of a secret.
TOXIC_SCORE, MASK = 0.3, "[secret]"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the model learns from the labels beside the documents."""
    model = toxicity.learn_from_labels(spark, docs, tables_dir)
    return toxicity.score(docs, model).where(F.col("score") < TOXIC_SCORE).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Rows are told apart by id and text, so repeated and missing ids do no harm."""
    ensure_checkpoint_dir(spark)
    key = F.xxhash64("doc_id", "text")
    judged = quality.assess(docs.select(key.alias("_key"), "text", "lang", "source"))
    poor = judged.where(~F.col("kept")).select("_key").distinct().checkpoint()
    return docs.withColumn("_key", key).join(if_small(poor), "_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return grams.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their length brought up to date."""
    masked = secrets.find(docs, secrets.learn(docs), mask=MASK)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.plan(packing.token_pieces(docs.select("doc_id", "text"), tokenizer))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop poor documents", drop_poor),
    ("keep one of near-duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result of all stages over the documents in ``tables_dir``."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
