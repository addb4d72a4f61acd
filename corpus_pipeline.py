"""Prepare a corpus for training: drop low-quality texts and near copies, cut repeated passages, pack.

``run(spark, root)`` applies the stages to ``<root>/documents.parquet``. Each
stage is written as Parquet under the cluster's shared folder and read again
as the next one's input, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import jaccard_join, packing, quality, repeats
from flowlens.llm.texts import whole_text
from flowlens.session import configure, shared_dir, ship_package

#: Bytes from which a repeated passage is cut: about fifty words are 250 to 350 bytes.
PASSAGE_BYTES = 240
#: Words from which it is cut even if they are so short that they take fewer bytes.
PASSAGE_WORDS = 51


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of ``<root>/labels.parquet`` holds to be of low quality."""
    ship_package(configure(spark))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    weights = quality.fit(docs, labels)
    return docs.where(quality.scorer(spark, weights)(whole_text()) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that are connected by 80 % common five-word shingles, keep the one with the smallest id.

    Rows are told apart by id and text: different texts may share an id. Of
    similar rows without an id one stays, if no similar one has an id. A row
    that repeats another one's id and text goes too.
    """
    ship_package(configure(spark))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.group_similar(docs.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = docs.select("doc_id", "row_key").join(groups, "row_key").groupBy("component_id")
    first = first.agg(F.min(order).alias("first")).select("first.row_key")
    return docs.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur again anywhere; documents of which nothing is left go."""
    ship_package(configure(spark))
    cleaned = repeats.remove_repeats(docs, PASSAGE_BYTES, carry=True, words=PASSAGE_WORDS)
    # A passage may begin or end within a character, of which the rest goes too.
    kept = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.col("n_removed") > 0, kept).otherwise(F.col("kept").cast("string"))
    cleaned = cleaned.where("n_removed = 0 or length(trim(cast(kept as string))) > 0").withColumn("text", text)
    columns = {c: F.col(f"others.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(columns["n_chars"])
    return cleaned.select(*(columns[c].alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of power-of-two lengths up to 4,096 tokens, each from one document."""
    ship_package(configure(spark))
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; the result is the packed sequences."""
    folder = shared_dir(configure(spark), "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
