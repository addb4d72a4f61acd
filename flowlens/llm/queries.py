"""The operators applied to the tables of a data folder, with production settings.

Each function takes ``(spark, root)`` and reads ``<root>/<table>.parquet``
whole: ``documents``, ``labels``, ``pages`` or ``embeddings``. ``tokenizers``
is the folder of the tokenizer files, by default the one that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (
    byte_bpe,
    fill_middle,
    html_text,
    jaccard_join,
    licenses,
    packing,
    quality,
    repeats,
    search,
    token_files,
    vector_links,
)
from flowlens.session import job, shared_dir, ship_package

#: Ids that the word vocabulary can give.
WORD_VOCABULARY = 49_408


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _file(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their id, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


@job
def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens, and check each piece by a checksum."""
    packed = packing.pack(_table(spark, root, "documents"), _file(tokenizers, "word_bpe_49k.json"), end_id=2)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


@job
def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Find the notices, file headers and full texts of common licences in all documents."""
    return licenses.scan(_table(spark, root, "documents"), licenses.known_notices())


@job
def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each fiftieth document's text."""
    docs = _table(spark, root, "documents")
    return search.search(docs, docs.where(F.col("doc_id") % 50 == 0), k=10)


@job
def byte_token_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents byte by byte, decode the ids, and return digests of both."""
    ranks = byte_bpe.read_ranks(_file(tokenizers, "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


@job
def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of the labelled ones that are not held out."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(~held_out()).select("doc_id", "quality")
    weights = quality.fit(docs, labels)
    scored = quality.score(docs, weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


@job
def token_file_contents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to bit-packed files, and read them back."""
    path = shared_dir(spark, "token-files")
    tokenizer = _file(tokenizers, "word_bpe_49k.json")
    token_files.write(_table(spark, root, "documents"), path, tokenizer, WORD_VOCABULARY, end_id=1)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


@job
def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all web pages, by weights measured on those that mark their article."""
    pages = _table(spark, root, "pages")
    texts = html_text.extract_text(pages, html_text.fit_weights(pages))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


@job
def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings of cosine 0.9 or more, and keep the first of each component."""
    linked = vector_links.link_vectors(_table(spark, root, "embeddings"), threshold=0.9)
    return linked.select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


@job
def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut every passage of 400 bytes that occurs again in any document."""
    cleaned = repeats.remove_repeats(_table(spark, root, "documents"), length=400)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


@job
def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of four-word shingles overlap by 85 % or more."""
    return jaccard_join.group_similar(_table(spark, root, "documents"), words=4, percent=85)


@job
def fill_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents to train filling gaps, restore them from that, and return digests of both."""
    made = fill_middle.fill_middle(_table(spark, root, "documents"), seed=7)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored().cast("binary"), 256).alias("restored_sha256"),
    )
