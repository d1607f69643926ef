"""Turn raw documents into training data in five stages.

Documents unlike trusted ones are dropped, near duplicates are reduced to
one document per group, benchmark passages are cut out, secrets are masked,
and what remains is encoded for a model. Each stage is a function of the
session, the documents that the stage before kept, and the folder that
holds the stored tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.names import quote
from tablelens.llm import jaccard, leaks, pieces, queries, secrets
from tablelens.sources.tables import read_table
from tablelens.workspace import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    return queries.good_documents(spark, docs, sf_dir).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, of the smallest id, per group that shares at least 0.8 of its 5-word shingles; blank documents all stay.

    Ids may be missing or repeated, so rows are told apart by a stored key of
    their own; a row without an id stays only where its group has no id.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("row"))
    document = F.struct(*[F.col(quote(name)) for name in docs.columns])
    keyed = cut_lineage(docs.select(document.alias("document"), key.alias("key")), "keyed-documents")
    groups = jaccard.similar_groups(keyed.select("key", "document.text"), width=5, similarity=0.8, doc_id="key")
    kept = groups.where("key = component_id").select("key.row")
    return keyed.join(kept, keyed["key.row"] == kept["row"], "left_semi").select("document.*")


def _with_length(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _with_length(leaks.remove_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _with_length(secrets.redact_secrets(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to tell whether a text survives unchanged."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    read = pieces.round_trip(docs, model)
    exact = F.coalesce("text", F.lit("")) == F.col("decoded")
    return read.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"), exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", cut_benchmarks),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus-{number}")
    return docs
