"""Named jobs over stored documents, pages and vectors.

Each takes the session and the folder that holds the tables, runs one
operator over its whole table, and reports results in a compact form:
counts, and digests that two runs or two systems can compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import align, html_text, jaccard, leaks, merkle, pieces, quality, repeats, secrets, topk, urls, warc
from tablelens.sources.tables import read_table
from tablelens.workspace import fresh_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"

# Which sites may be used: (action, host, start of the path).
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 0.9 between their sets of 3-word shingles."""
    return jaccard.similar_groups(read_table(spark, folder, "documents"), width=3, similarity=0.9)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products for every 50th vector, with coordinates in whole steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("vector"))
    return topk.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, read them back and list the records."""
    path = fresh_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.stored_pages(spark, path).drop("url", "html")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def piece_digests(spark: SparkSession, folder: str, model_folder: str | None = None) -> DataFrame:
    """Encode every document into pieces, decode them, and report count and digests."""
    model = os.path.join(model_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    read = pieces.round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return read.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good and harmless."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    sample = quality.good_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), good)
    return quality.resample(documents, sample, stratum=F.col("lang"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and importance of the documents that the quality sample keeps."""
    return good_documents(spark, read_table(spark, folder, "documents"), folder).select("doc_id", "log_ratio")


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by kind, all spans, and a digest of those found by form alone."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    by_form = secrets.KINDS[:3]
    spans = lambda column: F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in by_form]
    return found.select("doc_id", *counts, F.sha2(spans(F.filter("secrets", lambda s: s["kind"].isin(*by_form))), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 35 words that occur more than once."""
    left = repeats.removed_words(read_table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a 10-word phrase of a benchmark item."""
    found = leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by SITE_RULES and by what they say about the page's aliases."""
    pages = read_table(spark, folder, "pages")
    rules = F.explode(F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(("action", "host", "path"), rule)]) for rule in SITE_RULES]))
    links = urls.declared_links(pages).unionByName(urls.usual_redirects(pages))
    return urls.judge_pages(pages, spark.range(1).select(rules.alias("rule")).select("rule.*"), links).drop("url")


# What a document's digest covers, in this order.
MANIFEST_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def audited_documents(documents: DataFrame) -> DataFrame:
    """Check every document against a manifest of all: `current` holds its fields as they are now."""
    proven = merkle.audit(documents, MANIFEST_FIELDS, tree="lang", key="doc_id")
    proof = F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256")
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return proven.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", verified)


def token_alignment(spark: SparkSession, folder: str, model_folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are in all documents."""
    byte_level, pieces_model = (os.path.join(model_folder or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_MODEL, PIECE_MODEL))
    aligned = align.align(read_table(spark, folder, "documents"), byte_level, pieces_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scored = align.with_scores(aligned.select("doc_id", "row", "n_a", "n_b", "n_groups", digest, "a", "b", "times"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
