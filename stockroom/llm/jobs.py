"""Jobs over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` of a folder.

Each takes a Spark session and the folder that holds ``<table>.parquet`` and returns one
row per document, page, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.llm import (
    centroids, decontamination, fingerprints, language, near_duplicates, packing, page_text,
    personal_data, quality, rule_votes, token_alignment, toxicity, web_archive,
)
from stockroom.llm.batches import fold
from stockroom.operators.lookup import broadcast_if_small
from stockroom.session import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(scored: DataFrame, folds: int, held: int) -> DataFrame:
    return scored.withColumn("held_out", fold("doc_id", folds) == held)


def learnable(spark: SparkSession, root: str, docs: DataFrame, label: str, folds: int,
              held: int) -> DataFrame:
    """Texts with their label, without the documents of the held-out fold."""
    labels = _table(spark, root, "labels").select("doc_id", label).filter(F.col(label).isNotNull())
    # Labels are small beside texts: up to a counted bound they go to the texts, not the texts
    # through a shuffle.
    return docs.select("doc_id", "text").join(
        broadcast_if_small(labels.filter(fold("doc_id", folds) != held)), "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is never learned from."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(learnable(spark, root, docs, "toxic", 5, 0))
    return _held_out(toxicity.score_toxicity(docs, model), 5, 0).select(
        "doc_id", "held_out", "score", "predicted")


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the packing vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer_json())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and whether they spoil it."""
    found = decontamination.find_contamination(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        decontamination.items_digest("items").alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = _table(spark, root, "documents")
    known = docs.filter(F.col("lang").isNotNull() & (fold("doc_id", 4) != 2))
    languages, log_probs = language.fit_languages(known)
    found = language.identify_languages(docs, languages, log_probs)
    return _held_out(found, 4, 2).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never learned from."""
    docs = _table(spark, root, "documents")
    field = quality.fit_quality(learnable(spark, root, docs, "quality", 3, 1))
    return _held_out(quality.score_quality(docs, field), 3, 1).select(
        "doc_id", "held_out", "score", "predicted")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edit that ends in half of the next document.

    The edit replaces the last half of a text by as much of the start of the document with
    the next lower id. Likeness to the edit and to that next document shows how well the
    fingerprints tell a reworked text from another one.
    """
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_next(
        fingerprints.with_fingerprint(docs, "text", "sketch"), "doc_id", ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.expr("left(text, length(text) - length(text) div 2)"),
                                              F.left("next_text", half)))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited", "sketch",
                       "next_sketch", F.sha2("edited", 256).alias("edited_sha256"))
    docs = fingerprints.with_fingerprint(docs, "edited", "edited_sketch")
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that agree in 85 of 100 five-word shingles; one of each is kept."""
    return near_duplicates.link_documents(_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain cases, and all spans."""
    docs = _table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_redactor(docs))
    plain = F.filter("spans", lambda s: s["accepted"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.spans_as_text(plain), 256).alias("base_sha256"),
        personal_data.spans_as_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read every capture back through the index."""
    pages = _table(spark, root, "pages")
    folder = new_work_dir(spark, "web-archive")
    web_archive.write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    return web_archive.look_up(spark, folder, pages).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page, laid out in blocks, lists and aligned tables."""
    return page_text.extract_text(_table(spark, root, "pages")).select("page_id", "text")


def documents_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """What simple rules count in every document, and whether their votes keep it."""
    return rule_votes.judge_documents(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "probability")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids of every embedding."""
    clustered = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    Both vocabularies lie in the folder ``tokenizers``, by default that of TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_tokenizer = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    return token_alignment.align_documents(_table(spark, root, "documents"), byte_tokenizer, piece_model) \
        .withColumnRenamed("groups", "groups_sha256")
