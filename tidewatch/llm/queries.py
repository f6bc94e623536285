"""Ready-made jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (
    context_mixing, filter_audit, html_text, language, line_dedup, manifest, mixing, neighbours, packing, quality, simhash,
    token_files, vectors,
)
from tidewatch.llm.tables import read_documents
from tidewatch.sources.sinks import run_folder


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(divisor: int) -> Column:
    """Remainder of a stable hash of the document's id, to set documents apart for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language and its score; a quarter of the documents is held out of the fit."""
    docs = read_documents(spark, folder).withColumn("held_out", _share(4) == 2)
    model = language.fit_languages(docs.where(~F.col("held_out")).select("text", "lang"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), model)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its main text and the text's length."""
    return html_text.extract_main_text(read_documents(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others are nearly parallel to it, and its group of near duplicates."""
    linked = vectors.link_vectors(read_documents(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log probability under a model of the corpus; a tenth of the documents is held out of it."""
    docs = read_documents(spark, folder).select("doc_id", "text", F.col("lang").alias("kind"), (_share(10) != 0).alias("learn"))
    scores = context_mixing.score_texts(docs)
    return scores.select("doc_id", (_share(10) == 0).alias("held_out"), *scores.columns[1:])


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents share them, and a digest of what is left."""
    kept = line_dedup.drop_shared_lines(read_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: SimHash and the smallest document id in its group of near copies."""
    return simhash.group_near_copies(read_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text measures, its host's failure rate and whether it is worth keeping."""
    return quality.judge_documents(read_documents(spark, folder)).select("doc_id", *quality.ADDED)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words that the mix takes from it."""
    mix = mixing.mix_sources(read_documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: where it lies in sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, folder), vocabulary())


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each lies in the id stream."""
    target = run_folder(spark)
    token_files.write_token_files(read_documents(spark, folder), target, vocabulary())
    return token_files.token_positions(token_files.read_token_files(spark, target))


def record_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its proof in the manifest of all documents, tried on a copy that may have lost its line breaks.

    Every second document (by a hash of its id) is put to the test without
    its line breaks. ``verified`` tells whether the copy still leads to the root.
    """
    docs = read_documents(spark, folder)
    leaf = lambda text: manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    damaged = F.when((_share(2) == 0) & F.contains("text", F.lit("\n")), leaf(F.translate("text", "\n", "")))
    target = run_folder(spark)
    manifest.write_manifest(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), damaged.alias("damaged")), target)
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level.left, level.right)), "")
    proven = manifest.read_proofs(spark, target).select(
        "doc_id", "leaf", "subroot", F.lit(manifest.manifest_root(spark, target)).alias("root"),
        manifest.digest(siblings).alias("proof_sha256"),
        manifest.folded(F.coalesce("damaged", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and order of five filters: what each step keeps, removes and finds already gone."""
    return filter_audit.audit_filters(filter_audit.count_failures(read_documents(spark, folder), read_documents(spark, folder, "labels")))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    rows = read_documents(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 = 0")).withColumnRenamed("distance", "score")
