"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on what the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.line_dedup import drop_shared_lines
from tidewatch.llm.mixing import mix_sources
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.quality import judge_documents
from tidewatch.llm.queries import vocabulary
from tidewatch.llm.simhash import group_near_copies
from tidewatch.llm.tables import read_documents
from tidewatch.sources.sinks import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines shared by many documents go from all but one; ``n_chars`` follows the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays: the one with the smallest id."""
    first = group_near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return docs.join(copies, "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, cut and placed into sequences of 2048."""
    return pack_documents(docs, vocabulary(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one starts."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
