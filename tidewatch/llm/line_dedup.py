"""Drop lines that many documents share: licence notes, menus, signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.text import SPACE, lower_ascii
from tidewatch.sources.sinks import stored

ADDED = ("n_lines", "n_dropped")


def _lines(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with
    A-Z in lower case. A key of at least ``min_chars`` characters found in at
    least ``min_documents`` documents keeps its lines only in the document
    with the largest ``doc_id``; a document that repeats a line counts once.

    Null and empty texts are one empty line and come back empty. ``doc_id``
    is meant to be unique: rows that repeat one count as documents of their
    own, and keep or lose a line together. Columns of ``docs`` named
    ``n_lines`` or ``n_dropped`` are replaced, others are kept.

    Only keys' digests travel: lines are exploded with their position,
    counted per digest with partial sums, and the positions to drop come
    back per document, where the text is put together again.
    """
    docs = docs.drop(*ADDED)
    key = lambda line: F.btrim(line, F.lit(SPACE))
    digests = F.transform(
        _lines(lower_ascii(F.col("text"))), lambda line: F.when(F.char_length(key(line)) >= min_chars, F.md5(key(line)))
    )
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_text"), digests.alias("_digests"))

    once = keyed.select("doc_id", F.explode(F.array_distinct("_digests")).alias("_key")).where("_key is not null")
    shared = (
        once.groupBy(F.unhex("_key").alias("_key"))
        .agg(F.count_if(F.lit(True)).alias("_documents"), F.max("doc_id").alias("_keeper"))
        .where(F.col("_documents") >= min_documents)
    )
    placed = keyed.select("doc_id", "_text", F.posexplode("_digests").alias("_position", "_key")).where("_key is not null")
    dropped = (
        placed.withColumn("_key", F.unhex("_key"))
        .join(stored(shared.select("_key", "_keeper")), "_key")
        .where(F.col("doc_id") < F.col("_keeper"))
        .groupBy("doc_id", "_text")
        .agg(F.collect_set("_position").alias("_dropped"))
    )
    lines = _lines(F.col("text"))
    positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
    kept = F.transform("_positions", lambda i: F.get("_lines", i))
    return (
        docs.withColumn("_text", F.xxhash64("text"))
        .join(dropped, ["doc_id", "_text"], "left")
        .withColumns({"_lines": lines, "_positions": positions})
        .withColumns({
            "text": F.array_join(kept, "\n"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": (F.size("_lines") - F.size("_positions")).cast("long"),
        })
        .select(*docs.columns, *ADDED)
    )
