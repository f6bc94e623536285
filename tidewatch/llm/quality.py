"""Quality rules whose failures count against the host a document came from."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewatch.llm.text import SPACE, utf8
from tidewatch.sources.sinks import stored

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*MEASURES, "base_failed", "host_failure_rate", "kept")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the document rules and of the host verdict."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.5
    max_dup_lines_per_word: float = 0.1
    max_host_failure_rate: float = 0.5


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words inside repeated 3-word windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) < len(windows):
        again = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift : shift + len(again)] |= again
        repeated = int(inside.sum())
    return (
        len(words),
        len(text.translate(None, CONTINUATION + SPACE.encode())),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        columns = zip(*(measure(t) for t in utf8(texts)))
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * len(MEASURES), MEASURES)


def host_verdicts(rated: DataFrame, max_failure_rate: float) -> DataFrame:
    """Per ``source``: its shrunken failure rate and whether it stays under the limit.

    The beta prior's mean is the failure rate of all documents; its strength
    follows from how far the hosts' rates differ beyond chance (method of
    moments). Hosts with few documents thus lean on the corpus, hosts with
    many on themselves.
    """
    hosts = stored(rated.groupBy("source").agg(F.count_if(F.lit(True)).alias("n"), F.count_if("failed").alias("k")))
    whole = hosts.agg(F.sum("k").alias("k"), F.sum("n").alias("n"), F.count_if(F.lit(True)).alias("hosts")).first()
    mean = (whole.k / whole.n) if whole.n else 0.0
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - mean, 2)).alias("s")).first().s or 0.0
    chance = mean * (1 - mean)
    between = max((spread - whole.hosts * chance) / whole.n, 0.0) if whole.n else 0.0
    strength = min(max(chance / between - 1, 1.0), 1e4) if between > 0 else 1e4
    rate = (F.col("k") + mean * strength) / (F.col("n") + strength)
    return hosts.select(F.col("source").alias("_source"), rate.alias("host_failure_rate"), (rate <= max_failure_rate).alias("_host_ok"))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with their measures, ``base_failed``, ``host_failure_rate`` and ``kept``.

    A document goes when it has too few words, when too many of its words
    stand in repeated 3-word windows, or when its ``source`` fails so often
    that the host as a whole is rejected. Symbols and repeated lines count
    against the host alone, never against one document.

    Null and empty texts have no words and fail. Documents without a source
    form one host. Repeated rows are judged, and counted, one by one.
    Columns of ``docs`` that carry the name of an added column are replaced.
    """
    docs = docs.drop(*ADDED)
    measured = docs.withColumn("_m", _measures(F.col("text"))).select(*docs.columns, "_m.*")
    base = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words"))
    odd = (F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words")) | (
        F.col("n_dup_lines") > rules.max_dup_lines_per_word * F.col("n_words")
    )
    measured = measured.withColumn("base_failed", base)
    hosts = host_verdicts(measured.select("source", (F.col("base_failed") | odd).alias("failed")), rules.max_host_failure_rate)
    return (
        measured.join(hosts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce("_host_ok", F.lit(True)))
        .select(*docs.columns, *ADDED)
    )
