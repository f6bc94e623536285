"""What a word is, natively in Spark and in Python workers: runs without ASCII white space."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string array as UTF-8 bytes, null as empty.

    ``bytes.split()`` and ``bytes.lower()`` know only ASCII, so they give
    exactly the words and the lower case meant here.
    """
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``most`` bytes of ``column``, to bound a worker's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = pc.divide(pc.cumulative_sum(pc.cast(sizes, pa.int64())), most).to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)
