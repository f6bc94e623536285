"""Pack documents' tokens into fixed windows, best fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.text import small_batches
from tidewatch.llm.tokens import token_encoder
from tidewatch.sources.sinks import stored

GROUP_PIECES = 20_000
PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]


class OpenWindows:
    """Open windows in a segment tree over their remaining capacity.

    Leaf ``c`` holds the windows with ``c`` free places; every inner node
    counts the windows below it, so the tightest fit is found in one walk.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, n: int) -> None:
        node = self.leaves + free
        while node:
            self.counts[node] += n
            node >>= 1

    def put(self, free: int, window: int) -> None:
        self.windows[free].append(window)
        self._add(free, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, free places) of the fullest window that still holds ``length``."""
        node = self.leaves + length
        if not self.counts[node]:
            while node & 1 or not self.counts[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.windows[free].pop(), free


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(window, offset) of each piece; ``lengths`` must be in descending order."""
    tree, windows, offsets, n = OpenWindows(capacity), [], [], 0
    for length in lengths:
        found = tree.take_tightest(length)
        window, free = found or (n, capacity)
        n += found is None
        windows.append(window)
        offsets.append(capacity - free)
        if free > length:
            tree.put(free - length, window)
    return windows, offsets


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``,
    and ``ids`` (little-endian unsigned 32-bit) if asked for.

    Every text is encoded whole and closed with ``end_id``; null and empty
    texts are that id alone. Documents longer than a window are first cut
    into full windows. Pieces are packed in groups of about ``GROUP_PIECES``
    with only their lengths travelling there, so no group grows with the
    corpus. Rows that repeat a ``doc_id`` are packed each. Other columns of
    ``docs`` are not read.
    """
    encode = token_encoder(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids += end
                for at in range(0, len(ids) // 4, window):
                    piece = ids[4 * at : 4 * (at + window)]
                    rows.append((doc_id, at, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])], PIECE)

    cut = docs.select("doc_id", "text").mapInArrow(pieces, ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in PIECE))
    cut = stored(cut.withColumn("_piece", F.monotonically_increasing_id()))
    groups = max(1, -(-cut.count() // GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "_piece"], ascending=[False, True, True, True])
        windows, offsets = best_fit(group["length"].tolist(), window)
        first = int(group["_group"].iloc[0]) << 32
        return pd.DataFrame({"_at": group["_piece"], "sequence_id": np.array(windows, "i8") + first, "offset": offsets})

    lengths = cut.select("_piece", "doc_id", "start", "length", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("_group"))
    placed = lengths.groupBy("_group").applyInPandas(place, "_at long, sequence_id long, offset long")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return cut.join(placed, F.col("_piece") == F.col("_at")).select(*columns, *["ids"] * with_ids)
