"""Token ids as compact binary columns: frequency ranks in 1 to 4 bytes, lengths apart in control bytes."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewatch.llm.tables import running_total
from tidewatch.llm.text import small_batches
from tidewatch.llm.tokens import token_encoder
from tidewatch.sources.sinks import stored

FILE_TOKENS = 50_000_000
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], "u1")


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and after them where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype="i8")])


def _control_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For documents of ``sizes`` ranks: each rank's place among the control bytes' quarters, and where each document's bytes start."""
    controls = _starts(-(-sizes // 4))
    return np.arange(sizes.sum()) + np.repeat(4 * controls[:-1] - _starts(sizes)[:-1], sizes), controls


def encode_ranks(ranks: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(control, data) of documents that hold ``sizes`` of the ``ranks`` in a row.

    Each rank takes as many bytes as it needs; four 2-bit byte counts make a
    control byte, and every document begins a new one.
    """
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype("u1") + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    places, controls = _control_places(sizes)
    counts = np.zeros(4 * controls[-1], "u1")
    counts[places] = extra
    control = (counts.reshape(-1, 4) @ np.array([1, 4, 16, 64], "u1")).astype("u1")
    data = ranks.view("u1").reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return _binary(control, controls), _binary(data, _starts(extra + 1)[_starts(sizes)])


def decode_ranks(control: bytes, data: bytes, sizes: np.ndarray) -> np.ndarray:
    """The ranks of documents in a row, by looking up each control byte's four lengths."""
    lengths = LENGTHS[np.frombuffer(control, "u1")].ravel()[_control_places(sizes)[0]]
    padded = np.frombuffer(data + bytes(3), "u1")
    starts = _starts(lengths)[:-1]
    ranks = padded[starts].astype("u4")
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= padded[starts[longer] + k].astype("u4") << np.uint32(8 * k)
    return ranks


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that lie in a row in ``values``, without a copy."""
    offsets = pa.py_buffer(starts.astype("i4"))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write the token ids of every whole text to a new ``folder``, in ascending ``doc_id`` order.

    ``folder/ids`` lists the token ids by falling frequency in ``docs``, so
    that frequent ids get short codes; ``folder/documents`` holds one row per
    document: ``doc_id``, ``n_tokens`` with the closing ``end_id``,
    ``control`` and ``data``. Null and empty texts are the end id alone.
    Other columns of ``docs`` are not read.

    Texts are encoded once; their ids are stored, then counted and coded by
    rank. Only the codes are shuffled, to files of about ``FILE_TOKENS``
    tokens that each hold a range of ``doc_id``.
    """
    spark = docs.sparkSession
    encode = token_encoder(spark, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [found + end for found in encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "i8")
        for batch in small_batches(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary"))
    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # At most one row per entry of the vocabulary.
    by_rank = counts.orderBy(F.desc("n"), "id").collect()
    ids = [row.id for row in by_rank]
    spark.createDataFrame(pa.table({"rank": pa.array(range(len(ids)), pa.int64()), "id": pa.array(ids, pa.int64())})).coalesce(1).write.parquet(f"{folder}/ids")
    rank_of = np.zeros(max(ids, default=0) + 1, "u4")
    rank_of[ids] = np.arange(len(ids))
    ranks = spark.sparkContext.broadcast(rank_of)

    files = max(spark.sparkContext.defaultParallelism, sum(row.n for row in by_rank) // FILE_TOKENS)
    parts = F.percentile_approx("doc_id", [k / files for k in range(files)], 100 * files)
    firsts = np.array((tokens.agg(parts.alias("first")).first().first or [])[1:], "i8")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "ids"):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
            sizes = pc.binary_length(batch.column("ids")).to_numpy().astype("i8") // 4
            file = np.searchsorted(firsts, batch.column("doc_id").fill_null(np.iinfo("i8").min).to_numpy(), "right")
            columns = [batch.column("doc_id"), pa.array(sizes), *encode_ranks(ranks.value[ids], sizes), pa.array(file, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "control", "data", "file"])

    rows = tokens.mapInArrow(coded, "doc_id long, n_tokens long, control binary, data binary, file int")
    rows.repartitionById(files, "file").drop("file").sortWithinPartitions("doc_id").write.parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of the files in ``folder``."""
    rows = spark.read.parquet(f"{folder}/ids").orderBy("rank").collect()
    ids = spark.sparkContext.broadcast(np.array([row.id for row in rows], "<u4"))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            found = []
            for part in small_batches([pa.RecordBatch.from_arrays(list(columns), ["control", "data", "n"])], "data"):
                sizes = part.column("n").to_numpy()
                control, data = (b"".join(part.column(name).to_pylist()) for name in ("control", "data"))
                found.append(_binary(ids.value[decode_ranks(control, data, sizes)].view("u1"), 4 * _starts(sizes)))
            yield pa.concat_arrays(found) if found else pa.array([], pa.binary())

    documents = spark.read.parquet(f"{folder}/documents")
    return documents.select("doc_id", "n_tokens", decoded("control", "data", "n_tokens").alias("ids"))


@F.arrow_udf(LongType())
def crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Unsigned CRC-32 of binary values."""
    for values in batches:
        yield pa.array([zlib.crc32(v) for v in values.to_pylist()], pa.int64())


def token_positions(tokens: DataFrame) -> DataFrame:
    """Per document of ``read_token_files``: ``start`` in the whole id stream, ``n_tokens`` and ``ids_crc32``."""
    # Stored, as sorting into ranges reads its input twice.
    digests = stored(tokens.select("doc_id", "n_tokens", crc32("ids").alias("ids_crc32")))
    return running_total(digests, "doc_id", "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")
