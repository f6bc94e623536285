"""Near-duplicate texts by SimHash, found with meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.links import smallest_connected
from tidewatch.llm.text import utf8
from tidewatch.operators.graph import connected_components
from tidewatch.sources.sinks import stored

SEED = 42
BITS = 64
VARIANTS_AT_ONCE = 2_000_000


def shingle_fingerprint(text: bytes, words_in_shingle: int) -> bytes:
    """64 majority bits over the XXH64 of all word shingles, most significant first."""
    import xxhash

    words = text.lower().split()
    if not words:
        return bytes(8)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first = max(len(words) - words_in_shingle, 0) + 1
    starts = np.concatenate([[0], ends])[:first].tolist()
    stops = (ends[min(words_in_shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts, stops)])
    ones = np.zeros(BITS, "i8")
    for at in range(0, len(hashes), 1 << 20):
        part = np.frombuffer(hashes[at : at + (1 << 20)], "u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype="i8")
    return np.packbits(2 * ones > first).tobytes()


def fingerprints(words_in_shingle: int):
    """Column function: a text's SimHash as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = b"".join(shingle_fingerprint(t, words_in_shingle) for t in utf8(texts))
            yield pa.array(np.frombuffer(found, ">i8").astype("i8"))

    return of


def _meetings(prints: np.ndarray, own: np.ndarray, flips: np.ndarray, bit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of owners that reach one variant by flipping up to ``flips`` of the ``bit`` lowest bits.

    Ranges with too many variants are halved on the next bit, which bounds
    memory however many fingerprints are alike.
    """
    if not len(prints):
        return
    sizes = np.array([1, 1 + bit, 1 + bit + bit * (bit - 1) // 2])
    if bit and sizes[flips].sum() > VARIANTS_AT_ONCE:
        high = np.uint64(1 << (bit - 1))
        is_set = (prints & high) != 0
        for want in (False, True):
            stay, move = is_set == want, (is_set != want) & (flips > 0)
            yield from _meetings(
                np.concatenate([prints[stay], prints[move] ^ high]),
                np.concatenate([own[stay], own[move]]),
                np.concatenate([flips[stay], flips[move] - 1]),
                bit - 1,
            )
        return
    variants, owners = [], []
    for most in range(3):
        here = flips == most
        masks = np.array([sum(1 << x for x in c) for k in range(most + 1) for c in combinations(range(bit), k)], "u8")
        variants.append((prints[here][:, None] ^ masks).ravel())
        owners.append(np.repeat(own[here], len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    same = np.flatnonzero(variants[order][1:] == variants[order][:-1])
    yield owners[order[same]], owners[order[same + 1]]


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of the column ``print`` within ``max_distance`` bits.

    Two fingerprints that differ in up to 4 bits have a value between them
    that differs from each in up to 2. Every fingerprint therefore emits all
    its variants within half the distance, and those that emit the same
    variant are linked. Variants are shuffled by their leading bits: a
    fingerprint is sent once to each value of those bits that its variants
    can take, and makes the variants there. The number of leading bits grows
    with the number of fingerprints, so a task's work does not. Links inside
    a task are thinned to a tree, which keeps what is connected.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4, so that all who meet at a variant are linked")
    reach = max_distance // 2
    leading = min(max(5, (prints.count() // 1000).bit_length()), 24)
    low = BITS - leading
    masks = [sum(1 << x for x in c) for k in range(reach + 1) for c in combinations(range(leading), k)]

    def link(group: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(group["print"].to_numpy()).view("u8")
        prefix = np.uint64(group["_lead"].iloc[0])
        flipped = np.bitwise_count((own >> np.uint64(low)) ^ prefix).astype("i8")
        there = (own & np.uint64((1 << low) - 1)) | (prefix << np.uint64(low))
        label = np.arange(len(own))
        for a, b in _meetings(there, label.copy(), reach - flipped, low):
            near = np.bitwise_count(own[a] ^ own[b]) <= max_distance
            label = smallest_connected(np.concatenate([np.arange(len(own)), a[near]]), np.concatenate([label, b[near]]), len(own))
        linked = np.flatnonzero(label != np.arange(len(own)))
        return pd.DataFrame({"a": own[linked].view("i8"), "b": own[label[linked]].view("i8")})

    sent = prints.select("print", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("_mask"))
    lead = F.shiftrightunsigned("print", low).bitwiseXOR(F.col("_mask"))
    return sent.select("print", lead.alias("_lead")).groupBy("_lead").applyInPandas(link, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, words_in_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits (0, 2
    or 4) are linked; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included. Texts shorter than a shingle
    are one shingle; null and empty texts share the fingerprint zero and are
    linked like any other. Repeated rows fall into one component. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    of = fingerprints(words_in_shingle)
    prints = stored(docs.select("doc_id", of(F.col("text")).alias("print")))
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    links = near_fingerprints(nodes.select("print"), max_distance)
    ends = links.join(nodes.toDF("a", "u"), "a").join(nodes.toDF("b", "v"), "b")
    components = connected_components(ends, "u", "v")
    groups = nodes.join(components.withColumnRenamed("id", "node"), "node", "left")
    groups = stored(groups.select("print", F.coalesce("label", "node").alias("component_id")))
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(groups, "print").select("doc_id", fingerprint.alias("fingerprint"), "component_id")
