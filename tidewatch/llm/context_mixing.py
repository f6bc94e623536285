"""Language model scores by logistic mixing of bit predictors with hashed contexts.

A text is coded word by word, each word as its bytes and a closing zero, the
text's end as an empty word. Four predictors guess every bit: three from the
one, two and three bytes before it in the word, one from the whole word so far.
A small network mixes their guesses, and a last table corrects the mix by how
such guesses turned out. That gives each distinct word a probability, found
once, however often the corpus holds it. In the text, it is mixed with what
followed the word before in the training texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import worker_cache
from tidewatch.llm.text import small_batches, utf8
from tidewatch.sources.sinks import stored

CHUNK_WORDS = 2_000_000
CONTEXT_SLOTS = (1 << 8, 1 << 13, 1 << 14)  # one, two and three bytes before
BLOCK_BYTES = 200_000
GATES = 12
INPUTS = len(CONTEXT_SLOTS) + 2
STEPS = 24  # columns of the correcting table
STEP_BITS = 200_000
SPREAD = 2_000_000  # words times kinds that are weighed at a time


# The rarer a word's start, the more the last bytes count.
TRUST = np.linspace(0, 1, GATES)[:, None] ** 0.5
FIRST_WEIGHTS = np.hstack([(1 - TRUST) * [0.1, 0.3, 0.6], TRUST, 0 * TRUST])

LEADING_ZEROS = np.array([8 - x.bit_length() for x in range(256)])
KINDS = "array<struct<kind:int,n:long>>"
PACKED_KIND = np.dtype([("kind", "i4"), ("n", "i8")])


class _Numbering(dict):
    """Numbers new keys in the order in which they come."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch], kinds: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of words, in chunks with their own lists of words.

    ``counts`` holds, for each word, its occurrences in training texts of each
    kind that has it, with -1 for no kind; ``learned`` tells training texts.
    """
    from pyspark import TaskContext

    chunk = TaskContext.get().partitionId() << 32
    numbers, docs, codes, places, learned = _Numbering(), [], [], [], []

    def row() -> pa.RecordBatch:
        lengths = np.array([len(ids) for ids in codes], "i8")
        flat, width = np.concatenate(codes), len(kinds) + 1
        cells, n = np.unique((flat * np.int64(width) + np.repeat(places, lengths) + 1)[np.repeat(learned, lengths)], return_counts=True)
        pairs = pa.StructArray.from_arrays([pa.array(cells % width - 1, pa.int32()), pa.array(n, pa.int64())], ["kind", "n"])
        per_word = pa.ListArray.from_arrays(np.searchsorted(cells // width, np.arange(len(numbers) + 1)).astype("i4"), pairs)
        values = [[chunk], [docs], [lengths.tobytes()], [np.array(learned).tobytes()], [flat.tobytes()], [list(numbers)]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
        columns = [pa.array(v, t) for v, t in zip(values, types)] + [pa.ListArray.from_arrays([0, len(numbers)], per_word)]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "docs", "lengths", "learned", "codes", "words", "counts"])

    size = 0
    for batch in small_batches(batches):
        columns = (batch.column(name).to_pylist() for name in ("doc_id", "kind", "learn"))
        for doc_id, kind, learn, text in zip(*columns, utf8(batch.column("text"))):
            words = [*text.lower().split(), b""]
            codes.append(np.fromiter(map(numbers.__getitem__, words), "u4", len(words)))
            docs.append(doc_id)
            places.append(kinds.get(kind, -1))
            learned.append(bool(learn))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield row()
                chunk, size = chunk + 1, 0
                numbers, docs, codes, places, learned = _Numbering(), [], [], [], []
    if docs:
        yield row()


def _pairs(codes: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct pairs of a word and the one before, in order, and which of them ends at each word.

    Texts end with the empty word, so that is also what comes before a text.
    """
    hashes = np.frombuffer(b"".join(blake2b(word, digest_size=8).digest() for word in words), "u8")[codes]
    return np.unique(np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + hashes, return_inverse=True)


def _planes(values: np.ndarray) -> bytes:
    """``values`` as all their first bytes, then all their second bytes and so on: high bytes hardly differ, so they take no room once compressed."""
    return values.view("u1").reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(packed: list[bytes], kind: str) -> np.ndarray:
    """The values of several results of ``_planes``, one after another."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(np.ascontiguousarray(np.frombuffer(x, "u1").reshape(size, -1).T).view(kind).ravel() for x in packed)])


def count_pairs(chunks: DataFrame, parts: int) -> DataFrame:
    """Per chunk and range of hashes (``part``): how often training texts hold each of the chunk's pairs of words.

    A chunk sends each distinct pair once, so a frequent pair weighs no more
    than others, and hashes spread evenly over the ``parts``.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(part << 64) // parts for part in range(parts)], "u8")
        for batch in batches:
            for row in batch.to_pylist():
                keys, pair = _pairs(np.frombuffer(row["codes"], "u4"), row["words"])
                learned = np.repeat(np.frombuffer(row["learned"], "?"), np.frombuffer(row["lengths"], "i8"))
                n = np.bincount(pair[learned], minlength=len(keys)).astype("u4")
                cuts = [*pairwise([*np.searchsorted(keys, borders).tolist(), len(keys)])]
                columns = [[row["chunk"]] * parts, range(parts), [_planes(keys[a:b]) for a, b in cuts], [_planes(n[a:b]) for a, b in cuts]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["to", "part", "keys", "n"])

    def merge(rows: pa.Table) -> pa.Table:
        n = rows.column("n").to_pylist()
        _, pair = np.unique(_from_planes(rows.column("keys").to_pylist(), "u8"), return_inverse=True)
        total = np.bincount(pair, _from_planes(n, "u4")).astype("i8")[pair]
        found = np.split(total, np.cumsum([len(x) // 4 for x in n])[:-1])
        return pa.table({"to": rows.column("to"), "part": rows.column("part"), "pairs": pa.array(map(_planes, found), pa.binary())})

    sent = chunks.select("chunk", "lengths", "learned", "codes", "words").mapInArrow(split, "to long, part long, keys binary, n binary")
    return sent.groupBy("part").applyInArrow(merge, "to long, part long, pairs binary")


def _slots(letters: Letters, table: int) -> np.ndarray:
    """Slot of each byte's context, which is the last bytes before it."""
    if table == 0:
        return letters.before & np.uint32(0xFF)
    context = letters.before & np.uint32((1 << 8 * (table + 1)) - 1)
    return (context * np.uint32(2654435761)) >> np.uint32(33 - CONTEXT_SLOTS[table].bit_length())


@dataclass(frozen=True)
class Letters:
    """The bytes of many words, one after another, each closed by zero."""

    value: np.ndarray
    word: np.ndarray  # which word the byte belongs to
    depth: np.ndarray  # bytes of the word before it
    before: np.ndarray  # the three bytes before it in the word, packed

    @classmethod
    def of(cls, words: list[bytes]) -> Letters:
        value = np.frombuffer(b"\0".join(words) + b"\0", "u1")
        lengths = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        depth = np.arange(len(value)) - starts[word]
        before = np.zeros(len(value), "u4")
        for k in (1, 2, 3):
            before[k:] |= np.where(depth[k:] >= k, value[:-k], 0).astype("u4") << np.uint32(8 * (k - 1))
        return cls(value, word, depth, before)


@dataclass(frozen=True)
class ContextCounts:
    """How often each byte followed each context slot in the training words; only what occurred is held."""

    name: str
    place: np.ndarray
    slot: np.ndarray
    n: np.ndarray

    def trees(self) -> list[np.ndarray]:
        """Per table and slot, the counts at each node of a bit tree over the next byte; built once in a worker."""
        kept = worker_cache("context trees")
        if self.name not in kept:
            kept.clear()
            kept[self.name] = [self._tree(k, slots) for k, slots in enumerate(CONTEXT_SLOTS)]
        return kept[self.name]

    def _tree(self, k: int, slots: int) -> np.ndarray:
        tree, here = np.zeros((slots, 512), "f4"), self.place == k
        tree[self.slot[here] // 256, 256 + self.slot[here] % 256] = self.n[here]
        for level in range(7, -1, -1):
            first = 1 << level
            tree[:, first : 2 * first] = tree[:, 2 * first : 4 * first : 2] + tree[:, 2 * first + 1 : 4 * first : 2]
        return tree


def count_contexts(vocabulary: DataFrame) -> ContextCounts:
    """Count what follows each context in the training words.

    Bytes are summed up inside each task first; what reaches Spark's driver
    is bounded by the number of slots.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(slots * 256) for slots in CONTEXT_SLOTS]
        for batch in small_batches(batches, "word"):
            letters = Letters.of(batch.column("word").to_pylist())
            weight = batch.column("c").to_numpy().astype("f8")[letters.word]
            for table, total in enumerate(sums):
                slot = _slots(letters, table).astype("i8") * 256 + letters.value
                total += np.bincount(slot, weight, len(total))
        for table, total in enumerate(sums):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), table)), pa.array(used), pa.array(total[used])], ["place", "slot", "n"])

    rows = vocabulary.where("c > 0").select("word", "c").mapInArrow(count, "place long, slot long, n double")
    rows = rows.groupBy("place", "slot").agg(F.sum("n").alias("n")).toArrow()
    place, slot, n = (rows.column(name).to_numpy() for name in ("place", "slot", "n"))
    return ContextCounts(uuid.uuid4().hex, place.astype("i1"), slot.astype("i4"), n.astype("f4"))


def _shared_bits(letters: Letters, other: bytes) -> np.ndarray:
    """Per word: with how many bits it starts as ``other`` does."""
    code = np.frombuffer(other + b"\0", "u1")
    inside = letters.depth < len(code)
    differ = np.where(inside, letters.value ^ code[np.where(inside, letters.depth, 0)], 255)
    first = np.flatnonzero(letters.depth == 0)
    lengths = np.diff(np.append(first, len(letters.value)))
    bits = np.where(differ > 0, 8 * letters.depth + LEADING_ZEROS[differ], 8 * np.repeat(lengths, lengths))
    return np.minimum.reduceat(bits, first)


def _common_bits(a: bytes, b: bytes) -> int:
    a, b = a + b"\0", b + b"\0"
    n = min(len(a), len(b))
    return 8 * n - (int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length()


def _along(shared: np.ndarray, weight: np.ndarray, own: int) -> np.ndarray:
    """How often words share 0, 1, 2 ... bits with the word at ``own``; the last value holds for all further bits."""
    others = np.delete(shared, own)
    shared = np.minimum(shared, others.max(initial=-1) + 1)
    return np.bincount(shared, weight)[::-1].cumsum()[::-1]


def _carried(blocks: list[tuple[bytes, bytes, np.ndarray]]) -> list[np.ndarray]:
    """For each block, how often words in the blocks before it share 0, 1, 2 ... bits with its nearest word.

    A block is given by its nearest and farthest word, as seen from the blocks
    before, and the counts along the farthest. Words are sorted, so whatever
    shares a start with a later block shares it with the farthest word.
    """
    found = [np.zeros(0)]
    for (near, far, along), (following, _, _) in pairwise(blocks):
        size = _common_bits(far, following) + 1
        total = np.pad(along, (0, max(0, size - len(along))), mode="edge")[:size]
        through = found[-1][: min(size, _common_bits(near, far) + 1)]
        total[: len(through)] += through
        found.append(total)
    return found


def word_blocks(vocabulary: DataFrame, tasks: int) -> DataFrame:
    """All words in order, in numbered blocks of bounded size, with the counts along each block's first and last word."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "word", BLOCK_BYTES):
            words, weight = batch.column("word").to_pylist(), batch.column("c").to_numpy().astype("f8")
            letters = Letters.of(words)
            along = [_along(_shared_bits(letters, words[own]), weight, own % len(words)).tobytes() for own in (0, -1)]
            edges = [pa.array([block]), *(pa.array([x], pa.binary()) for x in (words[0], words[-1], *along))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), batch.column(name)) for name in ("word", "c", "kinds")]
            yield pa.RecordBatch.from_arrays([*edges, *lists], ["block", "first", "last", "along_first", "along_last", "words", "c", "kinds"])
            block += 1

    ordered = vocabulary.select("word", "c", "kinds").repartitionByRange(tasks, "word").sortWithinPartitions("word")
    return ordered.mapInArrow(pack, f"block long, first binary, last binary, along_first binary, along_last binary, words array<binary>, c array<long>, kinds array<{KINDS}>")


def outside_counts(blocks: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per block: counts of the words before it by the bits they share with its first word, and of those after it with its last."""
    rows = blocks.select("block", "first", "last", "along_first", "along_last").orderBy("block").collect()
    before = _carried([(bytes(r[1]), bytes(r[2]), np.frombuffer(r[4])) for r in rows])
    after = _carried([(bytes(r[2]), bytes(r[1]), np.frombuffer(r[3])) for r in reversed(rows)])
    return {r[0]: counts for r, *counts in zip(rows, before, reversed(after))}


def _starts(letters: Letters, weight: np.ndarray, edges: list[tuple[bytes, np.ndarray]] = ()) -> np.ndarray:
    """Per byte and bit tree level (0 to 8): how often training words share the word's start up to there.

    Words are sorted, so those with the same start are neighbours, and one
    running sum gives the counts of all starts of a length. From where no other
    word shares the start, the word's own count holds to its end. ``edges``
    are the first and last word with the counts of words outside.
    """
    found = np.repeat(weight[letters.word][:, None], 9, axis=1)
    first = np.flatnonzero(letters.depth == 0)
    length = np.diff(np.append(first, len(letters.value)))
    alive, group, depth = np.arange(len(first)), np.zeros(len(first), "i8"), 0
    while len(alive):
        at = first[alive] + depth
        sums = np.concatenate([[0.0], np.cumsum(weight[alive])])
        for level in range(9):
            node = group * 512 + ((256 | letters.value[at].astype("i8")) >> (8 - level))
            edge = np.concatenate([[0], np.flatnonzero(np.diff(node)) + 1, [len(node)]])
            size = np.diff(edge)
            found[at, level] = np.repeat(np.diff(sums[edge]), size)
        depth += 1
        going = np.repeat(size > 1, size) & (length[alive] > depth)
        alive, group = alive[going], np.repeat(np.arange(len(size)), size)[going]
    for word, outside in edges:
        near = np.flatnonzero(8 * letters.depth < len(outside))
        if len(near):
            bits = 8 * letters.depth[near][:, None] + np.arange(9)
            here = bits <= np.minimum(_shared_bits(letters, word)[letters.word[near]], len(outside) - 1)[:, None]
            found[near] += np.where(here, outside[np.minimum(bits, len(outside) - 1)], 0)
    return found


@dataclass(frozen=True)
class Mixer:
    """Weights of the guesses by gate, and the table that corrects the mix."""

    counts: ContextCounts
    outside: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    hits: np.ndarray
    tries: np.ndarray

    def guesses(self, letters: Letters, weight: np.ndarray, edges: list[tuple[bytes, np.ndarray]], own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(inputs, gate, bit) of every bit; ``own`` is taken off the counts, so that no word predicts itself."""
        bits = np.unpackbits(letters.value[:, None], axis=1)
        inputs = np.empty((INPUTS, *bits.shape), "f4")
        path = (256 | letters.value.astype("i8"))[:, None] >> np.arange(8, -1, -1)
        for k, tree in enumerate(self.counts.trees()):
            inputs[k] = _stretch(tree[_slots(letters, k)[:, None], path], bits, 0.4)
        starts = np.maximum(_starts(letters, weight, edges) - own * (weight > 0)[letters.word][:, None], 0)
        inputs[-2] = _stretch(starts, bits, 0.02)
        inputs[-1] = 0.3
        gate = np.minimum(np.ceil(np.log2(starts[:, :-1] + 1)), GATES - 1).astype("i8")
        return inputs.reshape(len(inputs), -1), gate.ravel(), bits.ravel()

    def mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("ke,ke->e", inputs, self.weights[gate].T.astype("f4")), -11.5, 11.5)

    def learn(self, inputs: np.ndarray, gate: np.ndarray, bits: np.ndarray, weight: np.ndarray, curves: np.ndarray) -> None:
        """One Newton step per gate and batch; ``curves`` gathers the curvature met so far, so steps shrink with experience."""
        order = np.random.default_rng(len(bits)).permutation(len(bits))
        for at in range(0, len(bits), STEP_BITS):
            some = order[at : at + STEP_BITS]
            x, g, b, w = inputs[:, some].astype("f8"), gate[some], bits[some], weight[some]
            mix = self.mixed(x, g)
            one = 1 / (1 + np.exp(-mix))
            cell = g * STEPS + _step(mix)
            self.tries.ravel()[:] += np.bincount(cell, w, GATES * STEPS)
            self.hits.ravel()[:] += np.bincount(cell, w * b, GATES * STEPS)
            for k in np.unique(g):
                here = g == k
                xk, bend = x[:, here], (w * one * (1 - one))[here]
                curves[k] += (xk * bend) @ xk.T
                self.weights[k] += np.linalg.solve(curves[k], xk @ (w * (b - one))[here])

    def bit_costs(self, mix: np.ndarray, gate: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Natural log of the probability given to each bit."""
        one = 1 / (1 + np.exp(-mix.astype("f8")))
        step = _step(mix)
        seen = (self.hits[gate, step] + 20 * one) / (self.tries[gate, step] + 20)
        one = (one + seen) / 2
        return np.log(np.where(bits, one, 1 - one))


def _stretch(counts: np.ndarray, bits: np.ndarray, prior: float) -> np.ndarray:
    """Log odds of a one at each level of the bit tree, from the counts along the byte's path."""
    taken, rest = counts[:, 1:], counts[:, :-1] - counts[:, 1:]
    odds = np.log((taken + prior) / (np.maximum(rest, 0) + prior))
    return np.where(bits, odds, -odds)


def _step(mix: np.ndarray) -> np.ndarray:
    return np.clip((mix + 12) * (STEPS / 24), 0, STEPS - 1).astype("i8")


def _blocks(batches: Iterator[pa.RecordBatch], mixer: Mixer) -> Iterator[tuple[pa.Array, pa.Array, pa.Array, tuple]]:
    """Each block's words, counts and counts by kind, and what ``Mixer.guesses`` needs of it."""
    for batch in batches:
        for i in range(batch.num_rows):
            words, c, kinds = (batch.column(name)[i].values for name in ("words", "c", "kinds"))
            listed = words.to_pylist()
            edges = [*zip((listed[0], listed[-1]), mixer.outside[batch.column("block")[i].as_py()])]
            yield words, c, kinds, (Letters.of(listed), c.to_numpy().astype("f8"), edges)


def fit_mixer(blocks: DataFrame, contexts: ContextCounts) -> Mixer:
    """Learn the weights online in every task over all training words, and average them by the words seen."""
    first = Mixer(contexts, outside_counts(blocks), FIRST_WEIGHTS, np.zeros((GATES, STEPS)), np.zeros((GATES, STEPS)))
    shared = blocks.sparkSession.sparkContext.broadcast(first)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = replace(shared.value, weights=FIRST_WEIGHTS.copy(), hits=np.zeros((GATES, STEPS)), tries=np.zeros((GATES, STEPS)))
        curves = np.tile(np.eye(INPUTS) * 50, (GATES, 1, 1))
        for _, _, _, (letters, weight, edges) in _blocks(batches, mixer):
            mixer.learn(*mixer.guesses(letters, weight, edges, own=1), np.repeat(weight[letters.word], 8), curves)
        seen = mixer.tries.sum(axis=1)
        values = np.concatenate([(mixer.weights * seen[:, None]).ravel(), seen, mixer.hits.ravel(), mixer.tries.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    rows = blocks.select("block", "words", "c", "kinds").mapInArrow(learn, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
    values = np.array([row.value for row in rows.collect()])
    if not len(values):
        values = np.zeros(GATES * (INPUTS + 1 + 2 * STEPS))
    weights, seen, hits, tries = np.split(values, np.cumsum([GATES * INPUTS, GATES, GATES * STEPS]))
    weights = np.where(seen[:, None] > 0, weights.reshape(GATES, INPUTS) / np.maximum(seen, 1)[:, None], FIRST_WEIGHTS)
    return replace(first, weights=weights, hits=hits.reshape(GATES, STEPS), tries=tries.reshape(GATES, STEPS))


def _packed(kinds: pa.ListArray) -> pa.Array:
    """Each word's counts by kind as bytes, which take a fraction of the room of rows in rows."""
    found = np.empty(len(values := kinds.flatten()), PACKED_KIND)
    for name in PACKED_KIND.names:
        found[name] = values.field(name).to_numpy()
    edges = (kinds.offsets.to_numpy() - kinds.offsets[0].as_py()) * PACKED_KIND.itemsize
    return pa.Array.from_buffers(pa.binary(), len(kinds), [None, pa.py_buffer(edges.astype("i4")), pa.py_buffer(found.tobytes())])


def score_words(blocks: DataFrame, mixer: Mixer) -> DataFrame:
    """``word``, ``c``, ``kinds`` and ``cost``: the natural log of the word's probability at any place."""
    shared = blocks.sparkSession.sparkContext.broadcast(mixer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, c, kinds, (letters, weight, edges) in _blocks(batches, shared.value):
            inputs, gate, bits = shared.value.guesses(letters, weight, edges, own=0)
            costs = shared.value.bit_costs(shared.value.mixed(inputs, gate), gate, bits).reshape(-1, 8).sum(axis=1)
            yield pa.RecordBatch.from_arrays([words, c, _packed(kinds), pa.array(np.bincount(letters.word, costs, len(words)))], ["word", "c", "kinds", "cost"])

    return blocks.select("block", "words", "c", "kinds").mapInArrow(score, "word binary, c long, kinds binary, cost double")


def _text_costs(codes: np.ndarray, lengths: np.ndarray, pairs: np.ndarray, known: np.ndarray, costs: np.ndarray, kinds: list[bytes], shares: np.ndarray) -> np.ndarray:
    """Natural log of each text's probability, as a mix of all kinds of text.

    After a word met ``h`` times, what followed it counts as it was met, and
    the word's probability at any place as ``3 * h ** 0.75`` more times. A word
    seen in one kind of text is likelier there: by Bayes' rule, by as much as
    its share of that kind exceeds the kind's ``shares`` of all words.
    """
    cells = np.frombuffer(b"".join(kinds), PACKED_KIND)
    kind, n = cells["kind"], cells["n"]
    seen = np.array([len(x) // PACKED_KIND.itemsize for x in kinds])
    edges = np.concatenate([[0], np.cumsum(seen)])
    total = np.diff(np.concatenate([[0], np.cumsum(n)])[edges])
    gain = np.log1p(n / shares[kind])
    before = known[np.roll(codes, 1)]
    extra = 3 * np.maximum(before, 1) ** 0.75
    with np.errstate(divide="ignore"):
        met = np.log(pairs)
    anywhere = np.log(extra) + (costs - np.log1p(total))[codes]
    plain = np.logaddexp(met, anywhere)
    text = np.repeat(np.arange(len(lengths)), lengths)
    by_kind = np.zeros((len(lengths), len(shares)))
    spread = np.cumsum(seen[codes])
    cuts = np.searchsorted(spread, np.arange(0, spread[-1] + SPREAD, SPREAD), "right")
    for a, b in pairwise([0, *cuts[1:].tolist(), len(codes)]):
        if a < b:
            times = seen[codes[a:b]]
            at = np.repeat(np.arange(a, b), times)
            cell = np.arange(len(at)) + np.repeat(edges[codes[a:b]] - np.cumsum(times) + times, times)
            more = np.logaddexp(met[at], anywhere[at] + gain[cell]) - plain[at]
            low, high = text[a], text[b - 1] + 1
            by_kind[low:high] += np.bincount((text[at] - low) * len(shares) + kind[cell], more, (high - low) * len(shares)).reshape(high - low, -1)
    return np.add.reduceat(plain - np.log(before + extra), np.cumsum(lengths) - lengths) + np.logaddexp.reduce(by_kind + np.log(shares), axis=1)


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``kind``, ``learn``): its score under a model of the texts to learn from.

    Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    that occur in the training texts), ``train_tokens``, ``base_score`` (a
    smoothed unigram model), ``score`` (this model), both as log10 of the
    text's probability, and ``bits_per_byte``.

    ``kind`` groups texts that share words, such as their language; null
    means unknown. It is read in training texts only. A text is scored as a
    mix of all kinds, which its own words soon tell apart. Each word carries
    its count in every kind that has it, so kinds should be as few as languages.

    Words are lower-cased in A-Z. Null and empty texts are their end alone.
    Repeated rows are scored, and learned from, each. If there is nothing to
    learn from, every bit is a coin toss. Other columns are not read.

    Texts are numbered word by word in chunks; only each chunk's distinct words
    and pairs of words travel, to be counted and scored, and come back.
    """
    named = docs.where("learn and kind is not null").select("kind").distinct().orderBy("kind").collect()
    kinds = {row.kind: i for i, row in enumerate(named)}
    coded = docs.select("doc_id", "kind", "learn", "text").mapInArrow(
        lambda batches: _chunks(batches, kinds),
        f"chunk long, docs array<long>, lengths binary, learned binary, codes binary, words array<binary>, counts array<{KINDS}>",
    )
    chunks = stored(coded)
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "x"))
    by_kind = listed.select(F.col("x.words").alias("word"), F.explode_outer("x.counts").alias("x")).repartition("word").groupBy("word", "x.kind").agg(F.sum("x.n").alias("n"))
    of_kind = F.when(F.col("kind") >= 0, F.struct("kind", "n"))
    vocabulary = stored(by_kind.groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("c"), F.collect_list(of_kind).alias("kinds")))
    whole = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v"), F.count_if(F.lit(True)).alias("words")).first()
    tokens, base = whole.n, whole.n + 0.1 * (whole.v + 1)
    sizes = {row.kind: row.n for row in vocabulary.select(F.inline("kinds")).groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    shares = np.array([sizes[i] for i in range(len(kinds))] or [1], "f8") / max(sum(sizes.values()), 1)

    blocks = stored(word_blocks(vocabulary, max(1, whole.words // 200_000)))
    scored = stored(score_words(blocks, fit_mixer(blocks, count_contexts(vocabulary))))

    # Stored one after the other, so that the disk holds what one of them shuffles at a time.
    followed = stored(count_pairs(chunks, max(1, chunks.count())))
    words = listed.select("chunk", "code", F.col("x.words").alias("word")).join(scored, "word").select(F.col("chunk").alias("to"), "code", "c", "kinds", "cost")
    back = stored(words).unionByName(followed, allowMissingColumns=True)

    def add_up(chunk: pa.Table, back: pa.Table) -> pa.Table:
        found = back.filter(pc.is_valid(back.column("part"))).sort_by("part").column("pairs").to_pylist()
        back = back.filter(pc.is_valid(back.column("code")))
        back = back.take(pc.sort_indices(back.column("code")))
        known = back.column("c").to_numpy().astype("f8")
        codes = np.frombuffer(chunk.column("codes")[0].as_py(), "u4")
        lengths = np.frombuffer(chunk.column("lengths")[0].as_py(), "i8")
        listed = chunk.column("words")[0].as_py()
        pairs = _from_planes(found, "i8")[_pairs(codes, listed)[1]]
        score = _text_costs(codes, lengths, pairs, known, back.column("cost").to_numpy(), back.column("kinds").to_pylist(), shares) / np.log(10)
        add = lambda values: np.add.reduceat(values.astype("f8")[codes], np.cumsum(lengths) - lengths)
        sizes = np.array([len(w) + 1 for w in listed])
        return pa.table({
            "doc_id": pa.array(chunk.column("docs")[0].as_py(), pa.int64()), "n_tokens": lengths, "n_known": add(known > 0).astype("i8"),
            "train_tokens": np.full(len(lengths), tokens, "i8"), "base_score": add(np.log10((known + 0.1) / base)), "score": score,
            "bits_per_byte": -score * np.log2(10) / add(sizes),
        })

    return chunks.select("chunk", "docs", "lengths", "codes", "words").groupBy("chunk").cogroup(back.groupBy("to")).applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    )
