"""Text scores: what the counts reach, and what order and kind add. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewatch.llm.context_mixing import Letters, _along, _carried, _shared_bits, _starts, score_texts

SCHEMA = "doc_id long, text string, kind string, learn boolean"


def scores(spark, rows):
    return {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize("size", [1, 3, 7, 1000])
def test_starts_are_counted_across_blocks_to_the_end_of_words(size):
    rng = random.Random(size)
    long = b"https://example.org/a/long/path/that/many/words/share/"
    words = sorted({bytes(rng.choices(b"ab\xe9", k=rng.randint(0, 5))) for _ in range(60)} | {long + b"%d" % i for i in range(0, 40, 3)})
    weight = np.array([rng.randint(0, 4) for _ in words], "f8")
    blocks = [(words[i : i + size], weight[i : i + size]) for i in range(0, len(words), size)]
    along = [[_along(_shared_bits(Letters.of(w), w[own]), c, own % len(w)) for own in (0, -1)] for w, c in blocks]
    before = _carried([(w[0], w[-1], a[1]) for (w, _), a in zip(blocks, along)])
    after = _carried([(w[-1], w[0], a[0]) for (w, _), a in zip(blocks[::-1], along[::-1])])[::-1]
    bits = ["".join(f"{x:08b}" for x in w + b"\0") for w in words]
    for (block, c), *outside in zip(blocks, before, after):
        letters = Letters.of(block)
        found = _starts(letters, c, [*zip((block[0], block[-1]), outside)])
        for k, (word, depth) in enumerate(zip(letters.word, letters.depth)):
            own = bits[words.index(block[word])]
            assert found[k].tolist() == [sum(n for b, n in zip(bits, weight) if b.startswith(own[: 8 * depth + level])) for level in range(9)]


def test_words_in_their_usual_order_are_likelier(spark):
    text = "the pilot boat left the inner harbour before the evening tide turned"
    rows = [(i, f"{text} number{i}", "en", True) for i in range(30)]
    found = scores(spark, [*rows, (100, text, None, False), (101, " ".join(sorted(text.split())), None, False), (102, None, None, False)])
    assert found[100].score > found[101].score + 5
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert (found[102].n_tokens, len(found)) == (1, 33)


def test_small_kinds_take_part(spark):
    rows = [(20 * k + i, " ".join(f"{chr(97 + k)}{(i * j) % 11}" for j in range(12)), f"kind{k}", True) for k in range(20) for i in range(20 if k else 5)]
    asked = (9999, "a3 a1 a7 a2 a9 a4 a8 a5", None, False)
    without = [(i, text, kind if kind != "kind0" else None, learn) for i, text, kind, learn in rows]
    assert scores(spark, [*rows, asked])[9999].score > scores(spark, [*without, asked])[9999].score + 1


def test_scores_with_nothing_to_learn_from(spark):
    found = scores(spark, [(1, "ab", None, False)])
    assert found[1].score == pytest.approx(-32 * np.log10(2)) and found[1].train_tokens == 0
    assert scores(spark, []) == {}
