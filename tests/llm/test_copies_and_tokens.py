"""Near duplicates, packing and token files, against brute force and exact round trips. Texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.llm import vectors as vector_groups
from tidewatch.llm.html_text import extract_main_text, main_text
from tidewatch.llm.packing import best_fit, pack_documents
from tidewatch.llm.simhash import group_near_copies, near_fingerprints
from tidewatch.llm.token_files import decode_ranks, encode_ranks, read_token_files, token_positions, write_token_files
from tidewatch.llm.tokens import WordEncoder
from tidewatch.llm.vectors import link_vectors


def smallest_reachable(ids: list[int], linked) -> dict[int, int]:
    """Brute force: the smallest id reachable from each, where ``linked(i)`` are the positions next to position i."""
    top = {i: i for i in ids}
    for start in sorted(ids):
        if top[start] != start:
            continue
        open_ids = [start]
        while open_ids:
            i = open_ids.pop()
            for j in linked(ids.index(i)):
                if top[ids[j]] > start:
                    top[ids[j]] = start
                    open_ids.append(ids[j])
    return top


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1) if words else 0)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_copies_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(9001, None), (9002, ""), (9003, "one"), (9004, "ONE "), (9005, "a b c d " * 30_000)], docs.schema)
    rows = sorted(map(tuple, docs.unionByName(odd).collect()))
    prints = np.array([simhash(t) for _, t in rows], "u8")
    top = smallest_reachable([i for i, _ in rows], lambda i: np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_copies(docs.unionByName(odd)).collect()}
    assert found == {i: (f"{p:016x}", top[i]) for (i, _), p in zip(rows, prints.tolist())}


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_fingerprints_in_a_dense_ball(spark, distance):
    pick = random.Random(distance)
    prints = {0x0123456789ABCDEF}
    for _ in range(400):
        prints.add(pick.choice(sorted(prints)) ^ sum({1 << pick.randrange(64) for _ in range(pick.choice([1, 2, 4, 5, 6]))}))
    signed = sorted(np.array(sorted(prints), "u8").view("i8").tolist())
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), distance).collect()
    around = defaultdict(list)
    for a, b in links:
        around[signed.index(a)].append(signed.index(b))
        around[signed.index(b)].append(signed.index(a))
    bits = np.array(signed, "i8").view("u8")
    want = smallest_reachable(signed, lambda i: np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= distance))
    assert smallest_reachable(signed, lambda i: around[i]) == want


def test_vectors_match_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 16))
    rows = [(centres[i % 12] + pick.normal(size=16) * (0.05 + 0.02 * (i % 12))).astype("f4").tolist() for i in range(600)]
    rows += [rows[0]] * 50 + [[2 * x for x in rows[1]]]
    odd = [None, [0.0] * 16, [math.nan] * 16, [1.0, None] * 8, [math.inf] * 16, [1.0, 2.0], [2.0, 4.0], []]
    vectors = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    unit = np.array(rows, "f8") / np.linalg.norm(np.array(rows, "f8"), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    top = smallest_reachable(list(range(len(rows))), lambda i: np.flatnonzero(linked[i]))
    want = {i: (int(linked[i].sum()) - 1, top[i]) for i in range(len(rows))}
    n = len(rows)
    want |= {n + i: (0, n + i) for i in range(len(odd))} | {n + 5: (1, n + 5), n + 6: (1, n + 5)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(vectors).collect()} == want


def test_vector_blocks_travel_once_for_each_run(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 4)
    rows = [(i, 1, v.tolist()) for i, v in enumerate(np.random.default_rng(7).normal(size=(400, 8)))]
    vectors = spark.createDataFrame(rows, "id long, copies long, vector array<double>")
    blocks = vector_groups.ordered_blocks(vectors, 8, vector_groups.principal_axes(vectors, 8), 2.0)
    pairs, n = vector_groups.near_blocks(blocks, 2.0, 8), blocks.count()
    runs = pairs.select("run_a").distinct().count()
    assert n >= 100 and pairs.count() == n * (n + 1) // 2 and runs < 2 * vector_groups.RUNS
    assert vector_groups.blocks_by_runs(blocks, pairs).count() == n * runs


@given(st.lists(st.integers(1, 100), max_size=60))
def test_best_fit_takes_the_tightest_window(lengths):
    lengths = sorted(lengths, reverse=True)
    windows, offsets = best_fit(lengths, 100)
    free: list[int] = []
    for length, window, offset in zip(lengths, windows, offsets):
        fitting = [f for f in free if f >= length]
        if not fitting:
            free.append(100)
        assert free[window] == min(fitting, default=100) and offset == 100 - free[window]
        free[window] -= length


@settings(max_examples=60)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=50), max_size=6))
def test_rank_codes_round_trip(documents):
    together = [rank for ranks in documents for rank in ranks]
    sizes = np.array([len(ranks) for ranks in documents], "i8")
    control, data = (column.to_pylist() for column in encode_ranks(np.array(together, "u4"), sizes))
    assert [len(c) for c in control] == [-(-len(ranks) // 4) for ranks in documents]
    assert decode_ranks(b"".join(control), b"".join(data), sizes).tolist() == together
    for ranks, c, d in zip(documents, control, data):
        assert decode_ranks(c, d, np.array([len(ranks)])).tolist() == ranks


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = [(9001, None), (9002, ""), (9003, " \n\x0b"), (9004, "a<|endoftext|>b ́x İ\u0085y"), (9005, "long words here " * 20_000)]
    return docs.unionByName(spark.createDataFrame(odd, docs.schema)).persist()


@pytest.fixture(scope="module")
def encoded(texts, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in sorted(map(tuple, texts.collect()))}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_files_round_trip(spark, texts, encoded, vocabulary, scratch_dir):
    folder = os.path.join(scratch_dir, "tokens")
    write_token_files(texts, folder, vocabulary)
    read = read_token_files(spark, folder)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read.collect()} == {i: [*ids, 2] for i, ids in encoded.items()}
    want, start = {}, 0
    for i, ids in encoded.items():
        want[i] = (start, len(ids) + 1, checksum([*ids, 2]))
        start += len(ids) + 1
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_positions(read).collect()} == want


def test_token_files_of_an_empty_table(spark, texts, vocabulary, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    write_token_files(texts.limit(0), folder, vocabulary)
    assert token_positions(read_token_files(spark, folder)).count() == 0


def test_every_token_is_packed_once(texts, encoded, vocabulary):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(texts, vocabulary, with_ids=True).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and checksum(ids) == r.ids_crc32 and r.doc_tokens == len(encoded[r.doc_id]) + 1
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, ids))
    for i, ids in encoded.items():
        assert [x for _, part in sorted(pieces[i]) for x in part] == [*ids, 1]
    used = 0
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
        used += at
    assert used >= 0.95 * 2048 * len(sequences)


ARTICLE = "The ship was at the pier and the crew had left it for the night, which is what the harbour master said to us."


def test_main_text_leaves_page_furniture_out():
    page = f"""<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice">{ARTICLE}</div><article><h1>A  ship &amp; crew</h1><p>{ARTICLE}<br>More.</p><script>x("</p>")</script>
    <p>Short one.</p><div class="comments"><p>{ARTICLE}</p></div><form>{ARTICLE}</form></article><aside>{ARTICLE}</aside><footer>&copy; us</footer>"""
    assert main_text(page) == f"A ship & crew\n\n{ARTICLE} More.\n\nShort one."


def test_main_text_without_an_article_element():
    page = f'<body><div><a href="/a">One</a> <a href="/b">Two</a></div><p>{ARTICLE}</p><p>Short.</p><p>{ARTICLE}</p><div>Terms</div></body>'
    assert main_text(page) == f"{ARTICLE}\n\nShort.\n\n{ARTICLE}"


@pytest.mark.parametrize("inner", ["<article><p>{}</p></article>", "<main><p>{}</p></main>", "<p>{}</p>"])
def test_main_text_inside_a_layout_wrapper(inner):
    # A made-up page: the wrapper's class names a sidebar, the article is in it all the same.
    furniture = f'<div class="sidebar"><p>{ARTICLE}</p></div><div class="comments"><article><p>{ARTICLE}</p></article></div>'
    page = f'<div class="cookie-notice">{ARTICLE}</div><div class="content has-sidebar">{inner.format(ARTICLE + " " + ARTICLE)}{furniture}</div>'
    if "<p>" == inner[:3]:
        page = page.replace("<article>", "").replace("</article>", "")
    assert main_text(page) == f"{ARTICLE} {ARTICLE}"


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!--", "<script>", "<a href='", "</div></p>", "<nav>only</nav>"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, f"<article><p>{ARTICLE}", "mine"), (1, f"<article><p>{ARTICLE}", "mine"), (2, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert sorted((r.page_id, r.text, r.n_chars) for r in found.collect()) == [(1, ARTICLE, len(ARTICLE))] * 2 + [(2, "", 0)]


def test_words_encode_as_their_whole_text(vocabulary):
    # Made-up words: upper case, apostrophes, marks, special tokens, combining accents, digits.
    text = "Don't STRASSE's \u00c9T\u00c9. e\u0301t\u00e9!! x<|endoftext|>y <|ENDOFTEXT|> a_b foo_ \u0130X \u00f7\u00d7 caf\u00e9&&& 12ab \u00e4\u0308. \U0001f600a"
    encoder = WordEncoder(open(vocabulary, encoding="utf-8").read())
    assert encoder.encode([text.encode(), b""]) == [*encoder.whole([text]), b""]


def test_main_text_keeps_linked_text_between_paragraphs():
    linked = "<p>Read <a href='r'>the harbour master's report</a> on the night.</p><ul><li><a href='x'>A chart of the harbour</a></li></ul>"
    more = "<ul><li><a href='1'>Another story</a></li><li><a href='2'>One more story</a></li></ul>"
    found = main_text(f"<article><p>{ARTICLE}</p>{linked}<p>{ARTICLE}</p>{more}</article>")
    assert found == f"{ARTICLE}\n\nRead the harbour master's report on the night.\n\nA chart of the harbour\n\n{ARTICLE}"


def test_main_text_without_controls():
    controls = "<button>Copy</button> <select><option>Knots<option>Miles</select><dialog>Sign in to go on reading</dialog>"
    assert main_text(f"<article><p>{ARTICLE} {controls}<p>{ARTICLE}</p><button>Open <p>{ARTICLE}</p></article>") == "\n\n".join([ARTICLE] * 3)


def test_main_text_in_a_language_without_listed_stop_words():
    story = "Паром вышел из гавани ранним утром, когда над водой ещё стоял туман, и взял курс на остров. " * 3
    page = f"<div><a href='/'>Главная</a> <a href='/n'>Новости</a></div><div><p>{story}</p><p>Так и было.</p><p>{story}</p></div>"
    assert main_text(page) == f"{story.strip()}\n\nТак и было.\n\n{story.strip()}"
