"""Operators on single documents and their sources, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from tidewatch.llm.language import UNKNOWN, fit_languages, identify_language
from tidewatch.llm.line_dedup import drop_shared_lines
from tidewatch.llm.mixing import mix_sources
from tidewatch.llm.quality import QualityRules, judge_documents, measure
from tidewatch.llm.tables import running_total

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, None, source, 0) for i, t in enumerate(texts)], SCHEMA)


def shared_line_rule(texts: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    keeper = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    found = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), i) <= i]
        found[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return found


def test_shared_lines_match_plain_python(spark):
    notice = "All rights reserved, 2020"
    texts = [
        f"one\n{notice}\ntwo", f"  {notice.upper()}\t\n{notice}", f"{notice}\n\nend\n", None, "", "\n\n",
        "Été en 1999 à la plage", "été en 1999 à la plage", "ÉTÉ en 1999 à la plage", "short line\nshort line", notice[:-1],
        "x" * 200_000 + "\n" + notice,
    ]
    found = drop_shared_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == shared_line_rule(dict(enumerate(texts)))


def test_shared_lines_on_stored_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    found = drop_shared_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    want = shared_line_rule({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == want


def test_shared_lines_runs_no_python(spark):
    plan = drop_shared_lines(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_shared_lines_of_repeated_rows_and_clashing_columns(spark):
    line = "the very same long line"
    docs = spark.createDataFrame([(1, line, "x"), (1, line, "x"), (2, line, "y"), (3, line, "z")], "doc_id long, text string, n_lines string")
    rows = drop_shared_lines(docs).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows) == [(1, "", 1, 1), (1, "", 1, 1), (2, "", 1, 1), (3, line, 1, 0)]


def test_measures_of_one_text():
    assert measure(b"") == (0, 0, 0, 0, 0)
    assert measure("é #b\n\n é #b\né #b".encode()) == (6, 9, 3, 1, 6)
    assert measure(b"a b c a b c") == (6, 6, 0, 0, 6)
    assert measure(b"a b c d e") == (5, 5, 0, 0, 0)


def test_a_failing_host_is_rejected_whole(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 else "too short", "fine") for i in range(400)]
    rows += [(1000 + i, "too short" if i % 10 else good, "spam") for i in range(400)]
    rows += [(2000, good, None), (2001, None, None), (2002, "", "tiny"), (2003, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert len(kept) == len(rows)
    assert [i for i, t, s in rows if kept[i] != (t == good and s != "spam")] == []


def test_quality_of_an_empty_table(spark):
    assert judge_documents(documents(spark, []), QualityRules()).count() == 0


def test_mix_meets_the_targets(spark):
    sizes = {"a": [5, 50, 500] * 30, "b": [10] * 40, "c": [1, 2, 3], None: [7] * 300, "d": [0, 0]}
    rows = [(s, n) for s, ns in sizes.items() for n in ns]
    docs = spark.createDataFrame([(i, "w " * n if n else None, s) for i, (s, n) in enumerate(rows)], "doc_id long, text string, source string")
    taken, target, largest = Counter(), {}, 0
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        largest = max(largest, r.copies)
    assert largest <= 3 and abs(sum(target.values()) - sum(n for _, n in rows)) < 1e-6
    # Sources a, b, c, d, null weigh 5, 2, 1, 5, 2; b, c and d hit three times their size.
    assert target["c"] == 18 and target["d"] == 0 and target["b"] == 1200
    assert abs(target["a"] / target[None] - 2.5) < 1e-9
    for source, size in target.items():
        assert abs(taken[source] - size) <= max(10, 0.01 * size)
    assert sorted(found) == sorted(mix_sources(docs.repartition(7)).collect())


def test_mix_of_an_empty_table(spark):
    assert mix_sources(documents(spark, [])).count() == 0


def test_running_total_over_many_ranges(spark):
    rows = spark.range(1000).selectExpr("id * 7 % 1000 as k", "id % 5 as n").repartition(5)
    found = {r.k: (r.n, r.before) for r in running_total(rows, "k", "n", "before").collect()}
    total = 0
    for k in range(1000):
        assert found[k][1] == total
        total += found[k][0]


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))


def test_languages_of_held_out_documents(spark, labelled):
    model = fit_languages(labelled.where("doc_id % 4 != 0").select("text", "lang"))
    held_out = identify_language(labelled.where("doc_id % 4 = 0"), model).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in held_out)
    odd = identify_language(documents(spark, [None, "", "12 + 3", "\n", "½ ² ① Ⅷ", "the " * 50_000]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == [UNKNOWN] * 5 + ["en"]


def predicted_plainly(labelled: list[tuple], texts: list[str | None]) -> list[tuple[str, float]]:
    words = lambda text: regex.findall(r"\p{L}+", (text or "").lower())
    counts, grams = defaultdict(Counter), defaultdict(Counter)
    for text, lang in labelled:
        if text is not None and lang is not None:
            counts[lang].update(words(text))
    cut = lambda word, size: [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
    languages = sorted(lang for lang in counts if counts[lang])
    for lang in languages:
        grams[lang].update(g for word in counts[lang] for size in range(1, 6) for g in cut(word, size))
    logs = lambda table, key, totals: [math.log((table[x][key] + 0.5) / (totals[x] + 1)) for x in languages]
    tokens, letters = {x: sum(counts[x].values()) for x in languages}, {x: sum(map(len, counts[x])) for x in languages}

    def word_logs(word):
        if any(counts[x][word] for x in languages):
            return logs(counts, word, tokens)
        for size in range(5, 0, -1):
            known = [logs(grams, g, letters) for g in cut(word, size) if any(grams[x][g] for x in languages)]
            if known:
                return [sum(column) / len(known) for column in zip(*known)]
        return [0.0] * len(languages)

    found = []
    for text in texts:
        sums = [sum(column) for column in zip(*map(word_logs, words(text)))]
        found.append((languages[sums.index(max(sums))], 1 / sum(math.exp(x - max(sums)) for x in sums)) if sums else (UNKNOWN, 0.0))
    return found


@pytest.mark.parametrize("words_at_hand", [0, 2, 100_000])
def test_languages_match_plain_python(spark, words_at_hand):
    labelled = [
        ("Ungleichheit, Freiheit; Einheit und Freiheit", "de"), ("nation station relation", "fr"), ("nation station", "fr"), (None, "de"),
        ("text", None), ("the nation", "en"), ("the nation", "en"), ("", "es"), ("12 ½", "es"),
    ]
    texts = ["mehrheit", "ovation", "the mehrheit the", "nation", "NATION nation und", "漢字", "x½y", None, "", "½", "nation", "Einheit " * 9_000]
    docs = documents(spark, texts).withColumnRenamed("source", "score")
    found = identify_language(docs, fit_languages(spark.createDataFrame(labelled, "text string, lang string")), words_at_hand).orderBy("doc_id").collect()
    want = predicted_plainly(labelled, texts)
    assert [r.lang_pred for r in found] == [lang for lang, _ in want]
    assert [r.score for r in found] == pytest.approx([score for _, score in want], abs=1e-8)
    assert [want[0][0], want[1][0]] == ["de", "fr"]
    assert list(found[0].asDict()) == ["doc_id", "lang", "n_chars", "lang_pred", "score"]


def test_languages_of_an_empty_table(spark):
    model = fit_languages(spark.createDataFrame([("some text", "en")], "text string, lang string"))
    assert identify_language(documents(spark, []), model).count() == 0


def test_no_labels_mean_no_language(spark):
    model = fit_languages(documents(spark, ["some text"]))
    assert identify_language(documents(spark, ["some text"]), model).first().lang_pred == UNKNOWN
