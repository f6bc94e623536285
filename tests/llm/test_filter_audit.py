"""Filter chains against a plain loop over all orders. Texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tidewatch.llm.filter_audit import FILTERS, Diagram, audit, audit_filters, count_failures, neighbour_swaps

DOCUMENTS = "doc_id long, text string, lang string, part string"
LABELS = "doc_id long, quality int, toxic int"


def test_swaps_lead_through_every_order():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for i in neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n))) and sum(1 for _ in neighbour_swaps(n)) == len(seen) - 1


def test_equal_branches_are_one_node():
    diagram = Diagram({0: (3, 0, 0), 1: (3, 0, 0)}, "AB")
    assert diagram.top.passes is diagram.top.fails and diagram.top.weights == (6, 0, 0)
    diagram.swap(0)
    assert diagram.order == "BA" and diagram.top.fails.weights == (0, 0, 0)


def chains(rows: list[tuple], labels: dict) -> list[tuple]:
    """Every chain applied document by document."""
    texts = [(i, text or "", lang or "") for i, text, lang, _ in rows]
    fails = []
    for i, text, _ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and other == text for j, other, _ in texts),
        })
    result = []
    for part in {lang for *_, lang in texts}:
        mine = [(i, f) for (i, _, lang), f in zip(texts, fails) if lang == part]
        shapley, steps = dict.fromkeys(FILTERS, 0), []
        for order in map("".join, permutations(FILTERS)):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if d[1][name]], [d for d in left if not d[1][name]]
                shapley[name] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                failing = sum(f[name] for _, f in mine)
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in mine)
                steps.append((name, (part, order, step, len(left), len(gone), failing - len(gone), alone, *lost)))
        result += [(*row, shapley[name]) for name, row in steps]
    return sorted(result)


def test_audit_equals_plain_chains(spark):
    pick = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", "É" * 9 + "A", "A" + "é" * 9, "one\x0btwo\x85three", "x | y", "CAPITALS " * 120]
    for _ in range(60):
        some = pick.choices(words, k=pick.choice([20, 99, 100, 300])) if pick.random() < 0.5 else pick.sample(words, pick.choice([99, 100, 250]))
        some += pick.choice([[], ["#"], ["LOUD" * 60]])
        texts.append(" ".join(some))
    rows = [(i, pick.choice(texts), pick.choice(["en", "de", None, ""]), "clash") for i in range(300)]
    rows += [rows[7], rows[7], (None, texts[10], "en", "clash"), (None, texts[10], "en", "clash"), (-5, "only one of its part", "fr", None)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 300, 2)}
    counted = count_failures(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS))
    assert sorted(map(tuple, audit_filters(counted).collect())) == chains(rows, labels)


def test_no_documents_give_no_rows(spark):
    empty = count_failures(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert audit_filters(empty).count() == 0


def test_one_mask_alone():
    steps = audit({0b00001: (5, 2, 1)})
    assert len(steps) == 600
    assert all(s["removed"] == (5 if s["filter_order"][s["step"] - 1] == "A" else 0) for s in steps)
