"""Proofs of the manifest against a plain Merkle tree. Records and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from tidewatch.llm.manifest import folded, manifest_root, read_proofs, record_digest, write_manifest
from tidewatch.llm.queries import record_proofs


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top over ``nodes``, three by three, and each node's siblings from the bottom up."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % 3
            siblings[i] += nodes[first:place] + nodes[place + 1 : first + 3]
            places[i] = place // 3
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def expected(records: list[tuple]) -> tuple[str, list[tuple]]:
    """The root, and per record (group, key, leaf, subroot, joined siblings)."""
    groups: dict = {}
    for group, key, leaf in sorted(records, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in groups[name]]) for name in names]
    root, upper = tree([top for top, _ in trees])
    return root, [
        (name, key, leaf, top, "".join(below + above))
        for name, (top, siblings), above in zip(names, trees, upper)
        for (key, leaf), below in zip(groups[name], siblings)
    ]


def order(rows) -> list[tuple]:
    return sorted(rows, key=str)


def test_proofs_equal_a_plain_tree(spark, scratch_dir):
    sizes = {"a": 1, "b": 3, "c": 4, "d": 244, "é": 243, "z": 800, None: 10} | {f"s{i}": i % 5 + 1 for i in range(260)}
    records = [(group, key, sha(f"{group} {key}")) for group, n in sizes.items() for key in range(n)]
    records += [("b", None, sha("no key")), ("b", 1, sha("b 1")), ("b", 1, sha("another text"))]
    random.Random(5).shuffle(records)
    rows = spark.createDataFrame([(*r, "kept", "replaced") for r in records], "source string, doc_id long, leaf string, place string, proof string")
    write_manifest(rows, scratch_dir)
    proofs = read_proofs(spark, scratch_dir)
    joined = F.array_join(F.transform("proof", lambda level: F.concat(level.left, level.right)), "")
    found = proofs.select("source", "doc_id", "leaf", "subroot", joined, folded(F.col("leaf"), F.col("proof")), "place").collect()
    root, wanted = expected(records)
    assert manifest_root(spark, scratch_dir) == root
    assert {tuple(r)[5:] for r in found} == {(root, "kept")}
    assert order(tuple(r)[:5] for r in found) == order(wanted)


def test_manifest_of_an_empty_table(spark, scratch_dir):
    write_manifest(spark.createDataFrame([], "source string, doc_id long, leaf string"), scratch_dir)
    assert manifest_root(spark, scratch_dir) is None
    assert read_proofs(spark, scratch_dir).collect() == []


def test_fields_of_a_record_are_told_apart(spark):
    rows = spark.createDataFrame([("é", None, 12), ("", "a", None)], "a string, b string, n int")
    leaves = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert leaves == [sha("2:é-2:12"), sha("0:1:a-")]


def test_damaged_documents_do_not_verify(spark, scratch_dir):
    texts = ["one\ntwo", "one two", None, "", "\n", "line\n" * 30_000]
    rows = [(i, texts[i % 6], "en" if i % 4 else None, "web" if i % 3 else None, i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in record_proofs(spark, scratch_dir).collect()}
    assert len(found) == 60
    for i, text, lang, source, n in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))
        assert found[i].leaf == leaf
        assert found[i].verified == (zlib.crc32(str(i).encode()) % 2 == 1 or "\n" not in (text or ""))
        assert found[i].verified == (found[i].folded_root == found[i].root)
