"""Row proofs against a tree built plainly in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from linkcorpus.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, per leaf, its siblings level by level."""
    proofs, owners = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for n in range(len(run)):
                for leaf in owners[at + n]:
                    proofs[leaf] += run[:n] + run[n + 1 :]
            above.append(digest(run))
            above_owners.append([leaf for o in owners[at : at + 8] for leaf in o])
        nodes, owners = above, above_owners
    return nodes[0], proofs


def expected(rows) -> dict:
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for doc_id, lang, source, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(map(written, (doc_id, source, text)))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), *plain_tree([leaf for *_, leaf in sorted(groups[g])])) for g in names}
    root, upper = plain_tree([trees[g][1] for g in names])
    return {
        (leaves[n][1] if leaves[n][0] else None, leaves[n][2], subroot, root, digest(proofs[n] + upper[k]))
        for k, (leaves, subroot, proofs) in enumerate(trees.values())
        for n in range(len(leaves))
    }


@pytest.mark.parametrize("levels", [1, 2])
def test_proofs_equal_a_plain_tree(spark, levels):
    # Small partitions, so that several rounds of exchange take place and the last subtrees are incomplete.
    rows = [(n * 7 % 1301, None if n % 5 == 0 else "é" if n % 5 == 1 else "b", "s", f"Text {n}") for n in range(1301)]
    rows += [(2000, "lone", None, None), (None, "b", "s", ""), (3, "b", "s", "again"), (3, "b", "s", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").withColumn("node", F.lit(1))
    found = merkle.prove_rows(docs, FIELDS, "lang", "doc_id", keep=("text",), levels=levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "text"]
    found = found.withColumn("ok", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root"))
    found = found.withColumn("changed", merkle.folded(F.sha2("text", 256), F.col("proof")) == F.col("root"))
    got = found.withColumn("digest", F.sha2(merkle.siblings(F.col("proof")), 256)).collect()
    assert len(got) == len(rows) and all(r.ok and not r.changed for r in got)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in got} == expected(rows)


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame([(1, None, None, "x")], "doc_id long, lang string, source string, text string")
    row = merkle.prove_rows(one, FIELDS, "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.prove_rows(one.limit(0), FIELDS, "lang", "doc_id").count() == 0
