from hashlib import sha256

import pytest

from martlet.llm.manifest import folded, row_hash, siblings, with_proofs


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and the siblings of each leaf from the leaf up, of one tree held in memory."""
    proofs = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            run = range(i - i % 8, min(i - i % 8 + 8, len(nodes)))
            for leaf in under[i]:
                proofs[leaf] += [nodes[j] for j in run if j != i]
        under = [sum(under[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain(rows):
    """(subroot, root, joined siblings) of each (group, key, leaf)."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = {g: plain_tree([leaf for _, leaf in of]) for g, of in groups.items()}
    root, tops = plain_tree([t[0] for t in trees.values()])
    return {
        (g, *row): (trees[g][0], root, "".join(trees[g][1][i] + tops[n]))
        for n, g in enumerate(groups)
        for i, row in enumerate(groups[g])
    }


def test_row_hash_tells_nulls_and_borders_apart(spark):
    df = spark.createDataFrame([("é", None, 12), ("", "-", None)], "a string, b string, n int")
    assert [r[0] for r in df.select(row_hash("a", "b", "n")).collect()] == [digest("2:é-2:12"), digest("0:1:--")]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9}, {None: 5, "a": 1, "é": 600, "z": 4700}, {str(i): 1 for i in range(70)}])
def test_equals_trees_in_memory(spark, sizes):
    rows = [(g, None if i == 3 else i * 7 % 5000, digest(str(g), str(i % 4600))) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, doc_id long, leaf string, proof string")
    out = with_proofs(df.repartition(5))
    assert out.columns == ["lang", "doc_id", "leaf", "subroot", "root", "proof"]
    found = out.select("*", siblings("proof").alias("s"), folded("leaf", "proof").alias("f")).collect()
    assert len(found) == len(rows)
    assert {(r.lang, r.doc_id, r.leaf): (r.subroot, r.root, r.s) for r in found} == plain(rows)
    assert all(r.f == r.root for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    df = spark.range(50).selectExpr("id AS doc_id", "'en' AS lang", "sha2(string(id), 256) AS leaf")
    found = with_proofs(df).select("root", folded(row_hash("doc_id"), "proof").alias("f")).collect()
    assert all(r.f != r.root for r in found)


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows).withColumn("leaf", row_hash("doc_id", "text"))
    out = with_proofs(docs, group="text").select("doc_id", "root", folded("leaf", "proof").alias("f")).collect()
    assert len(out) == len(odd_rows)
    assert all(r.f == r.root for r in out)
    assert with_proofs(docs.filter("false"), group="text").collect() == []
