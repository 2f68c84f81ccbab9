"""Merkle trees over the rows of a dataset: proofs that a copy of a row is genuine.

The rows of each group are leaves in key order, every RUN consecutive nodes become
one, and what remains of a group is its subroot; the subroots become one root in the
same way.  Whoever knows the root can check a single row with its proof, the siblings
on its way up.

Only every LEVELS-th level is stored.  To extract proofs, each task gets the stored
nodes of one aligned subtree (at most RUN ** LEVELS), computes the levels between
anew, emits the siblings and forgets them.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.scratch import Scratch

RUN = 8
LEVELS = 3
_BLOCK = RUN**LEVELS
_STEPS = "array<struct<left: string, right: string>>"


def row_hash(*columns: Column | str) -> Column:
    """Lowercase hex SHA-256 of some values, each as its length in UTF-8 bytes, a
    colon and its text, or `-` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to by a proof; any other than the known root shows
    that the row is not the one that was proved."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column | str) -> Column:
    """The nodes of a proof as one text, left to right and from the leaf up."""
    return F.array_join(F.flatten(F.transform(proof, lambda x: F.array(x["left"], x["right"]))), "")


def _grow(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a subtree, `nodes` included.  A tree of which one node remains
    (`size` counts them all, of every subtree) grows no further."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def _top(table: pa.Table) -> pa.Table:
    """The node on top of a subtree, as a node of the next stored level."""
    table = table.sort_by("place")
    size = table["size"][0].as_py()
    top = _grow(table["node"].to_pylist(), size)[-1]
    return table.slice(0, 1).select(["tree"]).append_column("place", table["block"].slice(0, 1)).append_column(
        "size", pa.array([-(-size // _BLOCK)])
    ).append_column("node", pa.array(top))


def _extract(table: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a subtree with their proofs; `above` holds the proof of its top."""
    table = table.sort_by("place")
    levels = _grow(table["node"].to_pylist(), table["size"][0].as_py())[:-1]
    sides = []
    for nodes in levels:
        runs = [nodes[i - i % RUN : i - i % RUN + RUN] for i in range(len(nodes))]
        sides.append([("".join(x[: i % RUN]), "".join(x[i % RUN + 1 :])) for i, x in enumerate(runs)])
    rest = [(x["left"], x["right"]) for x in above["proof"][0].as_py()]
    steps = [s for i in range(len(table)) for s in (*(of[i // RUN**k] for k, of in enumerate(sides)), *rest)]
    height = len(sides) + len(rest)
    pairs = pa.StructArray.from_arrays(
        [pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], names=["left", "right"]
    )
    proofs = pa.ListArray.from_arrays(pa.array(range(0, height * len(table) + 1, height) if height else [0] * (len(table) + 1), pa.int32()), pairs)
    for name in ("subroot", "root"):
        table = table.append_column(name, pa.array([above[name][0].as_py()] * len(table), pa.string()))
    return table.drop_columns(["block"]).append_column("proof", proofs)


class _Forest:
    """Trees over `rows` (tree, order, node and row, a struct that stays with its
    leaf), of which every LEVELS-th level is stored."""

    def __init__(self, rows: DataFrame, scratch: Scratch, name: str) -> None:
        self.levels = [_blocks(_placed(rows, scratch, name))]
        kind = rows.schema["tree"].dataType.simpleString()
        while True:
            tops = self.levels[-1].select("tree", "place", "size", "node", "block").groupBy("tree", "block")
            tops = tops.applyInArrow(_top, f"tree {kind}, place long, size long, node string")
            self.levels.append(_blocks(scratch.table(tops, f"{name}-{len(self.levels)}")))
            if (self.levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
                break

    def tops(self) -> DataFrame:
        return self.levels[-1].select("tree", "node")

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with subroot, root and proof; `above` has these for each tree's top."""
        above = above.withColumn("place", F.lit(0).cast("long"))
        for nodes in self.levels[-2::-1]:
            kinds = [f"`{x.name}` {x.dataType.simpleString()}" for x in nodes.schema if x.name != "block"]
            above = (
                nodes.groupBy("tree", "block")
                .cogroup(above.select("tree", "place", "subroot", "root", "proof").groupBy("tree", "place"))
                .applyInArrow(_extract, ", ".join([*kinds, "subroot string", "root string", f"proof {_STEPS}"]))
            )
        return above


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / _BLOCK))


def _placed(rows: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Leaves with their place in the tree and its size.

    Tasks sort ranges of rows and number them; the counts of the tasks, one small row
    for each tree that a task holds, shift these numbers.  So no tree has to fit a task.
    """
    keys = ["tree", "order", "node"]
    dealt = rows.withColumn("split", F.spark_partition_id()).repartitionByRange(*keys, "split")
    numbered = dealt.sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    stored = scratch.table(numbered.drop("split", "order"), name).withColumn("task", F.shiftright("at", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        stored.groupBy("tree", "task")
        .agg(F.min("at").alias("start"), F.count("*").alias("count"))
        .select(
            F.col("tree").alias("of"),
            F.col("task").alias("by"),
            (F.coalesce(F.sum("count").over(before), F.lit(0)) - F.col("start")).alias("shift"),
            F.sum("count").over(whole).alias("size"),
        )
    )
    met = stored.join(shifts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by")))
    return met.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "node", "row")


def with_proofs(rows: DataFrame, leaf: str = "leaf", key: str = "doc_id", group: str = "lang") -> DataFrame:
    """`rows` with subroot, root and proof (steps from the leaf up, each the joined
    siblings to the left and right; read it with `folded` and `siblings`).

    `leaf` holds each row's hash (see `row_hash`); leave out columns that are not
    needed in the result, as all others travel with it.  Leaves follow their group's key, rows
    that share a key their hash.  Null groups and keys come first.  A group of one row
    has its leaf as subroot, and a dataset of one group its subroot as root.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    made = {"subroot", "root", "proof"}
    kept = F.struct(*[c for c in rows.columns if c not in made])
    leaves = rows.select(
        F.col(group).alias("tree"), F.col(key).alias("order"), F.col(leaf).alias("node"), kept.alias("row")
    )
    forest = _Forest(leaves, scratch, "rows")
    tops = forest.tops().select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "node")
    crown = _Forest(tops.withColumn("row", F.struct("order")), scratch, "groups")
    root = crown.tops().select("tree", F.col("node").alias("subroot"), F.col("node").alias("root"))
    groups = crown.proofs(root.withColumn("proof", F.array().cast(_STEPS)))
    above = groups.select(F.col("row.order").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return forest.proofs(above).select("row.*", "subroot", "root", "proof")
