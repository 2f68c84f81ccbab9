"""Near-duplicate vectors: an exact range join in a metric space.

Unit vectors at a cosine of at least T lie within the radius sqrt(2 - 2T) of each
other.  Pivots partition the vectors: each belongs to the cell of its nearest
pivot.  By the triangle inequality a vector can have neighbours in another cell
only if it lies within the radius of the plane halfway between the two pivots, and
is copied there only then.  Cells are compared independently, in blocks of bounded
size.

How much is copied depends on the data: clustered vectors stay in their cells,
while vectors spread evenly over many dimensions are all close to every plane.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.scratch import Scratch

COSINE = 0.9
#: Vectors compared at a time on either side.
BLOCK_ROWS = 2048
#: Pivots are drawn from the vectors by hash: one for so many vectors, up to a bound
#: that keeps the table of pivots small in every task.
ROWS_PER_PIVOT = 8192
MOST_PIVOTS = 1024
#: Allowance for rounding, so that no vector on the edge misses a cell.
SLACK = 1e-9


def _matrix(packed: Iterable[bytes]) -> np.ndarray:
    packed = list(packed)
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), len(packed[0]) // 8 if packed else 0)


def _components(near: np.ndarray) -> np.ndarray:
    """The first row or column that each one is joined to: a label for each row of
    `near`, then for each column."""
    rows, columns = near.shape
    label = np.arange(rows + columns)
    for i in np.flatnonzero(near.any(1)):
        joined = np.unique(np.append(label[rows:][near[i]], label[i]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return label


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links of each vector in a block, and one vector of its component there."""
    mine, other = block[block["side"] == 0], block[block["side"] == 1]
    alone = not len(other) and block["first"].iloc[0] == block["second"].iloc[0]
    other = mine if alone else other
    near = _matrix(mine["unit"]) @ _matrix(other["unit"]).T >= COSINE if len(mine) and len(other) else None
    if near is None:
        return pd.DataFrame({"node": [], "links": [], "joined": []})
    if alone:
        np.fill_diagonal(near, False)
    both = pd.concat([mine, other])
    links = np.concatenate([near @ other["copies"].to_numpy(), mine["copies"].to_numpy() @ near])
    if alone:
        links[len(mine) :] = 0
    ids = both["node"].to_numpy()
    found = pd.DataFrame({"node": ids, "links": links, "joined": ids[_components(near)]})
    return found[near.any(1).tolist() + near.any(0).tolist()]


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links between vectors at a cosine of at least 0.9: vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id that links lead to, its
    own included), kept (whether it is that one).

    Every row is returned.  Vectors that are null, empty or zero, or hold null or
    non-finite components, have no links.  Equal vectors are compared as one and
    counted as many; shorter vectors count as filled up with zeros.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    kind = vectors.schema[vec_id].dataType.simpleString()
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1)

    def unit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Vectors of length 1 in double precision; null where there is no direction."""
        for part in batches:
            units = []
            for x in part["vector"]:
                v = np.zeros(width)
                if x is not None:
                    v[: len(x)] = x
                top = np.abs(v).max()
                v = v / top if np.isfinite(top) and top > 0 else None
                units.append(None if v is None else (v / np.sqrt(v @ v)).tobytes())
            yield part[["vec_id"]].assign(unit=pd.Series(units, dtype=object, index=part.index))

    units = scratch.table(rows.mapInPandas(unit, f"vec_id {kind}, unit binary"), "units")
    classes = scratch.table(
        units.dropna(subset=["unit"]).groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "classes",
    )
    count = min(classes.count() // ROWS_PER_PIVOT + 1, MOST_PIVOTS)
    pivots = _matrix(x.unit for x in classes.select("unit").orderBy(F.xxhash64("unit"), "unit").limit(count).collect())
    radius = np.sqrt(2 - 2 * COSINE) + SLACK

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector in its own cell, and in those before it whose border is near."""
        apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-30))
        for part in batches:
            cosine = _matrix(part["unit"]) @ pivots.T
            own = cosine.argmax(1)
            to_border = (cosine.max(1)[:, None] - cosine) / apart[own]
            at, cell = np.nonzero((to_border <= radius) & (np.arange(len(pivots)) <= own[:, None]))
            yield part.iloc[at].assign(cell=cell, guest=cell != own[at])

    placed = classes.mapInPandas(place, f"unit binary, node {kind}, copies long, cell int, guest boolean")
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK_ROWS).alias("own_blocks"),
        F.ceil(F.count_if("guest") / BLOCK_ROWS).alias("guest_blocks"),
    )
    # Blocks of a cell are numbered, its own before its guests; own blocks meet each other and all guests.
    own, guests, block, partner = (F.col(x) for x in ("own_blocks", "guest_blocks", "block", "partner"))
    spread = F.xxhash64("node")
    blocks = (
        placed.join(sizes, "cell")
        .withColumn("block", F.when(F.col("guest"), own + F.pmod(spread, guests)).otherwise(F.pmod(spread, own)))
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.when(F.col("guest"), own).otherwise(own + guests) - 1))
        )
        .select(
            "cell",
            F.least(block, partner).alias("first"),
            F.greatest(block, partner).alias("second"),
            (block > partner).cast("int").alias("side"),
            "node",
            "copies",
            "unit",
        )
    )
    found = scratch.table(
        blocks.groupBy("cell", "first", "second").applyInPandas(
            _compare, f"node {kind}, links long, joined {kind}"
        ),
        "found",
    )
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")), scratch, "joined")
    result = (
        classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(joined, "node", "left")
        .select(
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        units.join(result, "unit", "left")
        .select(
            F.col("vec_id").alias(vec_id),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
    )
