"""Comparison of rows that share a key, in tasks of bounded size.

A key's rows are dealt to blocks, one task each.  In groups of copies nearly every row is connected to
nearly every other, so ``connected`` sends each row to one block, a few pivots to all of them, and afterwards only
the rows that are still outside the group's main component.  ``compared`` makes a task of every pair of
blocks, for what can't be told apart more cheaply.  What a comparison finds leaves its task as connections,
never as pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrate.llm.graph import components
from viewrate.llm.tables import kept

#: One row in so many of a block's rows is a pivot of its group.
PIVOT = 64
#: A group whose outsiders fill more than so many blocks is left to the caller.
OUTSIDE = 2


def _tiles(blocks: Column) -> Column:
    """The block pairs that a row of a group takes part in: its own block with each of the group's."""
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pair = F.transform(F.sequence(F.lit(0), (blocks - 1).cast("int")), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y"), own.alias("own")))
    return F.inline(pair)


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups, many at a time, from batches sorted by ``part, x, y``; ``group`` numbers them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = np.stack([table[c].to_numpy() for c in ("part", "x", "y")])
        opens = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
        rest = table
        if len(opens):
            yield table.slice(0, opens[-1])
            rest = table.slice(opens[-1])
    if rest:
        yield rest


def ends(table: pa.Table) -> np.ndarray:
    keys = np.stack([table[c].to_numpy() for c in ("part", "x", "y")])
    opens = np.concatenate([[0], np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1, [len(table)]])
    return np.repeat(opens[1:], np.diff(opens))


class Forest:
    """Connections among rows; the root of a tree is its first row.

    ``known`` may hold arrays that are equal for rows connected before."""

    def __init__(self, size: int, *known: np.ndarray):
        self.up = np.arange(size)
        if known and size:
            order = np.lexsort((self.up, *known))
            opens = np.ones(size, bool)
            opens[1:] = np.any([np.diff(k[order]) != 0 for k in known], axis=0)
            self.up[order] = np.repeat(order[opens], np.diff([*np.flatnonzero(opens), size]))
        self.news = self.up == np.arange(size)

    def settle(self) -> None:
        while (self.up[self.up] != self.up).any():
            self.up = self.up[self.up]

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.up[j] = i

    def links(self, doc_ids: np.ndarray) -> pa.RecordBatch:
        self.settle()
        at = np.flatnonzero(self.news & (self.up != np.arange(len(self.up))))
        return pa.RecordBatch.from_arrays([pa.array(doc_ids[at]), pa.array(doc_ids[self.up[at]])], ["a", "b"])


def _dealt(rows: DataFrame, compare: Callable) -> DataFrame:
    return rows.repartition("part", "x", "y").sortWithinPartitions("part", "x", "y", "doc_id").mapInArrow(compare, "a long, b long")


def compared(rows: DataFrame, blocks: Column, compare: Callable) -> DataFrame:
    """Links found by ``compare`` among rows of equal ``part``, one pair of blocks at a time."""
    return _dealt(rows.select("*", F.col("doc_id").alias("known"), _tiles(blocks)), compare)


def _once(rows: DataFrame, everywhere: Column) -> DataFrame:
    """Each row in its own block, rows that are ``everywhere`` in all blocks of their group."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    at = F.explode(F.when(everywhere, F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).otherwise(F.array(own)))
    return rows.select("*", at.alias("x")).select("*", F.col("x").alias("y"), F.col("x").alias("own"))


def connected(rows: DataFrame, blocks: Column, compare: Callable) -> tuple[DataFrame, DataFrame | None]:
    """Links that connect rows of equal ``part`` as all comparisons would, and rows still to be compared.

    ``rows`` are read several times, so they should be written.  A group is sent about four times at most.  The second frame holds groups of several blocks that are too mixed for that;
    it is None if there are none.
    """
    rows = rows.withColumn("blocks", blocks.cast("long")).withColumn("known", F.col("doc_id"))
    pivot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks") * PIVOT) == 0
    links = kept(_dealt(_once(rows, pivot), compare))
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links, None
    found = components(links).select(F.col("node").alias("doc_id"), "root")
    large = kept(large.join(found, "doc_id", "left").withColumn("known", F.coalesce("root", "doc_id")).drop("root"))
    parts = large.groupBy("part", "known").agg(F.count("*").alias("n")).groupBy("part").agg(
        F.max_by("known", "n").alias("main"), F.max("n").alias("inside"), F.sum("n").alias("all"))
    large = large.join(parts.where(F.col("inside") < F.col("all")), "part")
    mixed = (F.col("all") - F.col("inside")) * F.col("blocks") > OUTSIDE * F.col("all")
    links = links.unionByName(_dealt(_once(large.where(~mixed), F.col("known") != F.col("main")).drop("main", "inside", "all"), compare))
    rest = large.where(mixed).drop("blocks", "known", "main", "inside", "all")
    return links, None if rest.isEmpty() else rest
