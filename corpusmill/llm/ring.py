"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Documents and virtual nodes have positions on a ring; a document belongs to
the shard of the next node clockwise.  Each shard has a bound: documents that
find their shard full go on clockwise to the next shard with room.  With
bounds that add up to the number of documents, every shard ends up exactly
full, so shard sizes differ by at most one; a shard that joins or leaves moves
its own share and what overflows because of it.

The ring is cut into a fixed number of cells.  Only the documents per cell are
counted centrally; placing those counts gives the ranks of each cell that go
to each shard, and the documents pick up their places in one join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
NODES = 64  # virtual nodes of each shard


def _place(name: str, places: int) -> int:
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big") % places


def clockwise(shards: int, cells: int = CELLS, nodes: int = NODES) -> list[list[int]]:
    """For each cell of the ring, all shards in the order in which they are met clockwise."""
    ring: dict[int, list[int]] = {}
    for shard in range(shards):
        for node in range(nodes):
            ring.setdefault(_place(f"shard {shard} node {node}", cells), []).append(shard)
    order: list[int] = list(range(shards))
    met = [order] * cells
    for _ in range(2):  # the second time around, every cell knows what lies past the end of the ring
        for cell in reversed(range(cells)):
            for shard in reversed(ring.get(cell, [])):
                order = [shard, *(s for s in order if s != shard)]
            met[cell] = order
    return met


def overflow(counts: dict[int, int], bounds: list[int], cells: int = CELLS) -> Iterator[tuple[int, int, int, int, int]]:
    """Place the documents of all cells: (cell, first rank, end rank, shard, slot of the first).

    Cells come in a fixed random order, so no side of the ring is always the
    one that finds shards full.
    """
    room, met = list(bounds), clockwise(len(bounds), cells)
    for cell in sorted(counts, key=lambda c: _place(f"cell {c}", 1 << 62)):
        rank = 0
        for shard in met[cell]:
            taken = min(counts[cell] - rank, room[shard])
            if taken:
                yield cell, rank, rank + taken, shard, bounds[shard] - room[shard]
                rank, room[shard] = rank + taken, room[shard] - taken


def ring_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Append ``shard`` and ``slot`` (gapless from 0 in each shard); shards differ by at most one document.

    Documents are told apart by the key, then by their other columns; rows that
    are equal in all columns share out the places of their cell.  Pass narrow
    rows: they are shuffled once.
    """
    docs = docs.drop("shard", "slot")
    spread = [F.col(f"`{c}`") for c in docs.columns]
    cell = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(CELLS)).cast("int")
    placed = docs.withColumn("_cell", cell)
    counts = {r[0]: r[1] for r in docs.select(cell.alias("cell")).groupBy("cell").count().collect()}  # at most one row per cell
    total = sum(counts.values())
    bounds = [total // shards + (shard < total % shards) for shard in range(shards)]
    plan = docs.sparkSession.createDataFrame(
        list(overflow(counts, bounds)), "_cell int, _from long, _to long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy(F.xxhash64(F.lit(1), f"`{key}`"), *spread)) - 1
    return placed.withColumn("_rank", rank).join(F.broadcast(plan), "_cell").where("_rank >= _from AND _rank < _to").withColumn(
        "slot", F.expr("_slot + _rank - _from")).drop("_cell", "_rank", "_from", "_to", "_slot")
