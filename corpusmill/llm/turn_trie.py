"""The trie of conversation prefixes: which conversations begin with the same turns, and how many characters they share.

Conversations are byte strings of fixed-width turn ids, which sort and compare
like the turns themselves.  They start in one container below the root.  A
container that holds too many turns is burst: the turns that all its
conversations share move into trie heads, and what follows is dealt to new
containers by the next turn id.  Every remaining container is a whole subtree
that fits one task, which sorts it and sweeps it into nodes; the few heads are
summed up from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from corpusmill.llm.common import saved, ship_package

CONTAINER_TURNS = 10_000  # turns above which a container is burst
WIDTH = 20  # bytes of a turn id: a 16-byte digest and the length of the text
BATCH = 20_000  # nodes handed on at once
IDS = 10  # conversation ids with equal higher bits are joined before they are hashed, up to 2**IDS at a time

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, top binary, whole boolean"
EMPTY = hashlib.sha256().hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``path`` and up to 2**IDS ids of equal conversations per row, in ascending order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", turn.alias("id")).alias("at"))
    paths = rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("at")), lambda t: t["id"]), "")).alias("path"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(paths.select("conv_id"), "conv_id", "left_anti")
        paths = paths.union(silent.select("conv_id", F.lit(b"").alias("path")))
    cell = F.shiftright("conv_id", IDS).alias("cell")
    return paths.groupBy("path", cell).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))


def _containers(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with their ``container``: the path of its top node; ``whole`` is false for what ends at a trie head."""
    open_, done = rows.withColumn("container", F.lit(b"")).withColumn("whole", F.lit(True)), None
    turns = F.octet_length("path") / WIDTH
    block = lambda c, i: F.substring(c, i * WIDTH + 1, F.lit(WIDTH))
    # Of sorted paths, all share what the first and the last one share.
    steps = F.sequence(F.lit(0), F.floor(F.least(F.octet_length("low"), F.octet_length("high")) / WIDTH).cast("int"))
    shared = F.array_min(F.filter(steps, lambda i: (F.octet_length(block(F.col("low"), i)) == 0) | (block(F.col("low"), i) != block(F.col("high"), i))))
    while True:
        open_ = saved(open_, "trie-containers")
        sizes = open_.groupBy("container").agg(F.sum(turns).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"))
        burst = saved(sizes.where((F.col("turns") > most) & (F.col("low") != F.col("high"))).select("container", (shared * WIDTH).alias("shared")), "trie-heads")
        if burst.isEmpty():
            return open_ if done is None else done.union(open_)
        kept = open_.join(burst, "container", "left_anti").select(open_.columns)
        done = kept if done is None else done.union(kept)
        open_ = open_.join(burst, "container").withColumn("container", F.substring("path", F.lit(1), F.col("shared") + WIDTH)).withColumn(
            "whole", F.octet_length("path") > F.col("shared")).select(rows.columns + ["container", "whole"])


@dataclass(slots=True)
class _Node:
    depth: int
    above: _Node | None
    chars: int  # of the last turn
    conv_id: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None  # running digest of the ids that end here

    def take(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs


class _Subtree:
    """The nodes of one container, filled from its paths in order: a node is closed when a path leaves it."""

    def __init__(self, top: bytes, whole: bool):
        self.top, self.whole, self.last = top, whole, top
        self.nodes: list[_Node] = []
        self.open: list[_Node] = []
        self.grow(top, len(top))

    def grow(self, path: bytes, end: int) -> None:
        node = _Node(end // WIDTH, self.open[-1] if self.open else None, int.from_bytes(path[max(0, end - 4):end]))
        self.nodes.append(node)
        self.open.append(node)

    def close(self) -> None:
        node = self.open.pop()
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.chars
        if node.above:
            node.above.take(node.conv_id, node.convs)
            node.above.children += 1
            node.above.leaves += node.leaves
            node.above.saved += node.saved

    def add(self, path: bytes, ids: list[int]) -> None:
        if path != self.last:
            at = len(self.top)
            while at < len(self.last) and self.last[at:at + WIDTH] == path[at:at + WIDTH]:
                at += WIDTH
            while self.open[-1].depth > at // WIDTH:
                self.close()
            for end in range(at + WIDTH, len(path) + 1, WIDTH):
                self.grow(path, end)
            self.last = path
        node, text = self.open[-1], ",".join(map(str, ids)).encode()
        if node.ends:
            node.ends.update(b"," + text)
        else:
            node.ends = hashlib.sha256(text)
        node.take(ids[0], len(ids))

    def rows(self) -> Iterator[tuple]:
        while self.open:
            self.close()
        for n in self.nodes:
            yield (n.conv_id, n.depth, n.above and n.above.conv_id, n.convs, n.children, n.leaves, n.saved,
                   n.ends.hexdigest() if n.ends else EMPTY, None if n.above else self.top, self.whole)


def _sweep(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, out = None, []
        for batch in batches:
            for container, whole, path, ids in zip(*(batch.column(c).to_pylist() for c in ("container", "whole", "path", "ids"))):
                if tree is None or (tree.top, tree.whole) != (container, whole):
                    out += tree.rows() if tree else ()
                    tree = _Subtree(container, whole)
                    if len(out) > BATCH:
                        yield made(out)
                        out = []
                tree.add(path, ids)
        out += tree.rows() if tree else ()
        if out:
            yield made(out)

    return sweep


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, the root (no turns) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are read
    in ascending ``turn``, null first, equal ones by their content; a null role
    or text is empty, and a repeated row is a turn said twice.  Rows without a
    ``conv_id`` are left out.  ``conversations`` may name more ``conv_id``
    values, which have no turns and end at the root.  An empty table gives no
    nodes.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id``
    that of the beginning one turn shorter, ``n_convs`` counts conversations
    and ``n_children`` the ways to go on.  ``n_leaves`` counts the longest
    beginnings below, and ``saved_tokens`` the characters that a model which
    keeps shared beginnings need not read again, both for the whole subtree.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas,
    of the conversations that end here.
    """
    ship_package(turns.sparkSession)
    rows = _containers(_paths(turns, conversations), container_turns)
    swept = rows.repartition("container").sortWithinPartitions("container", "whole", "path", "cell").select("container", "whole", "path", "ids").mapInArrow(_sweep(to_arrow_schema(T.StructType.fromDDL(NODE))), NODE)
    nodes = saved(swept, "trie-nodes")
    above = lambda path: F.when(F.octet_length(path) > 0, F.substring(path, F.lit(1), F.octet_length(path) - WIDTH))
    prefixes = lambda path: F.transform(F.sequence(F.lit(0), (F.octet_length(path) / WIDTH).cast("int")), lambda i: F.substring(path, F.lit(1), i * WIDTH))

    # Heads: every beginning above the top of a container, and those at which conversations end.
    tops = nodes.where("top IS NOT NULL")
    below = tops.select("*", F.explode(prefixes(F.col("top"))).alias("head")).where("head != top OR NOT whole")
    heads = below.groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum(F.when(F.col("whole"), F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
        F.sum(F.when(F.col("whole"), F.col("saved_tokens")).otherwise(0)).alias("saved"), F.max(F.when(F.col("head") == F.col("top"), F.col("ends_sha256"))).alias("ends"))
    length = F.coalesce(F.conv(F.hex(F.substring("head", -4, 4)), 16, 10).cast("long"), F.lit(0))
    heads = saved(heads.withColumn("own", (F.col("n_convs") - 1) * F.when(F.octet_length("head") > 0, length).otherwise(0)), "trie-heads")
    own = heads.select("own", F.explode(prefixes(F.col("head"))).alias("head")).groupBy("head").agg(F.sum("own").alias("own"))
    children = heads.select(above(F.col("head")).alias("head")).union(tops.where("whole").select(above(F.col("top")))).groupBy("head").agg(F.count("*").alias("n_children"))
    named = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = heads.drop("own").join(own, "head").join(children, "head").withColumn("parent", above(F.col("head"))).join(named, "parent", "left").select(
        "conv_id", (F.octet_length("head") / WIDTH).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(EMPTY)).alias("ends_sha256"))
    hung = tops.where("whole").drop("parent_conv_id").withColumn("parent", above(F.col("top"))).join(named, "parent", "left")
    return nodes.where("top IS NULL").select(upper.columns).union(hung.select(upper.columns)).union(upper)
