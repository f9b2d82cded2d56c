"""Exact Jaccard join of word shingle sets, by an R-tree over count vectors.

Two texts link when the share of common shingles is large enough. The join
returns the linked groups, not all pairs, and misses no link:

1. Equal sets are one node, named by a digest, so copies cost nothing further.
2. All shingles are exchanged once, by their hash, to find those that more than
   one node has. A node links only if enough of its shingles are such; most
   texts are done here.
3. Two linked nodes share one of their rarest shingles. Nodes that do form a
   family; a family holds all links of its nodes.
4. Inside a family, shingles are hashed into groups and the counts of each
   group are a node's point. An R-tree over these points finds the nodes whose
   summed coordinate minima, which no overlap can exceed, leave a link
   possible; the survivors are verified with their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.llm.components import connected_components
from twinscope.llm.text import groups, mix, shingle_sets, utf8
from twinscope.session import shared_folder

#: Words in a shingle, and the similarity that links two sets, in hundredths.
WORDS, PERCENT = 5, 75

#: Shingles that one task of the exchange compares.
EXCHANGE = 2_000_000

#: Nodes of a family that one task reads as one side; larger families are compared tile by tile.
TILE = 2048

#: Coordinates of a point, and points in a leaf of the tree.
COORDINATES, LEAF = 64, 32

#: A shingle is sent as its lowest 48 bits; the part of the exchange it is in tells more.
_SENT = 6


def _digests(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each set; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(counts)
    digest = mix((sums[ends] - sums[ends - counts]) + counts.astype(np.uint64)) | np.uint64(1)
    return np.where(counts > 0, digest, np.uint64(0)).view(np.int64)


def shingle_digests(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key``, ``n_shingles`` and ``node`` of each row; ``node`` is the set's digest, null for an empty set."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            sizes, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, last in groups(offsets):
                shingles, counts = shingle_sets(data, offsets[first : last + 1], words)
                sizes.append(counts)
                nodes.append(_digests(shingles, counts))
            size, node = np.concatenate(sizes).astype(np.int64), np.concatenate(nodes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(node, mask=size == 0)], ["key", "n_shingles", "node"]
            )

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(digests, f"key {rows.schema['key'].dataType.simpleString()}, n_shingles long, node long")


def _pack(nodes: np.ndarray, sizes: np.ndarray, counts: np.ndarray, shingles: np.ndarray) -> list[bytes]:
    """Columns of several nodes' shingles as bytes: node, its set size, how many follow here, and those."""
    low = shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT]
    return [nodes.tobytes(), sizes.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), low.tobytes()]


def _unpack(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The packed columns of all rows of a group, one after another."""
    columns = [b"".join(group.column(name).to_pylist()) for name in ("nodes", "sizes", "counts", "shingles")]
    low = np.frombuffer(columns[3], np.uint8).reshape(-1, _SENT)
    shingles = np.zeros((len(low), 8), np.uint8)
    shingles[:, :_SENT] = low
    return (
        np.frombuffer(columns[0], np.int64),
        np.frombuffer(columns[1], np.int32),
        np.frombuffer(columns[2], np.int32),
        shingles.view("<u8").ravel(),
    )


PACKED = "nodes binary, sizes binary, counts binary, shingles binary"


def _exchange(documents: DataFrame, text: str, words: int, parts: int) -> DataFrame:
    """The shingles of all sets, by ``part`` of the hash space; copies within a task are sent once."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nodes, sizes, shingles = (np.concatenate(column) for column in zip(*held, strict=True))
            owner = np.repeat(np.arange(len(nodes)), sizes)
            part = (shingles >> np.uint64(40)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            rows = []
            for number in range(parts):
                mine = order[bounds[number] : bounds[number + 1]]
                if len(mine):
                    counts = np.bincount(owner[mine], minlength=len(nodes))
                    here = counts > 0
                    rows.append([number, *_pack(nodes[here], sizes[here], counts[here], shingles[mine])])
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
                ["part", "nodes", "sizes", "counts", "shingles"],
            )

        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for first, last in groups(offsets):
                shingles, counts = shingle_sets(data, offsets[first : last + 1], words)
                nodes = _digests(shingles, counts)
                new = np.zeros(len(nodes), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node and node not in seen:
                        seen.add(node)
                        new[i] = True
                held.append((nodes[new], counts[new], shingles[np.repeat(new, counts)]))
                size += len(held[-1][2])
                if size >= 2_000_000:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    return documents.select(text).mapInArrow(sent, f"part int, {PACKED}")


def _shared(exchanged: DataFrame, parts: int) -> DataFrame:
    """The shingles that several nodes have, with how many, dealt to ``parts`` by node."""

    def shared(group: pa.Table) -> pa.Table:
        number = group.column("part")[0].as_py()
        nodes, sizes, counts, shingles = _unpack(group)
        owner = np.repeat(np.arange(len(nodes), dtype=np.int32), counts)
        order = np.argsort(shingles, kind="stable")
        ordered, owner = shingles[order], owner[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        run = np.cumsum(new) - 1
        # a node sent by several tasks is still one node
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1
        several = np.zeros(len(first), bool)
        differs = nodes[owner] != nodes[owner[first]][run]
        several[run[differs]] = True
        holders = (last - first + 1)[run]
        keep = several[run]
        out = {name: [] for name in ("home", "node", "size", "shingle", "holders")}
        node, kept = nodes[owner[keep]], ordered[keep]
        size, held = sizes[owner[keep]], holders[keep].astype(np.int32)
        # the part is known to the reader no more, so it goes into the free upper bits
        kept = kept | np.uint64(number % 65_536) << np.uint64(48)
        order = np.lexsort((kept, node))
        node, kept, size, held = node[order], kept[order], size[order], held[order]
        once = np.ones(len(node), bool)
        once[1:] = (node[1:] != node[:-1]) | (kept[1:] != kept[:-1])
        node, kept, size, held = node[once], kept[once], size[once], held[once]
        home = (mix(node.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(home, kind="stable")
        bounds = np.searchsorted(home[order], np.arange(parts + 1))
        for part in range(parts):
            mine = order[bounds[part] : bounds[part + 1]]
            if len(mine):
                out["home"].append(part)
                for name, column in (("node", node), ("size", size), ("shingle", kept), ("holders", held)):
                    out[name].append(column[mine].tobytes())
        return pa.table(
            [pa.array(out["home"], pa.int32()), *(pa.array(out[name], pa.binary()) for name in list(out)[1:])], list(out)
        )

    return exchanged.groupBy("part").applyInArrow(shared, "home int, node binary, size binary, shingle binary, holders binary")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """The nodes that can link at all: their shared shingles, and the rarest of them.

    At most ``size - needed`` shingles of a linked node are missing in its
    partner, so one of its ``size - needed + 1`` rarest is common to both. Those
    that no other node has are the rarest of all.
    """

    def candidates(group: pa.Table) -> pa.Table:
        node, size, shingle, holders = (
            np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
            for name, kind in (("node", np.int64), ("size", np.int32), ("shingle", np.uint64), ("holders", np.int32))
        )
        order = np.lexsort((shingle, holders, node))
        node, size, shingle = node[order], size[order], shingle[order]
        begin = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        end = np.append(begin[1:], len(node))
        out = {"node": [], "size": [], "shingles": [], "rarest": []}
        for a, b in zip(begin.tolist(), end.tolist(), strict=True):
            whole = int(size[a])
            needed = -(-percent * whole // 100)
            if b - a >= needed:
                out["node"].append(int(node[a]))
                out["size"].append(whole)
                out["shingles"].append(np.sort(shingle[a:b]).tobytes())
                rare = whole - needed + 1 - (whole - (b - a))
                out["rarest"].append(shingle[a : a + rare].view(np.int64))
        return pa.table(
            [
                pa.array(out["node"], pa.int64()),
                pa.array(out["size"], pa.int32()),
                pa.array(out["shingles"], pa.binary()),
                pa.array(out["rarest"], pa.list_(pa.int64())),
            ],
            list(out),
        )

    return shared.groupBy("home").applyInArrow(candidates, "node long, size int, shingles binary, rarest array<long>")


def _families(candidates: DataFrame) -> DataFrame:
    """``node`` and ``family``: nodes connected by a common one of their rarest shingles."""
    rarest = candidates.select("node", F.explode("rarest").alias("shingle"))
    first = rarest.groupBy("shingle").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    edges = rarest.join(first, "shingle").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return connected_components(edges.distinct()).withColumnRenamed("component", "family")


class CountTree:
    """An R-tree over the count vectors of shingle sets.

    The points are ordered by size and then along their coordinates and cut into
    leaves; a leaf's box is the largest count of each coordinate and the range
    of sizes.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, order: np.ndarray):
        self.sets, self.sizes = [sets[i] for i in order], sizes[order]
        self.numbers = order
        owner = np.repeat(np.arange(len(order)), [len(s) for s in self.sets])
        held = np.concatenate(self.sets)
        coordinate = (mix(held) % np.uint64(COORDINATES)).astype(np.int64)
        self.points = np.bincount(owner * COORDINATES + coordinate, minlength=len(order) * COORDINATES)
        self.points = self.points.reshape(-1, COORDINATES).astype(np.int32)
        self.begins = np.arange(0, len(order), LEAF)
        self.tops = np.maximum.reduceat(self.points, self.begins)
        self.least = np.minimum.reduceat(self.sizes, self.begins)
        self.most = np.maximum.reduceat(self.sizes, self.begins)

    def leaf(self, number: int) -> slice:
        return slice(number * LEAF, min((number + 1) * LEAF, len(self.sets)))


def _needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap that links sets of these sizes: 100 * o >= percent * (a + b - o)."""
    return -(-percent * (a.astype(np.int64) + b) // (100 + percent))


def _root(parent: list[int], node: int) -> int:
    while parent[node] != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


def join_trees(left: CountTree, right: CountTree, parent: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what ``parent`` has apart, until no link between two of its groups is left."""
    same = left is right
    for i in range(len(left.begins)):
        start = i if same else 0
        # the box of a leaf bounds every overlap with a set in it
        bound = np.minimum(left.tops[i], right.tops[start:]).sum(axis=1)
        needed = _needed(np.maximum(left.least[i], -(-percent * right.least[start:] // 100)), right.least[start:], percent)
        fits = (
            (bound >= needed)
            & (100 * left.most[i].astype(np.int64) >= percent * right.least[start:])
            & (100 * right.most[start:].astype(np.int64) >= percent * left.least[i])
        )
        rows = range(*left.leaf(i).indices(len(left.sets)))
        for j in (np.flatnonzero(fits) + start).tolist():
            columns = np.arange(len(right.sets))[right.leaf(j)]
            groups_j = np.array([_root(parent, int(right.numbers[c])) for c in columns])
            for row in rows:
                own = int(left.numbers[row])
                apart = groups_j != _root(parent, own)
                if not apart.any():
                    continue
                at = columns[apart]
                overlap = np.minimum(left.points[row], right.points[at]).sum(axis=1)
                for column in at[overlap >= _needed(left.sizes[row], right.sizes[at], percent)].tolist():
                    other = int(right.numbers[column])
                    if _root(parent, own) == _root(parent, other):
                        continue
                    common = len(np.intersect1d(left.sets[row], right.sets[column], assume_unique=True))
                    if common >= _needed(left.sizes[row], right.sizes[column], percent):
                        yield own, other
                        parent[_root(parent, own)] = _root(parent, other)
                        groups_j = np.array([_root(parent, int(right.numbers[c])) for c in columns])


def _links(candidates: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all linked nodes of each family."""
    tiles = families.groupBy("family").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high"))
    )
    members = (
        candidates.select("node", "size", "shingles")
        .join(families, "node")
        .join(tiles, "family")
        .withColumn("tile", tile)
        .withColumn("pair", F.explode(pairs))
        .select("family", "pair.low", "pair.high", "tile", "node", "size", "shingles")
    )

    def linked(group: pa.Table) -> pa.Table:
        nodes, sizes, tiles_ = (group.column(name).to_numpy() for name in ("node", "size", "tile"))
        sets = [np.frombuffer(value, np.uint64) for value in group.column("shingles").to_pylist()]
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        parent = list(range(len(nodes)))
        trees = []
        for side in dict.fromkeys((low, high)):
            mine = np.flatnonzero(tiles_ == side)
            if len(mine):
                trees.append(CountTree(sets, sizes, mine[np.lexsort((nodes[mine], sizes[mine]))]))
        found = []
        for tree in trees:  # inside the tiles first: what is linked there needs no test across them
            found += join_trees(tree, tree, parent, percent)
        if len(trees) == 2:
            found += join_trees(trees[0], trees[1], parent, percent)
        a, b = (nodes[[pair[side] for pair in found]] if found else np.zeros(0, np.int64) for side in (0, 1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("family", "low", "high").applyInArrow(linked, "a long, b long")


def link_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Texts link when ``100 * |A and B| >= percent * |A or B|`` for their sets of
    ``words``-word shingles, and ``component_id`` is the smallest key that links
    lead to. Keys can be of any type that has an order. A shorter text has its whole word sequence as its one shingle; a
    null text, or one without words, has none and links with nothing. Repeated
    rows link like any equal texts, a row with a null key links by its text but
    names no component, other columns are not read, and an empty table gives an
    empty one.
    """
    shared_folder(documents.sparkSession)
    sets = shingle_digests(documents, key, text, words).checkpoint()
    parts = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0] // EXCHANGE + 1
    candidates = _candidates(_shared(_exchange(documents, text, words, parts), parts), percent).checkpoint()
    families = _families(candidates).checkpoint()
    components = connected_components(_links(candidates, families, percent))
    groups_ = (
        sets.where("node is not null").groupBy("node").agg(F.min("key").alias("first"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = groups_.groupBy("component").agg(F.min("first").alias("component_id"))
    of_node = groups_.join(smallest, "component").select("node", "component_id")
    return sets.join(of_node, "node", "left").select(
        F.col("key").alias("doc_id"), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )
