"""Near-duplicate vectors by product quantisation.

1. Vectors are dealt to coarse lists, each with a centre. What a vector lacks to
   its centre is cut into subspaces and coded by the nearest entry of a small
   codebook for each. Centres and codebooks are fitted on a bounded sample;
   every vector is indexed.
2. Every vector probes the lists that can hold a near one: those whose border is
   no further away than a near vector lies in an unlucky direction.
3. Inside a list, the distance from a vector to a code is the sum of one table
   entry for each subspace. A code's own error is known, so the sum tells which
   vectors can't be near; the cosine of the others is computed exactly.

Neighbouring lists lie on a shelf, and each shelf is compared with one tile of
probing vectors at a time, so no task gathers more than a bounded number of
vectors however many are alike. A task returns how many vectors each one is
linked to, and only as many links as connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.llm.components import connected_components
from twinscope.session import shared_folder

#: Vectors, and numbers in them, from which centres and codebooks are learned at most.
SAMPLE, SAMPLE_NUMBERS = 20_000, 1 << 25

#: Vectors in a list on average, on a shelf and in a tile.
LIST, SHELF, TILE = 512, 16_384, 65_536

#: Subspaces, and entries of the codebook of each.
SUBSPACES, CODES = 8, 256

#: Standard deviations by which a near vector may lie towards a border in a random direction.
REACH = 4

#: Vectors that look their distances up at once, and pairs whose cosines are computed at once.
LOOKUPS, PAIRS = 1024, 100_000


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _centres(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means, starting from the first points."""
    centres = points[:count].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        order = np.argsort(own, kind="stable")
        some, begins = np.unique(own[order], return_index=True)
        centres[some] = np.add.reduceat(points[order], begins) / np.diff(np.append(begins, len(points)))[:, None]
    return centres


@dataclass(frozen=True)
class Codebook:
    """Centres of the lists, and the codes of each subspace for what remains."""

    centres: np.ndarray
    codes: list[np.ndarray]
    cuts: list[int]
    distance: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, least: float) -> Codebook:
        centres = _centres(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int).tolist()
        codes = [_centres(rest[:, a:b], min(CODES, len(rest))) for a, b in zip(cuts, cuts[1:])]
        return cls(centres, codes, cuts, float(np.sqrt(max(2 - 2 * least, 0))))

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list and codes of unit vectors, and the product with its code that a near vector has at least."""
        own = _nearest(points, self.centres)
        rest = points - self.centres[own]
        code = np.stack([_nearest(rest[:, a:b], c) for a, b, c in zip(self.cuts, self.cuts[1:], self.codes)], axis=1)
        coded = self.centres[own] + np.concatenate([c[code[:, i]] for i, c in enumerate(self.codes)], axis=1)
        error = np.sqrt(((points - coded) ** 2).sum(axis=1))
        # a near vector is within `distance` of the vector, so within `distance + error` of its code
        needed = (1 + (coded**2).sum(axis=1) - (self.distance + error) ** 2) / 2
        return own, code.astype(np.uint8), needed - 1e-5

    def probed(self, points: np.ndarray) -> np.ndarray:
        """Which lists each vector has to look into."""
        away = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        own = away.argmin(axis=1)
        apart = np.sqrt(((self.centres[:, None] - self.centres[None]) ** 2).sum(axis=2)) if len(self.centres) <= 256 else None
        between = apart[own] if apart is not None else np.sqrt(
            np.maximum((self.centres[own] ** 2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * self.centres[own] @ self.centres.T, 0)
        )
        border = (away - away[np.arange(len(points)), own][:, None]) / 2
        return border <= between * REACH * self.distance / np.sqrt(points.shape[1])

    def tables(self, points: np.ndarray) -> list[np.ndarray]:
        """For each subspace, the product of every code with every vector."""
        return [(c @ points[:, a:b].T).astype(np.float32) for a, b, c in zip(self.cuts, self.cuts[1:], self.codes)]


def _unit(column: pa.Array) -> np.ndarray:
    """Packed vectors of equal length as rows of a table."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length one, as bytes."""
    for batch in batches:
        units = []
        for vector in batch.column(2).to_pylist():
            vector = np.array(vector, np.float64)
            vector /= np.abs(vector).max()
            units.append((vector / np.sqrt(vector @ vector)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())], ["node", "copies", "unit"])


def _shelves(sizes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shelf of each list and how many it fills; small neighbouring lists share one."""
    middle = centres - centres.mean(axis=0)
    along = middle @ np.linalg.svd(middle, full_matrices=False)[2][0]
    first, filled, shelf, room = np.zeros(len(sizes), int), np.ones(len(sizes), int), -1, 0
    for number in np.argsort(along, kind="stable").tolist():
        size = int(sizes[number])
        if size > room:
            shelf, room = shelf + 1, SHELF
        first[number], filled[number] = shelf, max(1, -(-size // SHELF))
        shelf, room = shelf + int(filled[number]) - 1, room - size if filled[number] == 1 else 0
    return first, filled


def _joined(group: list[int], links: np.ndarray) -> Iterator[tuple[int, int]]:
    """The links that connect what ``group`` has apart; ``group`` names a member of each one's group."""

    def root(node: int) -> int:
        while group[node] != node:
            group[node] = group[group[node]]
            node = group[node]
        return node

    for a, b in links.tolist():
        a, b = root(a), root(b)
        if a != b:
            group[max(a, b)] = min(a, b)
            yield a, b


def _compare(probing: pa.Table, members: pa.Table, book: Codebook, least: float) -> pa.Table:
    """For each probing vector its number of links to the members, and links that connect all linked ones."""
    order = np.argsort(members.column("list").to_numpy(), kind="stable")
    members = members.take(pa.array(order))
    lists, begins = np.unique(members.column("list").to_numpy(), return_index=True)
    ends = np.append(begins[1:], len(members))
    ours, theirs = _unit(probing.column("unit")), _unit(members.column("unit"))
    code = np.frombuffer(b"".join(members.column("code").to_pylist()), np.uint8).reshape(len(members), -1)
    needed = members.column("needed").to_numpy().astype(np.float32)
    copies = members.column("copies").to_numpy()
    nodes, numbers = np.unique(np.concatenate([probing.column("node").to_numpy(), members.column("node").to_numpy()]), return_inverse=True)
    own, other = numbers[: len(ours)], numbers[len(ours) :]
    links, group, found = np.zeros(len(ours), np.int64), list(range(len(nodes))), []
    near_first = np.argsort(_nearest(ours, book.centres), kind="stable")
    for at in range(0, len(ours), LOOKUPS):
        mine = near_first[at : at + LOOKUPS]
        tables, probed = book.tables(ours[mine]), book.probed(ours[mine])[:, lists].any(axis=0)
        to_centre = (book.centres[lists] @ ours[mine].T).astype(np.float32)
        for number in np.flatnonzero(probed).tolist():
            for begin in range(int(begins[number]), int(ends[number]), LIST * 4):
                rows = slice(begin, min(begin + LIST * 4, int(ends[number])))
                product = np.repeat(to_centre[number][None], rows.stop - begin, axis=0)
                for subspace, table in enumerate(tables):
                    product += table[code[rows, subspace]]
                member, query = np.nonzero(product >= needed[rows, None])
                member, query = member + begin, mine[query]
                for some in range(0, len(member), PAIRS):
                    m, q = member[some : some + PAIRS], query[some : some + PAIRS]
                    near = (np.einsum("ij,ij->i", ours[q], theirs[m]) >= least) & (own[q] != other[m])
                    m, q = m[near], q[near]
                    np.add.at(links, q, copies[m])
                    roots = np.array(group)
                    apart = roots[own[q]] != roots[other[m]]
                    found += _joined(group, np.stack([own[q][apart], other[m][apart]], axis=1))
    some = np.flatnonzero(links)
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "a": pa.array(np.concatenate([nodes[own[some]], nodes[a]])),
            "b": pa.array(np.concatenate([nodes[own[some]], nodes[b]])),
            "links": pa.array(np.concatenate([links[some], np.zeros(len(a), np.int64)])),
        }
    )


def _links(nodes: DataFrame, least: float) -> DataFrame | None:
    """Links between vectors of one length: ``a``, ``b``, and ``links``, how many vectors ``a`` is linked to (0: see another row)."""
    count, numbers = nodes.agg(F.count("*"), F.max(F.octet_length("unit") / 8)).first()
    most = int(min(SAMPLE, SAMPLE_NUMBERS // numbers + 1))
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(count)) < most).select("node", "unit").limit(2 * most)
    sample = np.stack([np.frombuffer(row.unit, np.float64) for row in sorted(drawn.collect() or nodes.select("node", "unit").head(1))])
    book = Codebook.fit(sample, int(np.clip(count // LIST, 1, max(1, len(sample) // 16))), least)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, code, needed = book.encode(_unit(batch.column(2)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(own, pa.int32()), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(needed)],
                    ["node", "copies", "unit", "list", "code", "needed"],
                )

    columns = "node long, copies long, unit binary, list int, code binary, needed double"
    coded = nodes.select("node", "copies", "unit").mapInArrow(encoded, columns).checkpoint()
    sizes = np.zeros(len(book.centres), int)
    for row in coded.groupBy("list").count().collect():
        sizes[row[0]] = row[1]
    first, filled = _shelves(sizes, book.centres)
    reached = np.zeros((len(sizes), int((first + filled).max())), np.float32)
    for number in range(len(sizes)):
        reached[number, first[number] : first[number] + filled[number]] = 1

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, shelf = np.nonzero(book.probed(_unit(batch.column(1))).astype(np.float32) @ reached)
                yield pa.RecordBatch.from_arrays([pa.array(shelf, pa.int32()), *(c.take(pa.array(row)) for c in batch.columns)], ["shelf", "node", "unit"])

    asking = coded.select("node", "unit").mapInArrow(probing, "shelf int, node long, unit binary")
    tiles = {row[0]: -(-row[1] // TILE) for row in asking.groupBy("shelf").count().collect()}
    tile_count = F.element_at(F.lit([tiles.get(shelf, 1) for shelf in range(reached.shape[1])]), F.col("shelf") + 1)
    place = F.pmod(F.xxhash64("node", F.lit(1)), F.element_at(F.lit(filled.tolist()), F.col("list") + 1)).cast("int")
    members = coded.withColumn("shelf", F.element_at(F.lit(first.tolist()), F.col("list") + 1) + place)
    members = members.withColumn("tile", F.explode(F.sequence(F.lit(0), tile_count - 1)))
    asking = asking.withColumn("tile", F.pmod(F.xxhash64("node", F.lit(2)), tile_count).cast("int"))

    def linked(group: pa.Table) -> pa.Table:
        member = group.column("list").is_valid()
        return _compare(group.filter(pc.invert(member)), group.filter(member), book, least)

    both = members.unionByName(asking, allowMissingColumns=True)
    return both.groupBy("shelf", "tile").applyInArrow(linked, "a long, b long, links long")


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of each row.

    Two rows link when the cosine of their vectors is at least ``least``, in
    double precision. ``component_id`` is the smallest key that links lead to,
    and ``kept`` marks the one row of each component that has this key. Equal
    vectors are compared once and count as often as they occur. Vectors that
    are null, empty or zero, or hold nulls, NaN or infinities, link with
    nothing, and so do vectors of different lengths. A row with a null key
    links but names no component. Other columns are not read, and an empty
    table gives an empty one.

    Cosines are exact. A link can be missed only where a near vector lies
    behind the border of a list further than ``REACH`` deviations.
    """
    shared_folder(vectors.sparkSession)
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.xxhash64(F.transform(numbers, lambda x: x + 0.0))).alias("node"), numbers.alias("vector"))
    alike = rows.where("node is not null").groupBy("node")
    nodes = alike.agg(F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    nodes = nodes.mapInArrow(_packed, "node long, copies long, unit binary").checkpoint()
    found = None
    for (length,) in nodes.select(F.octet_length("unit")).distinct().collect():
        links = _links(nodes.where(F.octet_length("unit") == length), least)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("links = 0").select("a", "b")).checkpoint()
    of_node = (
        alike.agg(F.min("key").alias("first"), F.count("*").alias("copies"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = of_node.groupBy("component").agg(F.min("first").alias("component_id"))
    of_node = of_node.join(smallest, "component").join(counts, "node", "left")
    of_node = of_node.select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "key")
    return rows.drop("vector").join(of_node, "node", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
    )
