"""Exact top-k search by inner product: an M-tree whose pages are rows of a Spark table.

One more coordinate gives all indexed vectors the same length, so the largest inner product belongs
to the smallest distance, and distances obey the triangle inequality.  The tree has three levels:

* up to ``MOST_ROOTS`` routing vectors at the top, whose covering radii are small enough to send to every task;
* trees of about ``TREE_ROWS`` vectors next to one of them; a crowded one has several trees;
* pages of about ``PAGE_ROWS`` vectors, each with its routing vector, its covering radius, the distance from
  there to the tree's own routing vector, and every member's distance from the page's.

A query first searches the tree that it belongs to.  Its k-th best product there bounds the distance
within which anything better must lie, and only trees that reach into it are visited.  In a tree, pages are opened nearest
first until none can hold a better vector, and stored distances rule out pages and members before
any product is computed.  Results are exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

MOST_ROOTS = 1024
TREE_ROWS = 4096
PAGE_ROWS = 256
_NONE = -(1 << 63)
_FOUND = "query_id bigint, vec_id bigint, score bigint"
# pages come first in a tree's partition, then the queries that visit it
_VISIT = ("tree bigint, asks boolean, id bigint, vector binary, least bigint, "
          "to_root double, radius double, ids binary, members binary, distances binary")


def usable(vector: str) -> Column:
    """True for vectors that aren't null and hold finite numbers only; zero and empty vectors are usable."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


class Space:
    """Vectors of whole numbers, all brought to one length by a further coordinate."""

    def __init__(self, dimensions: int, longest: float):
        self.dimensions, self.square = dimensions, longest
        self.slack = 1e-6 * longest ** 0.5 + 1e-9  # more than the rounding of any distance
        # products are exact in double precision up to 2^53; beyond, Python's own integers are
        self.kind = np.float64 if longest < 2 ** 53 else object

    def matrix(self, vectors: list) -> np.ndarray:
        """One row for each vector; places that a shorter one lacks hold 0."""
        out = np.zeros((len(vectors), self.dimensions))
        for row, vector in zip(out, vectors):
            row[:len(vector)] = vector
        return out

    def rows(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed).reshape(-1, self.dimensions)

    def height(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, self.square - (x * x).sum(axis=-1)))

    def between(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Distances of indexed vectors from each other, a row for each of ``x``."""
        return np.sqrt(np.maximum(0.0, 2 * (self.square - x @ y.T - np.outer(self.height(x), self.height(y)))))

    def from_query(self, query: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Distances of a query, whose further coordinate is 0, from indexed vectors with these products."""
        return np.sqrt(np.maximum(0.0, query @ query + self.square - 2 * products))

    def products(self, x: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.kind is object:
            exact = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in x]
            return np.array([max(_NONE + 1, min(p, -_NONE - 1)) for p in exact])
        return (x @ query).astype(np.int64)


def _pages(space: Space, tree: int, root: np.ndarray, ids: np.ndarray, x: np.ndarray) -> list[tuple]:
    """The vectors of one tree dealt to pages, each around one of them."""
    count = -(-len(ids) // PAGE_ROWS)
    routers = x[np.random.default_rng(tree).choice(len(ids), count, replace=False)]
    distance = space.between(x, routers)
    nearest = distance.argmin(axis=1)
    pages = []
    for k in range(count):
        members = np.flatnonzero(nearest == k)
        members = members[np.argsort(distance[members, k], kind="stable")]
        for at in range(0, len(members), PAGE_ROWS):  # a crowded page becomes several, from the inside out
            part = members[at:at + PAGE_ROWS]
            far = distance[part, k]
            pages.append((tree, False, None, routers[k].tobytes(), None, float(space.between(routers[k:k + 1], root[None])[0, 0]),
                          float(far[-1]), ids[part].tobytes(), x[part].tobytes(), far.tobytes()))
    return pages


def search_pages(space: Space, pages: dict, root: np.ndarray, query_id: int, query: np.ndarray, least: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (product, id) of a tree's pages that reach ``least``; ties go to the smaller id."""
    best: list[tuple[int, int]] = []  # a heap; the worst comes first

    def reach() -> float:
        """No better vector is farther from the query than this."""
        bound = max(least, best[0][0]) if len(best) == k else least
        return np.inf if bound == _NONE else float(space.from_query(query, np.array(float(bound)))) + space.slack

    to_root = space.from_query(query, np.array(float(root @ query)))
    open_pages = np.flatnonzero(np.abs(to_root - pages["to_root"]) - pages["radius"] <= reach())
    distance = space.from_query(query, pages["vector"][open_pages] @ query)
    for nearest, page, away in sorted(zip(distance - pages["radius"][open_pages], open_pages, distance)):
        within = reach()
        if nearest > within:
            break
        ids, members, from_router = pages["members"][page]
        maybe = np.flatnonzero(np.abs(away - from_router) <= within)
        scores = space.products(members[maybe], query)
        worst = max(least, best[0][0]) if len(best) == k else least
        for i in np.flatnonzero(scores >= worst):
            if ids[maybe[i]] != query_id:
                entry = (int(scores[i]), -int(ids[maybe[i]]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
    return [(score, -i) for score, i in best]


def top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other rows for each row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns don't matter.  The score
    is the inner product, and ties go to the smaller ``vec_id``.  Rows without an id, and vectors that are null or hold
    null or non-finite numbers, take no part; where lengths differ, missing numbers count as 0.  Repeated rows count once;
    where one id has several vectors, its best score counts.  An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.filter(usable("vector") & F.col("vec_id").isNotNull()).select("vec_id", F.col("vector").cast("array<double>").alias("vector"), queries.alias("asks"))
    # of equal vectors only the k + 1 smallest ids can be in a result
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = rows.withColumn("place", place).filter(F.col("place") <= k + 1).select("vec_id", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dimensions"), F.max(square).alias("longest")).first()
    if not size["n"]:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    space = Space(size["dimensions"], size["longest"])
    wanted = min(MOST_ROOTS, -(-size["n"] // TREE_ROWS))
    roots = space.matrix([r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vector").limit(wanted).select("vector").collect()])

    def place_near(batches):
        for batch in batches:
            x = space.matrix(batch.column(1).to_pylist())
            distance = space.between(x, roots)
            nearest = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in x], pa.binary()), pa.array(nearest, pa.int64()),
                 pa.array(distance[np.arange(len(x)), nearest], pa.float64())], names=["id", "vector", "root", "away"])

    placed = points.mapInArrow(place_near, "id bigint, vector binary, root bigint, away double").checkpoint()
    # one row for each routing vector
    cells = {r["root"]: (r["n"], r["radius"]) for r in placed.groupBy("root").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    trees = [-(-cells.get(i, (0, 0))[0] // TREE_ROWS) for i in range(len(roots))]
    radii = np.array([cells.get(i, (0, 0.0))[1] for i in range(len(roots))])
    first = np.concatenate([[0], np.cumsum(trees)]).tolist()
    root_of = np.repeat(np.arange(len(roots)), trees)

    def plant(batches):
        at, ids, x = None, [], []
        for batch in batches:
            for tree, i, vector in zip(*(batch.column(c).to_pylist() for c in ("tree", "id", "vector"))):
                if tree != at:
                    if ids:
                        yield _visits(_pages(space, at, roots[root_of[at]], np.array(ids), space.rows(b"".join(x))))
                    at, ids, x = tree, [], []
                ids.append(i)
                x.append(vector)
        if ids:
            yield _visits(_pages(space, at, roots[root_of[at]], np.array(ids), space.rows(b"".join(x))))

    def tree_of(root: Column) -> Column:
        """One of the trees around a routing vector, by the row's id."""
        start, count = (F.get(F.lit(values).cast("array<bigint>"), root.cast("int")) for values in (first, trees))
        return start + F.pmod(F.xxhash64("id"), count)

    pages = placed.withColumn("tree", tree_of(F.col("root"))).select("tree", "id", "vector").repartition("tree").sortWithinPartitions(
        "tree").mapInArrow(plant, _VISIT).checkpoint()

    def visit(batches):
        at, pages_here, tree = None, [], None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["tree"] != at:
                    at, pages_here, tree = row["tree"], [], None
                if not row["asks"]:
                    pages_here.append(row)
                    continue
                if tree is None:
                    tree = {
                        "to_root": np.array([p["to_root"] for p in pages_here]), "radius": np.array([p["radius"] for p in pages_here]),
                        "vector": space.rows(b"".join(p["vector"] for p in pages_here)),
                        "members": [(np.frombuffer(p["ids"], np.int64), space.rows(p["members"]), np.frombuffer(p["distances"])) for p in pages_here]}
                    pages_here = []
                query = np.frombuffer(row["vector"])
                found += [(row["id"], i, score) for score, i in search_pages(space, tree, roots[root_of[at]], row["id"], query, row["least"], k)]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def visited(asked: DataFrame) -> DataFrame:
        """What the trees named in ``asked`` hold for its queries."""
        asks = asked.select("tree", F.lit(True).alias("asks"), "id", "vector", "least")
        return pages.unionByName(asks, allowMissingColumns=True).repartition("tree").sortWithinPartitions("tree", "asks").mapInArrow(visit, _FOUND)

    def other_trees(batches):
        """Each query with every tree but its first that may hold something as good as ``least``."""
        for batch in batches:
            out = []
            for i, vector, home, least in zip(*(batch.column(c).to_pylist() for c in ("id", "vector", "tree", "least"))):
                query = np.frombuffer(vector)
                within = np.inf if least == _NONE else space.from_query(query, np.array(float(least))) + space.slack
                near = space.from_query(query, roots @ query) - radii <= within
                out += [(int(t), i, vector, least) for t in np.flatnonzero(near[root_of]) if t != home]
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                                             names=["tree", "id", "vector", "least"])

    asked = rows.filter("asks").select("vec_id", "vector").distinct().mapInArrow(place_near, "id bigint, vector binary, root bigint, away double").select(
        tree_of(F.col("root")).alias("tree"), "id", "vector", F.lit(_NONE).alias("least")).checkpoint()
    at_home = visited(asked).checkpoint()
    reached = at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
    bounded = asked.drop("least").join(reached, asked["id"] == reached["query_id"], "left").select(
        "id", "vector", "tree", F.when(F.col("n") == k, F.col("worst")).otherwise(_NONE).alias("least"))
    elsewhere = visited(bounded.mapInArrow(other_trees, "tree bigint, id bigint, vector binary, least bigint"))
    scored = at_home.unionByName(elsewhere).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _visits(pages: list[tuple]) -> pa.RecordBatch:
    kinds = {"tree": pa.int64(), "asks": pa.bool_(), "id": pa.int64(), "vector": pa.binary(), "least": pa.int64(), "to_root": pa.float64(),
             "radius": pa.float64(), "ids": pa.binary(), "members": pa.binary(), "distances": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pages), kinds.values())], names=list(kinds))
