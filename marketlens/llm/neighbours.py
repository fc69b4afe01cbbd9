"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search on it.

The graph ties every vector to its nearest known ones.  It starts from cells of vectors next to the
same sampled one and improves in rounds: a vector's neighbours, and those that have it as theirs, are
likely neighbours of each other, so each round joins these groups with their vectors, compares them inside
the tasks and keeps every vector's best.  Groups are dealt to parts of nearby vertices, and a part gets each vector that
its groups name once, however many of them do.

A query walks the graph from its own vertex and from the best of a few thousand entries, half of them drawn at random and
half the longest vectors.  So it also reaches what no edge leads to, such as another group of near copies.  Each step
expands the nearest vertices seen so far, until all that are kept have been.

One more coordinate gives all vectors the same length, so that a larger inner product means nearer; products are summed in double
precision, since those of near copies and of vectors much shorter than the longest differ little.  Equal vectors are one vertex.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

DEGREE = 32
CELL_ROWS = 256
MOST_CELLS = 2048
PART_ROWS = 1 << 14
ENTRIES = 2048
_EDGES = "id bigint, other bigint, score double"
_INTS, _FLOATS = np.int64, np.float64


def usable(vector: str = "embedding") -> Column:
    """True for vectors that aren't null, empty or zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vertices(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per different vector: ``id`` (its smallest), ``vector``, and its ``copies`` smallest ids."""
    same = vectors.filter(usable() & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    first = same.groupBy("vector").agg(F.min("vec_id").alias("id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))
    ids = same.join(first, "vector").select("id", "vec_id").distinct().withColumn("place", place).filter(F.col("place") <= copies)
    return first.join(ids.groupBy("id").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "id").checkpoint()


def _dealt(points: DataFrame, count: int) -> tuple[DataFrame, list[tuple[int, bytes]]]:
    """``vertex``, ``id``, ``code`` and ``cells`` of each point, and the entries as (vertex, code).

    ``code`` is the vector in single precision, the longest having length 1.  ``vertex`` numbers the points, its upper half
    being the part that a point belongs to; ``cells`` are those of the three nearest sampled vectors."""
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = (points.agg(F.max(square).alias("square")).first()["square"] or 1.0) ** 0.5
    wanted = max(1, min(MOST_CELLS, count // CELL_ROWS))
    drawn = points.orderBy(F.xxhash64("id")).limit(wanted).select("vector").collect()
    centres = np.array([r["vector"] for r in drawn]) / longest
    few = min(3, wanted)
    # cells next to each other make a part
    regions = min(wanted, -(-count // PART_ROWS))
    region = _likeness(centres, centres[:regions]).argmax(axis=1)

    def place(batches):
        for batch in batches:
            x = np.array(batch.column(1).to_pylist()) / longest
            near = _likeness(x, centres)
            cells = np.argsort(-near, axis=1, kind="stable")[:, :few]
            codes = [row.tobytes() for row in x.astype(np.float32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(codes, pa.binary()), pa.array(cells.tolist(), pa.list_(pa.int64())), pa.array(region[cells[:, 0]], pa.int64())],
                names=["id", "code", "cells", "region"])

    placed = points.select("id", "vector").mapInArrow(place, "id bigint, code binary, cells array<bigint>, region bigint").checkpoint()
    # one row per region; a crowded one has several parts
    parts = {r["region"]: -(-r["n"] // PART_ROWS) for r in placed.groupBy("region").agg(F.count("*").alias("n")).collect()}
    sizes = [parts.get(i, 0) for i in range(regions)]
    starts = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    start, size = (F.get(F.lit(v).cast("array<bigint>"), F.col("region").cast("int")) for v in (starts, sizes))
    numbered = placed.withColumn("part", start + F.pmod(F.xxhash64("id"), size)).withColumn(
        "place", F.row_number().over(Window.partitionBy("part").orderBy("id"))).select(
        (F.shiftleft("part", 32) + F.col("place")).alias("vertex"), "id", "code", "cells").checkpoint()
    some = numbered.orderBy(F.xxhash64("id", F.lit("entry"))).limit(ENTRIES // 2).select("vertex", "code").collect()
    long = points.orderBy(F.desc(square), "id").limit(ENTRIES // 2).select("id").join(numbered, "id").select("vertex", "code").collect()
    return numbered, sorted({(r["vertex"], bytes(r["code"])) for r in [*some, *long]})


def _vectors(codes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.float32).reshape(len(codes), -1)


def _heights(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 1 - (x.astype(_FLOATS) ** 2).sum(axis=1)))


def _likeness(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Products of vectors brought to length 1 by a further coordinate."""
    return x.astype(_FLOATS) @ y.astype(_FLOATS).T + np.outer(_heights(x), _heights(y))


def _edge_batch(ids: np.ndarray, others: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(scores, pa.float64())], names=["id", "other", "score"])


def _by_key(batches, key: str, finish):
    """Run ``finish`` on the collected columns of each run of rows with one ``key``; rows come sorted by it."""
    at, held = None, []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and keys[start] != at:
                yield from finish(pa.Table.from_batches(held))
                held = []
            at = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield from finish(pa.Table.from_batches(held))


def _first_edges(numbered: DataFrame, degree: int) -> DataFrame:
    """Each vertex's nearest in the cells that it lies in; a crowded cell is dealt to several groups."""
    members = numbered.select("vertex", "code", F.explode("cells").alias("cell"))
    sizes = {r["cell"]: -(-r["n"] // (4 * CELL_ROWS)) for r in members.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    slices = F.get(F.lit([sizes.get(i, 1) for i in range(max(sizes) + 1)]).cast("array<bigint>"), F.col("cell").cast("int"))
    grouped = members.withColumn("group", F.shiftleft("cell", 32) + F.pmod(F.xxhash64("vertex"), slices)).select("group", "vertex", "code")

    def compare(table):
        ids, x = table.column("vertex").to_numpy(), _vectors(table.column("code").to_pylist())
        best = min(degree, len(ids) - 1)
        if best:
            near = _likeness(x, x)
            np.fill_diagonal(near, -np.inf)
            top = np.argpartition(-near, best - 1, axis=1)[:, :best]
            yield _edge_batch(np.repeat(ids, best), ids[top].ravel(), np.take_along_axis(near, top, 1).ravel())

    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(lambda batches: _by_key(batches, "group", compare), _EDGES)


def _best(edges: DataFrame, degree: int) -> DataFrame:
    """Each vertex's ``degree`` best edges; ``new`` is true for those that only comparisons since the last round found."""
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    # sums may differ in their last bits from part to part
    return edges.groupBy("id", "other").agg(F.max("score").alias("score"), F.min("new").alias("new")).withColumn("place", place).filter(F.col("place") <= degree).drop("place")


def _part(vertex: str) -> Column:
    return F.shiftright(vertex, 32)


def _neighbours_of_neighbours(graph: DataFrame, codes: DataFrame, degree: int) -> DataFrame:
    """Edges between vertices that are both next to a third, where they beat the worst edge that a vertex has."""
    # of those that point at a vertex, a random few: a popular one may have very many
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("id", "group")))
    back = graph.select(F.col("other").alias("group"), "id", "new").withColumn("place", place).filter(F.col("place") <= degree // 2).drop("place")
    around = graph.select(F.col("id").alias("group"), F.col("other").alias("id"), "new").unionByName(back).select(
        _part("group").alias("part"), F.lit(True).alias("named"), "group", "id", "new")
    worst = graph.groupBy("id").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(-float("inf")).alias("worst"))
    named = around.select("part", "id").distinct().join(codes.select(F.col("vertex").alias("id"), "code"), "id").join(worst, "id", "left").select(
        "part", F.lit(False).alias("named"), "id", "code", F.coalesce("worst", F.lit(-float("inf"))).alias("worst"))
    rows = named.unionByName(around, allowMissingColumns=True).select("part", "named", "id", "code", "worst", "group", "new")

    def compare(table):
        given = table.column("named").to_numpy()
        vectors, groups = table.filter(pa.array(~given)), table.filter(pa.array(given))
        ids = vectors.column("id").to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], _vectors(vectors.column("code").to_pylist())[order]
        heights, worst = _heights(x), vectors.column("worst").to_numpy()[order]
        group = groups.column("group").to_numpy()
        by_group = np.argsort(group, kind="stable")
        places = np.searchsorted(ids, groups.column("id").to_numpy()[by_group])
        new = groups.column("new").to_numpy()[by_group].astype(bool)
        bounds = [0, *(np.flatnonzero(np.diff(group[by_group])) + 1).tolist(), len(group)]
        found = []
        for start, end in zip(bounds, bounds[1:]):
            fresh = new[start:end]
            if fresh.any():
                rows = places[start:end]
                some = x[rows].astype(_FLOATS)
                near = some @ some.T + np.outer(heights[rows], heights[rows])
                i, j = np.nonzero((near > worst[rows][:, None]) & (fresh[:, None] | fresh) & (rows[:, None] != rows))
                found.append((rows[i], rows[j], near[i, j]))
        if found:
            one, other, near = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((other, -near, one))
            one, other, near = one[order], other[order], near[order]
            keep = np.r_[True, (one[1:] != one[:-1]) | (other[1:] != other[:-1])]
            one, other, near = one[keep], other[keep], near[keep]
            rank = np.arange(len(one)) - np.searchsorted(one, one)
            keep = rank < degree
            yield _edge_batch(ids[one[keep]], ids[other[keep]], near[keep])

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _by_key(batches, "part", compare), _EDGES)


def build_graph(numbered: DataFrame, count: int, degree: int = DEGREE, settled: float = 0.2) -> DataFrame:
    """``id``, ``other`` and ``score`` of each vertex's nearest known vertices.

    Rounds end when one changes no more than the share ``settled`` of all edges; the walk makes up for the rest."""
    graph = _best(_first_edges(numbered, degree).withColumn("new", F.lit(True)), degree).checkpoint()
    while count > 4 * CELL_ROWS and graph.filter("new").count() > settled * count * degree:
        found = _neighbours_of_neighbours(graph, numbered, degree).withColumn("new", F.lit(True))
        graph = _best(graph.withColumn("new", F.lit(False)).unionByName(found), degree).checkpoint()
    return graph.drop("new")


_STATE = "query_id bigint, query binary, ids binary, near binary, done binary, open bigint"


def _state(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"query_id": pa.int64(), "query": pa.binary(), "ids": pa.binary(), "near": pa.binary(), "done": pa.binary(), "open": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, kinds.values())], names=list(kinds))


def walk(numbered: DataFrame, graph: DataFrame, queries: DataFrame, entries: list[tuple[int, bytes]], width: int = 240, starts: int = 16) -> DataFrame:
    """The ``width`` nearest vertices that each query (``query_id``, ``vertex``) finds: ``query_id``, ``vertex`` and ``near``.

    ``vertex`` holds the query's own vector.  Each step sends a query to the parts that hold its open vertices.  There it meets
    the vectors of all their neighbours, and brings back the nearest."""
    doors, door_codes = np.array([v for v, _ in entries]), _vectors([c for _, c in entries]).astype(_FLOATS)
    lists = graph.groupBy("id").agg(F.collect_list("other").alias("others"))
    needed = graph.select(_part("id").alias("part"), "other").distinct().join(numbered.select(F.col("vertex").alias("other"), "code"), "other")
    shelves = needed.select("part", F.lit(0).alias("kind"), F.col("other").alias("id"), F.col("code").alias("data"), F.lit(None).cast("array<bigint>").alias("others")).unionByName(
        lists.select(_part("id").alias("part"), F.lit(1).alias("kind"), "id", F.lit(None).cast("binary").alias("data"), "others")).checkpoint()

    def begin(batches):
        for batch in batches:
            rows = []
            for query_id, vertex, code in zip(*(c.to_pylist() for c in batch.columns)):
                query = np.frombuffer(code, np.float32).astype(_FLOATS)
                near = door_codes @ query
                best = np.argsort(-near, kind="stable")[:starts]
                ids, first = np.unique(np.append(doors[best], vertex), return_index=True)
                rows.append((query_id, code, ids.tobytes(), np.append(near[best], query @ query)[first].tobytes(), bytes(len(ids)), len(ids)))
            yield _state(rows)

    def ask(batches):
        """A row for each part in which a query has open vertices."""
        for batch in batches:
            out = []
            for query_id, query, ids, done in zip(*(batch.column(c).to_pylist() for c in ("query_id", "query", "ids", "done"))):
                todo = np.frombuffer(ids, _INTS)[~np.frombuffer(done, bool)]
                for part in np.unique(todo >> 32):
                    out.append((int(part), 2, query_id, query, todo[todo >> 32 == part].tolist()))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                                             names=["part", "kind", "id", "data", "others"])

    def expand(table):
        kinds = table.column("kind").to_numpy()
        vectors, ways, asked = (table.filter(pa.array(kinds == k)) for k in range(3))
        if not len(asked) or not len(ways):
            return
        ids = vectors.column("id").to_numpy()
        order = np.argsort(ids)
        ids, x = ids[order], _vectors(vectors.column("data").to_pylist())[order]
        at = ways.column("id").to_numpy()
        lists = ways.column("others").combine_chunks()
        ends, others = lists.offsets.to_numpy(), np.searchsorted(ids, lists.values.to_numpy())
        place = {v: i for i, v in enumerate(at.tolist())}
        for batch in asked.select(["id", "data", "others"]).to_batches(max_chunksize=256):
            rows = []
            for query_id, query, todo in zip(*(c.to_pylist() for c in batch.columns)):
                lists_here = [others[ends[i]:ends[i + 1]] for v in todo if (i := place.get(v)) is not None]
                if lists_here:
                    reached = np.unique(np.concatenate(lists_here))
                    near = x[reached].astype(_FLOATS) @ np.frombuffer(query, np.float32).astype(_FLOATS)
                    best = np.argpartition(-near, width)[:width] if len(near) > width else slice(None)
                    rows.append((query_id, None, ids[reached[best]].tobytes(), near[best].tobytes(), None, None))
            yield _state(rows)

    def merge(table):
        """What a query knew and what it reached; the nearest stay, and those not yet expanded are open."""
        query_id, ids, near, done, query = table.column("query_id")[0].as_py(), [], [], [], None
        for own, i, n, d in zip(*(table.column(c).to_pylist() for c in ("query", "ids", "near", "done"))):
            ids.append(np.frombuffer(i, _INTS))
            near.append(np.frombuffer(n))
            # what was open before has been expanded by now
            done.append(np.zeros(len(ids[-1]), bool) if own is None else np.ones(len(ids[-1]), bool))
            query = own or query
        ids, near, done = (np.concatenate(c) for c in (ids, near, done))
        order = np.lexsort((~done, ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
        order = order[np.lexsort((ids[order], -near[order]))][:width]
        yield _state([(query_id, query, ids[order].tobytes(), near[order].tobytes(), done[order].tobytes(), int((~done[order]).sum()))])

    state = queries.join(numbered.select("vertex", "code"), "vertex").select("query_id", "vertex", "code").mapInArrow(begin, _STATE).checkpoint()
    while not state.filter("open > 0").isEmpty():
        asked = state.filter("open > 0").mapInArrow(ask, "part bigint, kind int, id bigint, data binary, others array<bigint>")
        reached = shelves.unionByName(asked).repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _by_key(batches, "part", expand), _STATE)
        state = state.unionByName(reached).repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
            lambda batches: _by_key(batches, "query_id", merge), _STATE).checkpoint()

    def flat(batches):
        for batch in batches:
            for query_id, ids, near in zip(*(batch.column(c).to_pylist() for c in ("query_id", "ids", "near"))):
                ids = np.frombuffer(ids, _INTS)
                yield _edge_batch(np.full(len(ids), query_id), ids, np.frombuffer(near))

    return state.mapInArrow(flat, _EDGES).select(F.col("id").alias("query_id"), F.col("other").alias("vertex"), F.col("score").alias("near"))


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` selects, all rows being indexed: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Nearness is the inner product, ties go to the
    smaller ``vec_id``.  Vectors that are null, zero or not finite take no part.
    """
    checkpoint_dir(vectors.sparkSession)
    points = vertices(vectors, k + 1)
    count = points.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    numbered, entries = _dealt(points, count)
    vector = vectors.filter(queries & usable()).select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("own"))
    asked = vector.join(points.select(F.col("vector").alias("own"), "id"), "own").join(numbered.select("id", "vertex"), "id").select("query_id", "vertex").distinct()
    seen = walk(numbered, build_graph(numbered, count), asked, entries)
    # single precision decides which vectors are compared in full, so there are more of them than asked for
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("near"), "vertex"))
    close = seen.withColumn("place", place).filter(F.col("place") <= 2 * k + 20).join(numbered.select("vertex", "id"), "vertex").select("query_id", "id")
    product = F.aggregate(F.zip_with("own", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    scored = close.join(vector, "query_id").join(points, "id").select("query_id", product.alias("score"), F.explode("ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.filter("vec_id != query_id").withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
