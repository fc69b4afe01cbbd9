"""Exact order statistics without a global sort in one task.

Quantile scores need the element at a few known positions of a sorted column
(for example the customer at position ``floor(k(n-1)/q)`` when customers are
sorted by ``(frequency, customer_id)``).  An unpartitioned window would sort the
whole table in one task, so instead:

1. range-partition the rows on the sort columns and sort within each partition;
2. tag each row with ``monotonically_increasing_id`` (partition index in the high
   bits, position within the partition in the low 33 bits);
3. materialise that table with ``checkpoint`` - range bounds are sampled, so a
   recomputation could move rows between partitions and the positions must all
   refer to one materialisation;
4. count rows per partition (one small row per partition) to get each
   partition's global offset, and read back only the rows at the wanted
   positions.

Only per-partition counts, per-group first positions and the selected rows reach
the driver, all bounded by the partition count, the group count and the number
of positions asked for.  Because the sort includes a unique key, a value shared
by a third of all rows is still spread over many partitions.

``value_order_statistics`` handles the common special case of a low-cardinality
integer value (days of recency) with a histogram instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def _group_key(row, group_cols: Sequence[str]) -> tuple:
    return tuple(row[c] for c in group_cols)


def select_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    positions,
    sizes_out: dict | None = None,
) -> dict[tuple, list[tuple]]:
    """Rows at given 0-based positions of each group sorted ascending by ``order_cols``.

    ``positions`` maps a group key tuple (``()`` when there are no groups) to the
    positions wanted within that group, or is a function from a group's row count
    to those positions.  Returns, per group, the ``order_cols`` values at those
    positions in the order asked.  ``order_cols`` should make rows unique within a
    group (end them with a key); otherwise equal rows are interchangeable.
    ``sizes_out``, when given, receives each group's row count.
    """
    checkpoint_dir(df.sparkSession)
    group_cols = list(group_cols)
    sort_cols = [*group_cols, *order_cols]
    ranged = (
        df.select(*sort_cols)
        .repartitionByRange(*[F.col(c).asc_nulls_first() for c in sort_cols])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in sort_cols])
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_rid", _LOW_BITS)
    # one small aggregate: rows and first row id per (partition, group)
    cells = ranged.groupBy(part.alias("_p"), *group_cols).agg(
        F.count("*").alias("_n"), F.min("_rid").alias("_first")).collect()
    per_part: dict[int, int] = {}
    for r in cells:
        per_part[r["_p"]] = per_part.get(r["_p"], 0) + r["_n"]
    offsets, running = {}, 0
    for p in sorted(per_part):
        offsets[p] = running
        running += per_part[p]
    bounds = sorted(offsets.items())

    def rid_at(global_pos: int) -> int:
        lo, hi = 0, len(bounds) - 1
        while lo < hi:
            mid = (lo + hi + 1) // 2
            if bounds[mid][1] <= global_pos:
                lo = mid
            else:
                hi = mid - 1
        p, off = bounds[lo]
        return (p << _LOW_BITS) + (global_pos - off)

    sizes: dict[tuple, int] = {}
    firsts: dict[tuple, int] = {}
    for r in cells:
        g = _group_key(r, group_cols)
        sizes[g] = sizes.get(g, 0) + r["_n"]
        pos = offsets[r["_p"]] + (r["_first"] & _LOW_MASK)
        firsts[g] = min(firsts.get(g, pos), pos)
    if sizes_out is not None:
        sizes_out.update(sizes)
    if callable(positions):
        wanted = {g: list(positions(n)) for g, n in sizes.items()}
    else:
        wanted = {g: list(ps) for g, ps in positions.items() if g in sizes}
    wanted = {g: ps for g, ps in wanted.items() if ps}
    targets: dict[int, list[tuple[tuple, int]]] = {}
    for g, ps in wanted.items():
        for i, p in enumerate(ps):
            targets.setdefault(rid_at(firsts[g] + p), []).append((g, i))
    out: dict[tuple, list] = {g: [None] * len(ps) for g, ps in wanted.items()}
    if not targets:
        return out
    picked = ranged.filter(F.col("_rid").isin(list(targets))).select("_rid", *order_cols).collect()
    for r in picked:
        for g, i in targets[r["_rid"]]:
            out[g][i] = tuple(r[c] for c in order_cols)
    return out


def value_stats_frame(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    position_exprs: Sequence,
    weight_col: str | None = None,
) -> DataFrame:
    """Per group: ``_n`` (row count) and ``_v<i>``, the value at 0-based position
    ``position_exprs[i](n)`` of the group's ascending value list, repeats kept.

    Runs on a per-group histogram of distinct values (``weight_col`` names a count
    column when ``df`` already is one), so its size is the number of distinct
    values - for day counts, the span of days - not the row count.
    """
    if weight_col is None:
        hist = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_cnt"))
    else:
        hist = df.groupBy(*group_cols, value_col).agg(F.sum(weight_col).alias("_cnt"))
    part = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    running = part.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_end", F.sum("_cnt").over(running)).withColumn(
        "_n", F.sum("_cnt").over(part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    aggs = [F.max("_n").alias("_n")] + [
        F.min(F.when(F.col("_end") > fn(F.col("_n")), F.col(value_col))).alias(f"_v{i}")
        for i, fn in enumerate(position_exprs)
    ]
    return hist.groupBy(*group_cols).agg(*aggs) if group_cols else hist.agg(*aggs)


def value_order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    position_exprs: Sequence,
) -> dict[tuple, tuple[int, list]]:
    """``value_stats_frame`` collected: group key -> ``(n, values)``; one row per group."""
    out = {}
    for r in value_stats_frame(df, group_cols, value_col, position_exprs).collect():
        if r["_n"] is None:
            continue
        out[_group_key(r, group_cols)] = (int(r["_n"]), [r[f"_v{i}"] for i in range(len(position_exprs))])
    return out


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ps: Sequence[float],
    names: Sequence[str],
    tie_col: str | None = None,
) -> DataFrame:
    """Exact percentiles per group, linearly interpolated between order statistics at
    0-based position ``p(k-1)`` of the ``k`` ascending values.

    Built on ``select_positions``: per group only the two order statistics around
    each position are read.  Returns one row per group with a column per name;
    the result is small (one row per group) and is built on the driver.
    """
    group_cols = list(group_cols)

    def slots(k: int) -> list[int]:
        out = []
        for p in ps:
            lo = int((p * (k - 1)) // 1)
            out += [lo, min(lo + 1, k - 1)]
        return out

    order = [value_col] + ([tie_col] if tie_col else [])
    sizes: dict[tuple, int] = {}
    picked = select_positions(df, group_cols, order, slots, sizes_out=sizes)
    result = []
    for g, vals in picked.items():
        k = sizes[g]
        row = []
        for i, p in enumerate(ps):
            h = p * (k - 1)
            a, b = float(vals[2 * i][0]), float(vals[2 * i + 1][0])
            row.append(a + (h - int(h // 1)) * (b - a))
        result.append((*g, *row))
    fields = [df.schema[c] for c in group_cols]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"`{n}` double" for n in names])
    return df.sparkSession.createDataFrame(result, schema)
