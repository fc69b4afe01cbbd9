"""Helpers to run a per-document function over whole texts and to draw bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ARROW = {
    "string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary()),
}
_SLICE_ROWS = 256


def in_slices(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` as a function for ``mapInArrow`` that gets its batches in small slices.

    So memory follows the longest texts, not the batch.  Arrow keeps what it has freed, and workers
    outlive their tasks; after each batch and at the end that memory is given back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices():
            for batch in batches:
                for at in range(0, batch.num_rows, _SLICE_ROWS):
                    yield batch.slice(at, _SLICE_ROWS)
                del batch
                pa.default_memory_pool().release_unused()

        yield from work(slices())
        pa.default_memory_pool().release_unused()

    return run


def without(df: DataFrame, names) -> DataFrame:
    """``df`` without the columns whose names equal one of ``names``, letter case aside."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def map_texts(
    docs: DataFrame, make: Callable[[], Callable], outputs: dict[str, str],
    inputs: tuple[str, ...] = ("text",), drop: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with the columns ``outputs`` (name to type) computed from the columns ``inputs``.

    ``make()`` runs once per task and returns a function that takes one row's input values
    (null as None) and returns a tuple with one value per output.  All other columns pass
    through unchanged, except those in ``drop`` and those whose name an output takes over.
    Rows are worked off in small slices, so memory follows the longest texts, not the batch.
    """
    kept = [c for c in docs.columns if c.lower() not in {o.lower() for o in outputs}]
    frame = docs.select(*[F.col(f"`{c}`") for c in kept],
                        *[F.col(c).alias(f"__in{i}") for i, c in enumerate(inputs)])
    passed = [c for c in kept if c not in drop]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema if f.name in passed]
                       + [f"`{n}` {t}" for n, t in outputs.items()])
    # the text goes to Python once, even where it also passes through
    shared = {i: c for i, c in enumerate(inputs) if c in passed}
    frame = frame.select(*[F.col(f"`{c}`") for c in passed],
                         *[f"__in{i}" for i in range(len(inputs)) if i not in shared])
    n_inputs, types = len(inputs), [_ARROW[t] for t in outputs.values()]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part in parts:
            columns = [part.column(part.schema.get_field_index(shared.get(i, f"__in{i}"))).to_pylist()
                       for i in range(n_inputs)]
            rows = [function(*values) for values in zip(*columns)]
            results = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in range(len(passed))] + results, names=passed + list(outputs))

    return frame.mapInArrow(in_slices(run), schema)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all rows that no model learns from, chosen by the key alone."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def sample_about(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), the same ones in every run.

    Rows are kept by a hash of ``key``, so the choice needs one count and no shuffle.
    """
    total = df.count()
    if total <= rows:
        return df
    scale = 1 << 40
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(scale)) < int(scale * rows / total))
