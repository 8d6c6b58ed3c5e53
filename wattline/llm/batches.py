"""Add columns computed from whole texts, one bounded Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handed to Python at once; a longer text is a batch of its own.
BATCH_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def without(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """The frame less the columns that are about to be written anew."""
    taken = {n.lower() for n in names}
    return docs.select(*(docs[f"`{c}`"] for c in docs.columns if c.lower() not in taken))


def kept_where(docs: DataFrame, judged: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``docs`` whose columns from ``judged`` meet the condition, with their own columns unchanged.

    All columns but the text travel as one, so none can clash with what
    ``judged`` adds, and no join is needed.
    """
    others = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text")).alias("_others")
    passed = judged(docs.select("text", others)).where(condition)
    return passed.select(*("text" if c == "text" else F.col(f"_others.`{c}`") for c in docs.columns))


def with_text_columns(
    docs: DataFrame,
    new: StructType,
    start: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Append the columns ``new`` to ``docs``, computed from its column ``text``.

    ``start`` runs once in every task and returns the function that turns a
    list of texts into one sequence of values per new column.  Columns of
    ``docs`` named like a new one are replaced; all others pass untouched.
    """
    source = without(docs, [n for n in new.names if n.lower() != text.lower()])
    kept = [f for f in source.schema.fields if keep_text or f.name != text]
    schema = StructType([*kept, *new.fields])
    kept_names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        types = [f.type for f in to_arrow_schema(new)]
        for batch in batches:
            for part in slices(batch, text):
                values = compute(part.column(text).to_pylist())
                arrays = [part.column(n) for n in kept_names]
                arrays += [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)
