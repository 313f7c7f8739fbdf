"""Adds what a function finds in whole texts to the rows that hold them, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from rollcall.llm.words import slices


def row_key(key: str, text: str = "text") -> Column:
    """A struct that is never NULL: ``key`` as id and, only where that is missing, a hash of the text as row."""
    return F.struct(F.col(key).alias("id"), F.when(F.col(key).isNull(), F.xxhash64(text)).alias("row"))


def annotate(
    docs: DataFrame,
    into: str,
    fields: str,
    find: Callable[[pa.RecordBatch], dict],
    text: str = "text",
    keep: Sequence[str] | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) and a struct column ``into``.

    ``find`` gets batches of about a megabyte of text, holding ``text``, ``also`` and
    ``keep`` columns, and returns one array for each of ``fields``. A column of ``docs`` that
    is already called ``into`` is replaced. Rows, repeated ones too, stay as they are.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != into]
    sent = docs.select(*dict.fromkeys([*keep, text, *also]))
    found = _parse_datatype_string(fields)
    kinds = StructType([*(sent.schema[c] for c in keep), StructField(into, found)])
    names, kinds_of = found.names, [to_arrow_type(field.dataType) for field in found]

    def work(batches):
        for batch in slices(batches, text):
            columns = find(batch)
            arrays = [x if isinstance(x := columns[n], pa.Array) else pa.array(x, kind) for n, kind in zip(names, kinds_of)]
            struct = pa.StructArray.from_arrays(arrays, names)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), struct], [*keep, into])

    return sent.mapInArrow(work, kinds)
