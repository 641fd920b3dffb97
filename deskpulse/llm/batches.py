"""Columns computed by Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python objects of one slice take several times its Arrow size.
SLICE_BYTES = 3 << 20

Compute = Callable[..., Sequence]


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``most`` bytes; a longer row stands alone."""
    rows = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def add_columns(df: DataFrame, inputs: Sequence[str], added: str,
                start: Callable[[], Compute], keep: Sequence[str] | None = None) -> DataFrame:
    """Append the columns ``added`` (as DDL), computed from the columns ``inputs``.

    ``start`` runs once per task and returns a function from one Arrow array
    per input to one sequence or array per added column. Columns outside
    ``keep`` (all by default) are dropped. An existing column that has the
    name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.casefold() for f in new}
    wanted = df.columns if keep is None else list(keep)
    kept = [f for f in df.schema if f.name in wanted and f.name.casefold() not in names]
    kept_names = [f.name for f in kept]
    columns = list(dict.fromkeys([*kept_names, *inputs]))
    schema = StructType([*kept, *new])
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                got = compute(*[part.column(columns.index(c)) for c in inputs])
                made = [x if isinstance(x, pa.Array) else pa.array(x, t)
                        for x, t in zip(got, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(columns.index(c)) for c in kept_names] + made,
                    names=[*kept_names, *new.names])

    return df.select(*[f"`{c}`" for c in columns]).mapInArrow(run, schema)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]
                  ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Whole groups of rows with equal ``keys``, from batches that are sorted by them.

    Yields a batch of one or more groups with the row numbers where they begin.
    The keys are integers without nulls.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        changed = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            values = rows.column(rows.schema.get_field_index(key)).to_numpy()
            changed |= values[1:] != values[:-1]
        starts = np.flatnonzero(changed) + 1
        if len(starts):
            yield rows.slice(0, starts[-1]), np.append(0, starts[:-1])
            rows = rows.slice(starts[-1])
        held = rows
    if held is not None:
        yield held, np.array([0])
