"""Reading the document tables and small helpers shared by the jobs on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.session import ship_package
from corpusflow.sources.tables import table_path

#: Texts handed to one vectorised pass; a longer single text forms a pass of its own.
PASS_BYTES = 500_000
#: Rows handed to a Python worker at once. Texts are long, and Spark's usual ten thousand
#: rows of them would fill a worker's memory.
BATCH_ROWS = 1000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the document tables as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def passes(texts: pa.Array, limit: int = PASS_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts into runs of bounded total size: (first row, UTF-8 texts).

    A null text counts as an empty one.
    """
    first, size, run = 0, 0, []
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        text = text or b""
        if run and size + len(text) > limit:
            yield first, run
            first, size, run = row, 0, []
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``rows.mapInArrow`` with this package at hand and batches that suit long texts.

    The batch size is a setting of the session; it is lowered if it is larger.
    """
    ship_package(rows.sparkSession)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(rows.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        rows.sparkSession.conf.set(setting, str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)


def where_text(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Filter ``docs`` by its texts with ``keep``, whatever the other columns are called.

    ``keep`` gets ``text`` and columns with neutral names, may add columns, and
    returns the rows that stay.
    """
    names = {name: "text" if name == "text" else f"_column_{i}" for i, name in enumerate(docs.columns)}
    kept = keep(docs.select(*[F.col(f"`{name}`").alias(neutral) for name, neutral in names.items()]))
    return kept.select(*[F.col(neutral).alias(name) for name, neutral in names.items()])


def extended(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """``schema`` with ``fields`` at its end; a column of the same name gives way."""
    names = {name.lower() for name, _ in fields}
    kept = [f for f in schema.fields if f.name.lower() not in names]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in fields])


def with_columns(batch: pa.RecordBatch, added: dict[str, Iterable | pa.Array]) -> pa.RecordBatch:
    """``batch`` with ``added`` at its end; a column of the same name gives way."""
    names = {name.lower() for name in added}
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n.lower() not in names]
    columns = [c for _, c in kept] + [c if isinstance(c, pa.Array) else pa.array(c) for c in added.values()]
    return pa.RecordBatch.from_arrays(columns, names=[n for n, _ in kept] + list(added))
