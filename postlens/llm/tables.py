"""Reading the corpus tables and running per-document Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.sources.tables import table_path

#: Texts handed to a scan at once; bounds what a Python worker holds beside the Arrow batch.
TEXTS_PER_CALL = 256


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, embeddings, ...) with the schema it was written with."""
    return spark.read.parquet(table_path(data_dir, name))


def without(docs: DataFrame, added: Iterable[str]) -> list[str]:
    """Columns of ``docs`` that stay beside ``added`` result columns; a result
    column replaces an input column of the same name in any letter case."""
    taken = {name.lower() for name in added}
    return [c for c in docs.columns if c.lower() not in taken]


def scan_texts(docs: DataFrame, make_scan: Callable[[], Callable[[list[bytes | None]], list]], results: str,
               keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add result columns computed from each whole text.

    ``make_scan`` runs once per task and returns a function that takes a list
    of UTF-8 texts (null stays None) and returns one sequence of values per
    result column.  ``results`` declares those columns as a DDL string.
    ``keep`` names the input columns that pass through, all by default.
    """
    added = T.StructType.fromDDL(results)
    kept = [c for c in without(docs, added.names) if keep is None or c in keep]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("string").cast("binary").alias("__text"))
    schema = T.StructType(source.schema.fields[:-1] + added.fields)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = make_scan()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(start, TEXTS_PER_CALL)
                columns = scan(part.column(len(kept)).to_pylist())
                arrays = [pa.array(values, type=field.type) for values, field in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + arrays,
                                                 names=kept + added.names)

    return source.mapInArrow(run, schema)
