"""The document store: one current document per key, written by batch jobs and streams alike.

A write never touches what is there.  It adds a *change*, a folder of
documents named after its writer and batch, and a read takes the greatest version of
every document from all changes.  So the order of writes does not matter, writing the same
documents again changes nothing, and a micro-batch that runs again replaces
its own folder.  Streams merge what is there into a new *base* now and then, so a
read covers one base and the changes since.
"""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.sources.schemas import ENRICHED_DOCUMENT

#: Log position of a document's message.
POSITION = ("timestamp", "partition", "offset")
_POSITION_FIELDS = "timestamp timestamp, partition int, offset bigint"

_FOLDER = re.compile(r".*/kind=([^/]+)/writer=([^/]+)/batch=([0-9]+)/")


def _folders(rows: DataFrame) -> set[tuple[str, int, str]]:
    """Writer, batch and kind of the folders below ``rows``, from the paths that Spark lists to open them: no file is read."""
    found = (_FOLDER.match(unquote(path)) for path in rows.inputFiles())
    return {(m[2], int(m[3]), m[1]) for m in found if m}


@dataclass(frozen=True)
class DocumentStore:
    """A folder of documents in any file format that Spark reads and writes.

    ``schema`` declares the documents' columns.  ``key`` identifies a document and is never null.
    ``newest`` names the columns that order versions of a document, most telling first and nulls lowest; equal
    versions are ordered by the other columns, so every read returns the same one.  ``split`` names a column by whose values
    documents lie in folders of their own, so that a read of some values skips the rest.
    """

    path: str
    schema: str | StructType = f"{ENRICHED_DOCUMENT}, {_POSITION_FIELDS}"
    key: str = "post_id"
    newest: tuple[str, ...] = POSITION
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    split: str | None = None

    def _save(self, docs: DataFrame, kind: str, writer: str, batch: int) -> None:
        folder = os.path.join(self.path, f"kind={kind}", f"writer={writer}", f"batch={batch}")
        docs.write.format(self.fmt).options(**self.options).mode("overwrite").save(folder, partitionBy=self.split)

    def write(self, docs: DataFrame, writer: str | None = None, batch: int = 0, merge: bool = False) -> None:
        """Add ``docs``.  A stream passes its own name as ``writer`` and the number of the micro-batch, and now and then
        ``merge`` to write a new base; a batch job passes neither."""
        writer = writer or f"job-{uuid.uuid4().hex}"
        named = F.when(F.col(self.key).isNull(), F.raise_error(f"document without {self.key}")).otherwise(F.col(self.key))
        self._save(docs.withColumn(self.key, named), "change", writer, batch)
        if merge:
            self._save(self.read(docs.sparkSession), "base", writer, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current version of every document."""
        rows = spark.read.format(self.fmt).options(**self.options).schema(self.schema).load(self.path)
        folders = _folders(rows)
        # A writer's base is complete once its next change has begun.  It holds all earlier ones, and what it
        # holds of other writers may be read twice without harm.
        last = {w: max(b for v, b, kind in folders if v == w and kind == "change") for w, _, _ in folders}
        bases = {w: max(b for v, b, kind in folders if v == w and kind == "base" and b < last[w])
                 for w, first, kind in folders if kind == "base" and first < last[w]}
        kept = [(F.col("writer") != w) | F.when(F.col("kind") == "base", F.col("batch") == b).otherwise(F.col("batch") > b) for w, b in bases.items()]
        current = reduce(and_, kept, (F.col("kind") == "change") | F.col("writer").isin(list(bases)))
        columns = [c for c in rows.columns if c not in ("kind", "writer", "batch")]
        order = [*self.newest, *[c for c in columns if c not in (*self.newest, self.key)]]
        return (rows.where(current).groupBy(self.key).agg(F.max(F.struct(*order)).alias("document"))
                .select(*[F.col(c) if c == self.key else F.col("document")[c].alias(c) for c in columns]))


def upsert_documents(docs: DataFrame, fmt: str = "mongodb", options: dict[str, str] | None = None, key: str = "_id") -> None:
    """Write documents into a database collection: each replaces the one with its ``key``, or is added.
    No other document is touched.  The options are those of the database's Spark connector."""
    upsert = {"operationType": "replace", "upsertDocument": "true", "idFieldList": key}
    docs.write.format(fmt).options(**{**upsert, **(options or {})}).mode("append").save()
