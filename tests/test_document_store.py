"""The keyed document store: versions, null keys, text fidelity, and the options of a database."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import DateType, StructField, StructType

from postlens.plans.store import archive_documents
from postlens.sources.documents import DocumentStore, upsert_documents
from postlens.sources.schemas import STORED_DOCUMENT

SCHEMA = "_id string, text string, version int"


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_texts_come_back_unchanged(spark, tmp_path, fmt):
    texts = [None, "", " ", "a\nb\r\n", "\"q\" \\ 'x'", "\u0001\u001f\t", "é é \U0001F600", "2024-03-05 01:02:03", "00012.50", "null"]
    docs = [(str(i), t, 1) for i, t in enumerate(texts)]
    store = DocumentStore(str(tmp_path), SCHEMA, "_id", ("version",), fmt)
    for _ in range(2):
        store.write(spark.createDataFrame(docs, SCHEMA))
    assert sorted(tuple(r) for r in store.read(spark).collect()) == sorted(docs)


def test_greatest_version_wins_in_any_order_of_writes(spark, tmp_path):
    writes = [[("a", "old", 1), ("b", "only", None)], [("a", "new", 3)], [("a", "mid", 2), ("a", "none", None)]]
    for n, order in enumerate([(0, 1, 2), (2, 1, 0)]):
        store = DocumentStore(str(tmp_path / str(n)), SCHEMA, "_id", ("version",))
        for batch, i in enumerate(order):
            # One writer merges after every batch, others add theirs between.
            store.write(spark.createDataFrame(writes[i], SCHEMA), *(("feed", batch, True) if i != 1 else ()))
        assert sorted(tuple(r) for r in store.read(spark).collect()) == [("a", "new", 3), ("b", "only", None)]


def test_a_read_leaves_merged_changes_alone(spark, tmp_path):
    store = DocumentStore(str(tmp_path / "a store"), SCHEMA, "_id", ("version",))
    for batch, docs in enumerate([[("a", "old", 1), ("b", "only", 1)], [("a", "new", 2)], []]):
        store.write(spark.createDataFrame(docs, SCHEMA), "feed", batch, merge=batch == 1)
    for file in (tmp_path / "a store/kind=change/writer=feed/batch=0").glob("part-*"):
        # Made up for the test: the base holds these documents, so the file is not needed any more.
        file.write_bytes(b"not a Parquet file")
    assert sorted(tuple(r) for r in store.read(spark).collect()) == [("a", "new", 2), ("b", "only", 1)]


def test_folders_without_documents_hide_none(spark, tmp_path):
    store = DocumentStore(str(tmp_path), SCHEMA, "_id", ("version",))
    for batch in range(2):
        store.write(spark.createDataFrame([], SCHEMA), "empty", batch, merge=True)
    assert store.read(spark).collect() == []
    store.write(spark.createDataFrame([("a", "x", 1)], SCHEMA))
    store.write(spark.createDataFrame([("b", "y", 1)], SCHEMA), "empty", 2)
    assert sorted(tuple(r) for r in store.read(spark).collect()) == [("a", "x", 1), ("b", "y", 1)]


def test_documents_need_a_key(spark, tmp_path):
    with pytest.raises(Exception, match="document without _id"):
        DocumentStore(str(tmp_path), SCHEMA, "_id").write(spark.createDataFrame([(None, "x", 1)], SCHEMA))


def _collection():
    """A data source that stands for a document database: it replaces documents by the field that its options name.
    The classes are made here so that executors get them with the data source."""
    class Writer(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.options, self.overwrite = options, overwrite

        def write(self, rows):
            assert not self.overwrite and self.options["operationtype"] == "replace" and self.options["upsertdocument"] == "true"
            for row in rows:
                with open(os.path.join(self.options["folder"], row[self.options["idfieldlist"]]), "w") as file:
                    json.dump(row.asDict(), file)
            return WriterCommitMessage()

    class Collection(DataSource):
        @classmethod
        def name(cls):
            return "collection"

        def writer(self, schema, overwrite):
            return Writer(dict(self.options), overwrite)

    return Collection


def test_database_writes_replace_by_key_and_keep_the_rest(spark, tmp_path):
    spark.dataSource.register(_collection())
    for docs in ([("a", "1", 1), ("b", "1", 1)], [("b", "2", 2), ("c", "2", 2)], [("b", "2", 2)]):
        upsert_documents(spark.createDataFrame(docs, SCHEMA), "collection", {"folder": str(tmp_path)})
    assert {f: json.load(open(tmp_path / f))["text"] for f in os.listdir(tmp_path)} == {"a": "1", "b": "2", "c": "2"}


def test_archiving_can_stop_and_repeat(spark, tmp_path):
    """Also with documents that come late for a day that is archived already."""
    def doc(_id, date):
        return (_id, None, date, _id, _id, "apple", "0.5", "Pos", "1")

    archive = DocumentStore(str(tmp_path / "archive"), StructType([*STORED_DOCUMENT.fields, StructField("day", DateType())]), "_id", (), split="day")
    docs = [doc("a", "2024-03-01 10:00:00"), doc("b", "2024-03-02 00:00:00"), doc("c", "2024-03-05 00:00:00"), doc("d", "2024-02-30 00:00:00"), doc("e", None)]
    archive.write(spark.createDataFrame([(*docs[0], date(2024, 3, 1))], archive.schema))  # What a run that stopped has left.
    store = spark.createDataFrame(docs, STORED_DOCUMENT)
    for run, late in enumerate([[], [], [doc("f", "2024-03-01 23:59:59")]]):
        remaining = DocumentStore(str(tmp_path / str(run)), STORED_DOCUMENT, "_id", ())
        archive_documents(store.union(spark.createDataFrame(late, STORED_DOCUMENT)), archive, remaining, "2024-03-04 00:00:00+00:00")
        store = remaining.read(spark)
        assert sorted(r._id for r in store.collect()) == ["c", "d", "e"]
        assert sorted((r._id, r.day.day) for r in archive.read(spark).collect()) == [("a", 1), ("b", 2)] + [("f", 1)] * (run == 2)
