"""Tables that jobs store and change part by part.

A table is a set of Parquet folders, and its newest view says which.  A change writes
new folders and then a new view, so readers see all of a change or nothing of it, and
parts that a change doesn't touch keep their files.  Folders that no view names any more
are left in place for readers of earlier views; remove them by age with the rules of the
file system.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.sources.sinks import cluster_for_partitions

NULL_PART = "__HIVE_DEFAULT_PARTITION__"
# A part that consists of more folders than this is merged into one.
MOST_FOLDERS = 8
ROWS_PER_BUCKET = 5_000_000


class StoredTable:
    """One stored table below the folder ``root``.

    ``parts`` names the columns that rows are divided by, each a number or date made
    from the row; their names must differ from those in ``schema``.  Only whole values
    of the first one are replaced.  One job at a time may change a table: a second one
    fails when it stores its view.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, parts: dict[str, Column] | None = None):
        self.spark, self.root, self.schema, self.parts = spark, root.rstrip("/"), schema, parts or {}
        self._jvm = spark.sparkContext._jvm
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    # ------------------------------------------------------------- views

    def _views(self) -> list[str]:
        folder = self._path(f"{self.root}/views")
        return sorted(s.getPath().getName() for s in self._files.listStatus(folder)) if self._files.exists(folder) else []

    def view(self) -> dict:
        """The newest view: ``folders`` of each part, the last ``batch``, and the caller's ``notes``."""
        for name in reversed(self._views()):
            stream = self._files.open(self._path(f"{self.root}/views/{name}"))
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            try:
                return json.loads(text)
            except ValueError:  # its writer stopped half way
                continue
        return {"folders": {}, "batch": -1, "notes": {}}

    def _store_view(self, view: dict) -> None:
        last = self._views()[-1:]
        number = int(last[0].split(".")[0]) + 1 if last else 1
        stream = self._files.create(self._path(f"{self.root}/views/{number:010d}.json"), False)
        stream.write(bytearray(json.dumps(view).encode()))
        stream.close()

    # ----------------------------------------------------------- reading

    def touched(self, rows: DataFrame) -> list[str]:
        """The values of the first part column that occur in ``rows``."""
        name, value = next(iter(self.parts.items()))
        found = rows.select(value.cast("string").alias("v")).distinct().collect()
        return sorted(f"{name}={NULL_PART if row.v is None else row.v}" for row in found)

    def read(self, values: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those with the given values of the first part column."""
        wanted = None if values is None else set(values)
        paths = [f"{self.root}/data/{folder}/{part}".rstrip("/") for part, folders in self.view()["folders"].items()
                 if wanted is None or part.split("/")[0] in wanted for folder in folders]
        return self._rows(paths)

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    # ---------------------------------------------------------- changing

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Store ``rows`` in a new folder; return it and the parts it holds."""
        folder, names = uuid.uuid4().hex[:12], list(self.parts)
        out = rows.select(*self.schema.names, *(value.alias(name) for name, value in self.parts.items()))
        writer = cluster_for_partitions(out, names).write.partitionBy(*names) if names else out.write
        writer.parquet(f"{self.root}/data/{folder}")
        if not names:
            return folder, [""]
        found = self._files.globStatus(self._path(f"{self.root}/data/{folder}/" + "/".join("*=*" for _ in names)))
        return folder, ["/".join(str(s.getPath()).split("/")[-len(names):]) for s in found]

    def change(self, rows: DataFrame, replaced: Iterable[str] = (), batch: int | None = None) -> DataFrame:
        """Add ``rows``, instead of all rows with the ``replaced`` values; return the rows added.

        A ``batch`` number that is not above the last one stored changes nothing, so a
        batch that is run again counts once.
        """
        view, gone = self.view(), set(replaced)
        if batch is not None and batch <= view["batch"]:
            return self._rows([])
        folder, written = self._write(rows)
        kept = {part: folders for part, folders in view["folders"].items() if part.split("/")[0] not in gone}
        for part in written:
            kept[part] = [*kept.get(part, []), folder]
        self._store_view({"folders": kept, "batch": view["batch"] if batch is None else batch, "notes": view["notes"]})
        return self._rows([f"{self.root}/data/{folder}/{part}".rstrip("/") for part in written])

    def note(self, **notes) -> None:
        """Keep values that JSON can hold with the table."""
        view = self.view()
        self._store_view({**view, "notes": {**view["notes"], **notes}})

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], batch: int | None = None) -> list[str]:
        """Replace the parts that ``rows`` touch by ``combine(stored rows, rows)``; return those parts."""
        if batch is not None and batch <= self.view()["batch"]:
            return []
        values = self.touched(rows)
        self.change(combine(self.read(values), rows), values, batch)
        return values

    def compact(self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows, most: int = MOST_FOLDERS) -> None:
        """Store parts of more than ``most`` folders as one; ``combine`` may join their rows."""
        crowded = {part.split("/")[0] for part, folders in self.view()["folders"].items() if len(folders) > most}
        if crowded:
            self.change(combine(self.read(crowded)), crowded)


def bucketed_table(spark: SparkSession, root: str, schema: T.StructType, key: str, rows: DataFrame,
                   parts: dict[str, Column] | None = None, buckets: int | None = None) -> StoredTable:
    """A table whose rows are divided by a hash of ``key``, then by ``parts``.

    The number of buckets is fixed by the first ``rows`` to be stored: one for every five
    million, four at least, unless ``buckets`` says otherwise.
    """
    notes = StoredTable(spark, root, schema).view()["notes"]
    count = notes.get("buckets") or buckets or max(4, rows.count() // ROWS_PER_BUCKET)
    table = StoredTable(spark, root, schema, {"bucket": F.pmod(F.xxhash64(key), F.lit(count)), **(parts or {})})
    if not notes:
        table.note(buckets=count)
    return table
