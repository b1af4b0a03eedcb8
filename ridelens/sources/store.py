"""What is kept for a data folder between runs: delivered rows, and tables made from the folder's own."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.session import STORE, stored_folder
from ridelens.sources import tables
from ridelens.sources.sinks import exists, latest_version, listing, publish


class DataStore:
    """The kept tables of one data folder.

    ``loads/v1``, ``loads/v2`` and so on hold the rows that deliveries added,
    one folder per table.  ``made`` holds tables made from the folder's tables,
    each under the state of the files and the number of the load it was made
    from.  A load may bring the rows that such a table gains with it; then the
    table stays good without being made again.  Everything appears by one
    rename, so a run that stops leaves nothing half-written, and a reader finds
    either a table made from the present data or none.

    Without ``spark.ridelens.store`` a store lasts as long as the object.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        name = f"{os.path.basename(self.folder)}-{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        self.root = stored_folder(spark, name)

    @staticmethod
    def of(spark: SparkSession, folder: str) -> DataStore | None:
        """The folder's store if one is set."""
        return DataStore(spark, folder) if spark.conf.get(STORE, None) else None

    def path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def load_count(self) -> int:
        return latest_version(self.spark, self.path("loads"))

    def added(self, name: str, schema) -> DataFrame | None:
        """The rows that all loads added to a table."""
        paths = [self.path("loads", f"v{i + 1}", name) for i in range(self.load_count())]
        paths = [path for path in paths if exists(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def table(self, name: str) -> DataFrame:
        """A table of the folder with the rows that loads added."""
        held = tables.read_table(self.spark, self.folder, name)
        added = self.added(name, held.schema)
        return held if added is None else held.unionByName(added)

    def state(self, inputs) -> str:
        """A digest of the files of some tables: their names, sizes and times of writing."""
        paths = [f"{self.folder}/{name}{end}" for name in inputs for end in (".parquet", ".csv")]
        text = "".join(listing(self.spark, path) for path in paths if exists(self.spark, path))
        return hashlib.sha256(text.encode()).hexdigest()[:16]

    def find(self, name: str, inputs, schema) -> DataFrame | None:
        """The table ``name`` as made from the present ``inputs``, or None."""
        state, parts = self.state(inputs), []
        for i in range(self.load_count(), -1, -1):
            whole = self.path("made", name, state, f"v{i}")
            if exists(self.spark, whole):
                return self.spark.read.schema(schema).parquet(whole, *parts)
            parts.append(self.path("loads", f"v{i}", f"{name}-{state}"))
            if not exists(self.spark, parts[-1]):
                return None
        return None

    def keep(self, name: str, inputs, table: DataFrame) -> DataFrame:
        """Write a table made from the present ``inputs`` and read it back; one that is there already stays."""
        found = self.find(name, inputs, table.schema)
        if found is not None:
            return found
        writing = self.path("made", f"_next-{uuid.uuid4().hex}")
        table.write.parquet(writing)
        publish(self.spark, writing, self.path("made", name, self.state(inputs), f"v{self.load_count()}"))
        return self.find(name, inputs, table.schema)


class Load:
    """A load in the making: nothing of it is seen in the store before ``finish``."""

    def __init__(self, store: DataStore):
        self.store, self.spark = store, store.spark
        self.root = store.path("loads", f"_next-{uuid.uuid4().hex}")
        self.is_empty = True

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows that a table gains and read them back."""
        rows.write.parquet(os.path.join(self.root, name))
        written = self.read(name, rows.schema)
        self.is_empty = self.is_empty and written.isEmpty()
        return written

    def extend(self, name: str, inputs, rows: DataFrame) -> DataFrame:
        """Write the rows that a kept table gains by this load, so that it needn't be made again."""
        return self.add(f"{name}-{self.store.state(inputs)}", rows)

    def read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(os.path.join(self.root, name))

    def finish(self) -> None:
        """Give the load its number; one that adds nothing gets none and stays unseen."""
        if not self.is_empty:
            numbered = self.store.path("loads", f"v{self.store.load_count() + 1}")
            publish(self.spark, self.root, numbered)
            self.root = numbered
