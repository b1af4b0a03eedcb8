"""Tables stored in buckets of a key: joins on the key find equal rows in place and move none."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridelens.sources.sinks import exists, publish, table_bytes
from ridelens.sources.store import DataStore

# Stored bytes of all tables of a group that share a bucket, on average, and the fewest buckets.  A task sorts
# a whole bucket, which takes ten times its stored bytes or more.
BUCKET_BYTES, FEWEST_BUCKETS = 32 << 20, 8


class BucketedTables:
    """Tables of a data folder kept in buckets of the same key columns.

    The store holds them under the state of their files and the number of
    loads, so outdated buckets are never found.  A bucket is one sorted file.
    The number of buckets follows from the size of the tables.  The catalog of
    a session learns of the buckets when it first reads them, so they serve
    later sessions too.
    """

    def __init__(self, store: DataStore, names, keys):
        self.store, self.spark, self.names, self.keys = store, store.spark, list(names), list(keys)
        size = sum(table_bytes(self.spark, f"{store.folder}/{name}{end}") for name in names for end in (".parquet", ".csv"))
        self.buckets = max(FEWEST_BUCKETS, -(-size // BUCKET_BYTES))

    def _path(self, name: str) -> str:
        kind = f"{name}-by-{'-'.join(self.keys)}-in-{self.buckets}"
        return self.store.path("made", kind, self.store.state([name]), f"v{self.store.load_count()}")

    def _declared(self, path: str, schema: T.StructType) -> str:
        """The catalog's name for the buckets at a path; dropping it leaves the files."""
        name, keys = f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:24]}", ", ".join(f"`{k}`" for k in self.keys)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return name

    def find(self) -> list[DataFrame] | None:
        """The tables as stored in buckets, or None if one is missing or older than its files."""
        paths = [self._path(name) for name in self.names]
        if not all(exists(self.spark, path) for path in paths):
            return None
        return [self.spark.table(self._declared(path, self.store.table(name).schema)) for name, path in zip(self.names, paths)]

    def keep(self) -> list[DataFrame]:
        """Store those tables that aren't in buckets yet, and return all as stored."""
        for name in self.names:
            if not exists(self.spark, self._path(name)):
                table, writing = self.store.table(name), self.store.path("made", f"_next-{uuid.uuid4().hex}")
                declared = self._declared(writing, table.schema)
                # rows go to the task of their bucket first, so that each bucket is one file
                table.repartition(self.buckets, *self.keys).write.insertInto(declared)
                self.spark.sql(f"DROP TABLE {declared}")
                publish(self.spark, writing, self._path(name))
        return self.find()
