"""Versioned layer storage with an all-or-nothing publish.

Each run writes its tables of a layer under ``<root>/<layer>/<run_id>/``.
Only when every table is written (and checked) does the run publish, by
creating one new marker file ``<root>/<layer>/_published/<seq>-<run_id>``.
Creating a file that does not exist yet is atomic on HDFS and object stores
alike, so a reader that resolves the newest marker always sees every table
of one run, never a mix of two.  An interrupted run leaves an unpublished
folder behind and changes nothing readers see.

The marker lists each table's schema and folders.  A large table is written in
pieces, a folder each, and a later version can name the pieces that it leaves as
they are again instead of copying them.  A layer built from others also records
which of their runs it read.  A table that is published alone has a layer of its
own, named ``<layer>.<table>``.

For SQL users every version has a catalog database of its own, which never
changes.  The database of the layer holds no tables; its property ``current``
names the database of the newest version.  Who looks it up once reads tables of
one run only, whatever is published meanwhile.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = re.compile(r"^(\d{12})-([0-9a-z_]+)$")
_PIECE = "_ml_piece"
CURRENT = "current"
COMPRESSION = "zstd"  # keys are hexadecimal texts, which it halves


class LayerStore:
    """Tables of a warehouse, grouped in layers, written as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str, register_catalog: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register_catalog = register_catalog
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Folders and schema of the tables of runs, as far as this store wrote or looked them up.
        self._tables: dict[tuple[str, str], dict[str, dict]] = {}

    # -- paths ---------------------------------------------------------------
    def table_path(self, layer: str, run_id: str, table: str) -> str:
        return f"{self.root}/{layer}/{run_id}/{table}"

    def _marker_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}/_published"

    def _names(self, folder: str) -> list[str]:
        path = self._Path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    # -- writing -------------------------------------------------------------
    @staticmethod
    def new_run_id() -> str:
        return "r" + uuid.uuid4().hex[:16]

    def write(self, layer: str, run_id: str, table: str, df: DataFrame, pieces: str | None = None, keep: list[str] | None = None) -> str:
        """Write one table of a run; a second attempt of the same run replaces it.

        With the expression ``pieces``, each of its values has a folder of its own, with a file from
        each task that has such rows: the rows are not shuffled once more for this.  ``keep`` are
        folders of an earlier version whose rows belong to the table as well.
        """
        path = self.table_path(layer, run_id, table)
        if pieces is None:
            df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
            folders = [path]
        else:
            df.withColumn(_PIECE, F.expr(pieces)).write.mode("overwrite").partitionBy(_PIECE).parquet(path, compression=COMPRESSION)
            folders = [f"{path}/{name}" for name in self._names(path) if name.startswith(f"{_PIECE}=")] or [path]
        places = [f.removeprefix(f"{self.root}/{layer}/") for f in [*(keep or []), *folders]]
        self._tables.setdefault((layer, run_id), {})[table] = {"folders": places, "schema": df.schema.jsonValue()}
        return path

    def keep(self, layer: str, run_id: str, table: str, earlier: str) -> None:
        """Make a table of an earlier run part of this one as it is."""
        self._tables.setdefault((layer, run_id), {})[table] = self._table(layer, earlier, table)

    def folders(self, layer: str, run_id: str, table: str) -> list[str]:
        """The folders that hold a table of a run."""
        return [f"{self.root}/{layer}/{place}" for place in self._table(layer, run_id, table)["folders"]]

    def _table(self, layer: str, run_id: str, table: str) -> dict:
        if table not in self._tables.get((layer, run_id), {}):
            name = next((n for n in self._names(self._marker_dir(layer)) if n.endswith(f"-{run_id}")), None)
            if name is None:
                raise LookupError(f"layer {layer} has no run {run_id} under {self.root}")
            self._tables[layer, run_id] = self._marker(layer, name)["tables"]
        return self._tables[layer, run_id][table]

    def _marker(self, layer: str, name: str) -> dict:
        text = self.spark.read.text(f"{self._marker_dir(layer)}/{name}", wholetext=True).first()
        return json.loads(text[0])

    def read_run(self, layer: str, run_id: str, table: str) -> DataFrame:
        return self.read_folders(layer, run_id, table, self.folders(layer, run_id, table))

    def read_folders(self, layer: str, run_id: str, table: str, folders: list[str]) -> DataFrame:
        """The rows of a table in some of its folders."""
        schema = T.StructType.fromJson(self._table(layer, run_id, table)["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def folders_with(self, layer: str, run_id: str, table: str, keys: DataFrame) -> list[str]:
        """The folders of a table that hold a row with one of the keys; only the key columns are read."""
        rows = self.read_run(layer, run_id, table).select(*keys.columns, F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(_PIECE))
        held = {row[0].split(f"/{layer}/")[-1] for row in rows.join(keys, keys.columns, "left_semi").select(_PIECE).distinct().collect()}
        return [f for f in self.folders(layer, run_id, table) if f.split(f"/{layer}/")[-1] in held]

    def count(self, layer: str, run_id: str, table: str) -> int:
        """Rows of a written table, from the Parquet footers."""
        return self.read_run(layer, run_id, table).count()

    def database(self, layer: str, run_id: str | None = None) -> str:
        """The catalog database of a version, or the one of the layer, whose property names the current version's."""
        name = re.sub(r"\W+", "_", self.root.rsplit("/", 1)[-1].lower())
        parts = [name, hashlib.sha1(self.root.encode()).hexdigest()[:8], layer.replace(".", "_"), run_id]
        return "_".join(p for p in parts if p)

    def publish(self, layer: str, run_id: str, tables: list[str], built_from: dict[str, str] | None = None) -> None:
        """Make a fully written run the current version of its layer.

        ``built_from`` names the runs of other layers that it was built from.
        The version's catalog database is complete before the version is
        published, so a catalog that can't be written is an error and leaves the
        earlier version.
        """
        listed = {table: self._table(layer, run_id, table) for table in tables}
        if self.register_catalog:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")
            self._register(layer, run_id, tables)
        marker_dir = self._marker_dir(layer)
        self._fs.mkdirs(self._Path(marker_dir))
        latest = self._latest_marker(layer)
        seq = (latest[0] + 1) if latest else 1
        out = self._fs.create(self._Path(f"{marker_dir}/{seq:012d}-{run_id}"), False)
        out.write(bytearray(json.dumps({"tables": listed, "built_from": built_from or {}}).encode("utf-8")))
        out.close()
        if self.register_catalog:
            self.spark.sql(f"ALTER DATABASE `{self.database(layer)}` SET DBPROPERTIES ('{CURRENT}' = '{self.database(layer, run_id)}')")

    def _register(self, layer: str, run_id: str, tables: list[str]) -> None:
        """Create the catalog database of a version with all its tables."""
        sql, database = self.spark.sql, self.database(layer, run_id)
        sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for table in tables:
            folders, schema = self.folders(layer, run_id, table), T.StructType.fromJson(self._table(layer, run_id, table)["schema"])
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            if len(folders) == 1:
                sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet LOCATION '{folders[0]}'")
                continue
            # A table in several folders is a view of a table with one partition for each.
            pieces = f"`{database}`.`{table}_pieces`"
            sql(f"CREATE TABLE IF NOT EXISTS {pieces} ({columns}, {_PIECE} int) USING parquet PARTITIONED BY ({_PIECE}) LOCATION '{self.table_path(layer, run_id, table)}'")
            places = " ".join(f"PARTITION ({_PIECE} = {n}) LOCATION '{folder}'" for n, folder in enumerate(folders))
            sql(f"ALTER TABLE {pieces} ADD IF NOT EXISTS {places}")
            sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{table}` AS SELECT {', '.join(f'`{f.name}`' for f in schema)} FROM {pieces}")

    def current_database(self, layer: str) -> str:
        """The catalog database of a layer's newest version, as SQL users find it."""
        described = {row[0]: row[1] for row in self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database(layer)}`").collect()}
        found = re.search(rf"\({CURRENT},([^)]*)\)", described.get("Properties", ""))
        if found is None:
            raise LookupError(f"layer {layer} has no published version in the catalog")
        return found[1]

    # -- reading -------------------------------------------------------------
    def _latest_marker(self, layer: str) -> tuple[int, str] | None:
        found = [_MARKER.match(name) for name in self._names(self._marker_dir(layer))]
        return max(((int(m[1]), m[2]) for m in found if m), default=None)

    def current_run(self, layer: str) -> str:
        """The run id of the published version of a layer."""
        latest = self._latest_marker(layer)
        if latest is None:
            raise LookupError(f"layer {layer} has no published version under {self.root}")
        return latest[1]

    def built_from(self, layer: str) -> dict[str, str]:
        """What the published version of a layer was built from: runs of other layers, by name."""
        seq, run_id = self._latest_marker(layer) or (0, "")
        return self._marker(layer, f"{seq:012d}-{run_id}")["built_from"]

    def publish_table(self, layer: str, table: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write a table, check what was written, publish it as a layer of its own and read it back."""
        own, run_id = f"{layer}.{table}", self.new_run_id()
        self.write(own, run_id, table, df)
        written = self.read_run(own, run_id, table)
        if check:
            check(written)
        self.publish(own, run_id, [table])
        return written

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        """A published table (or a table of a given run)."""
        return self.read_run(layer, run_id or self.current_run(layer), table)
