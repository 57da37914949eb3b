"""A small versioned table store with atomic publication, on any Hadoop file system.

Parquet has no transactions, and a Parquet path cannot be overwritten while it is
being read. So every write goes to a new directory, and a job publishes its tables
by one commit file that names each table's current folders and columns. An append
adds a folder. An upsert lets Spark's writer deal the rows over folders by a hash of
their key, so that later ones only replace the folders their keys fall into. A
commit file is written under another name and then renamed, so it appears whole or
not at all: a job that fails before its commit leaves every table as it was, and
tables published together move together.

Layout under the store root::

    tables/<name>/<version>/      Parquet files of one write, in key_bucket=<n>/ after an upsert
    commits/<number>.json         {"tables": {name: {"paths", "schema"}}, "meta": {...}}
    rejects/<table>/<run>/<version>/     refused rows with reasons
    reports/run_id=<r>/           run reports (JSON)

Tables can also be registered by path (a version made elsewhere), which is how
a store starts from existing tables without copying them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConcurrentChange(RuntimeError):
    """Another job published a table after this job had read it."""


# The folder of a row in a table that is upserted: a hash of its key, and how many there are.
BUCKET, BUCKETS = "key_bucket", 64


def bucket_sql(key: str) -> str:
    """The bucket of a row whose key columns or values are ``key`` (SQL, comma-separated)."""
    return f"CAST(pmod(xxhash64({key}), {BUCKETS}) AS INT)"


class TableStore:
    """Versioned tables under one root folder, published by atomic commit files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- file helpers -------------------------------------------------------------
    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def write_new_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _commit_numbers(self) -> list[int]:
        d = f"{self.root}/commits"
        if not self.exists(d):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(d))]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    # -- commits ------------------------------------------------------------------
    def latest_commit(self) -> dict:
        nums = self._commit_numbers()
        if not nums:
            return {"number": -1, "tables": {}, "meta": {}}
        data = json.loads(self.read_text(f"{self.root}/commits/{nums[-1]:08d}.json"))
        data["number"] = nums[-1]
        return data

    def commit(self, tables: dict[str, dict], meta: dict | None = None, read_at: dict | None = None) -> int:
        """Publish new versions of the given tables (others keep theirs) in one step.

        ``read_at`` is the commit from which the new versions were computed. If one of the tables
        has changed since, nothing is published and ConcurrentChange is raised.
        """
        last = self.latest_commit()
        if read_at is not None:
            stale = [name for name in tables if last["tables"].get(name) != read_at["tables"].get(name)]
            if stale:
                raise ConcurrentChange(f"changed by another job: {', '.join(stale)}")
        number = last["number"] + 1
        path, draft = f"{self.root}/commits/{number:08d}.json", f"{self.root}/commits/{uuid.uuid4().hex}.draft"
        self.write_new_text(draft, json.dumps({"tables": {**last["tables"], **tables}, "meta": meta or {}}, default=str))
        if self.exists(path) or not self._fs.rename(self._Path(draft), self._Path(path)):
            raise ConcurrentChange(f"another job published commit {number} first")
        return number

    def register(self, tables: dict[str, str]) -> int:
        """Start tables from existing paths, without copying them."""
        return self.commit({name: self.version([path], self.spark.read.parquet(path).schema) for name, path in tables.items()},
                           {"action": "register"})

    # -- tables -------------------------------------------------------------------
    def has(self, name: str) -> bool:
        return name in self.latest_commit()["tables"]

    def current(self, name: str) -> dict:
        """The published version of a table: its ``paths`` and ``schema``."""
        tables = self.latest_commit()["tables"]
        if name not in tables:
            raise KeyError(f"table {name!r} is not in the store at {self.root}")
        return tables[name]

    def version(self, paths: Iterable[str], schema: T.StructType) -> dict:
        return {"paths": [self._fs.makeQualified(self._Path(p)).toString() for p in paths], "schema": schema.jsonValue()}

    def read_version(self, version: dict) -> DataFrame:
        """The rows of a version; columns that a file lacks are NULL."""
        return self.spark.read.schema(T.StructType.fromJson(version["schema"])).parquet(*version["paths"])

    def read(self, name: str) -> DataFrame:
        return self.read_version(self.current(name))

    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet published, directory of ``name``; returns its path.

        Spark's commit protocol makes the directory complete or absent; retried tasks of
        lost executors overwrite only their own attempt files.
        """
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def replaced(self, name: str, df: DataFrame) -> dict:
        """An unpublished version of ``name`` that holds the rows of ``df`` only."""
        return self.version([self.write_version(name, df)], df.schema)

    def with_paths_added(self, name: str, paths: list[str]) -> dict:
        """An unpublished version of ``name`` with more directories; old files stay as they are."""
        old = self.current(name)
        return {**old, "paths": old["paths"] + self.version(paths, T.StructType())["paths"]}

    def extended(self, name: str, df: DataFrame) -> dict:
        """An unpublished version of ``name`` with the rows of ``df`` added."""
        return self.with_paths_added(name, [self.write_version(name, df)]) if self.has(name) else self.replaced(name, df)

    def with_buckets_replaced(self, name: str, buckets: Iterable[int], change: Callable[[DataFrame], DataFrame]) -> dict:
        """An unpublished version of ``name`` in which only the folders of some buckets are written anew.

        ``change`` gets their rows and returns the successors with their BUCKET. Folders without a
        bucket, from appends or from before the first upsert, are dealt over buckets on the way.
        """
        old, buckets = self.current(name), set(buckets)
        found = {p: re.search(rf"/{BUCKET}=([0-9]+)$", p) for p in old["paths"]}
        kept = [p for p, m in found.items() if m and int(m[1]) not in buckets]
        replaced = [p for p in old["paths"] if p not in kept]
        rows = self.read_version({**old, "paths": replaced}) if replaced else self.read(name).limit(0)
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        change(rows).hint("rebalance", F.col(BUCKET)).write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        new = [s.getPath().toString() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]
        return {**old, "paths": kept + new}

    def with_columns_added(self, name: str, fields: list[T.StructField]) -> dict:
        """An unpublished version of ``name`` with more columns, NULL in all rows; no file is written."""
        old = self.current(name)
        return {**old, "schema": T.StructType(T.StructType.fromJson(old["schema"]).fields + fields).jsonValue()}

    def publish(self, tables: dict[str, DataFrame], meta: dict | None = None) -> None:
        """Write the whole content of several tables, then publish them together."""
        self.commit({name: self.replaced(name, df) for name, df in tables.items()}, meta)

    # -- rejects and reports ------------------------------------------------------
    def rejects_version(self, table: str, run_id: str, rejects: DataFrame) -> dict[str, dict]:
        """Refused rows of a run, written to the run's own folder and not yet published.

        Published with the run's target, they count once however often a run is repeated.
        """
        name, path = f"rejects/{table}", f"{self.root}/rejects/{table}/{run_id}/{uuid.uuid4().hex}"
        rejects.write.mode("errorifexists").parquet(path)
        new = self.version([path], rejects.schema)
        return {name: {**new, "paths": (self.current(name)["paths"] if self.has(name) else []) + new["paths"]}}

    def read_rejects(self, table: str) -> DataFrame:
        """All stored rejects of a table; none, with the right columns, if every row so far was accepted."""
        return self.read(f"rejects/{table}")

    def reports_path(self) -> str:
        return f"{self.root}/reports"

    def write_report(self, run_id: str, part: str, df: DataFrame) -> str:
        """Store one part of a run report as self-describing JSON under the run's folder."""
        path = f"{self.reports_path()}/run_id={run_id}/{part}"
        df.repartition(1).write.mode("errorifexists").json(path)
        self.write_new_text(f"{path}/_schema.json", df.schema.json())
        return path

    def report_runs(self) -> list[str]:
        """Runs with a report, the latest last."""
        d = self.reports_path()
        if not self.exists(d):
            return []
        found = sorted((s.getModificationTime(), s.getPath().getName()) for s in self._fs.listStatus(self._Path(d)))
        return [name.split("=", 1)[1] for _, name in found if name.startswith("run_id=")]

    def read_report(self, run_id: str, part: str) -> DataFrame:
        """Read a stored report part back by its stored schema, without recomputing anything."""
        path = f"{self.reports_path()}/run_id={run_id}/{part}"
        schema = T.StructType.fromJson(json.loads(self.read_text(f"{path}/_schema.json")))
        return self.spark.read.schema(schema).json(path)
