"""Versioned Parquet tables with an append-only commit log.

Plain Parquet has no transactions and overwriting a path that is being read
destroys it. So every table version is written once to a new directory and
never modified; a step becomes visible only when its commit record (a small
JSON file, written with Spark so it works on any Hadoop file system) exists.
A failed or interrupted step leaves no record, the previous version stays
readable, and a restart simply redoes the step into a fresh directory.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A table with a known, larger number of rows is never broadcast in a join. Spark would judge
#: it by its packed files and send the unpacked rows of many such tables through the driver.
FEW_ROWS = 100_000


@dataclass(frozen=True)
class TableRef:
    """One immutable table version: its folder, schema and meaning, and its rows if they were counted."""

    path: str
    schema_json: str
    partition_by: tuple[str, ...] = ()
    comment: str = ""
    rows: int | None = None

    def to_record(self) -> dict[str, Any]:
        return {"path": self.path, "schema": self.schema_json, "partition_by": list(self.partition_by),
                "comment": self.comment, "rows": self.rows}

    @staticmethod
    def from_record(rec: dict[str, Any]) -> "TableRef":
        return TableRef(rec["path"], rec["schema"], tuple(rec.get("partition_by") or ()), rec.get("comment") or "",
                        rec.get("rows"))


class TableStore:
    """Tables and commit records under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[str, dict[str, Any]] | None = None
        self._log_lock = threading.Lock()

    # -- tables ---------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: tuple[str, ...] | list[str] = (),
        comment: str = "",
    ) -> TableRef:
        """Write ``df`` as a new version of table ``name`` and return its ref."""
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return TableRef(path, df.schema.json(), tuple(partition_by), comment)

    def read(self, ref: TableRef) -> DataFrame:
        schema = StructType.fromJson(json.loads(ref.schema_json))
        df = self.spark.read.schema(schema).parquet(ref.path)
        df = df.select(*schema.fieldNames())
        return df.hint("merge") if ref.rows is not None and ref.rows > FEW_ROWS else df

    def counted(self, ref: TableRef) -> TableRef:
        """``ref`` with its number of rows, which the files state without being read."""
        return replace(ref, rows=self.read(ref).count())

    # -- commit log -----------------------------------------------------------
    def _load_log(self) -> dict[str, dict[str, Any]]:
        with self._log_lock:
            return self._read_log()

    def _read_log(self) -> dict[str, dict[str, Any]]:
        if self._log is None:
            self._log = {}
            try:
                rows = self.spark.read.schema("step string, record string").json(f"{self.root}/_log/*/*").collect()
            except Exception as exc:  # a fresh root has no log yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            for r in rows:
                self._log[r["step"]] = json.loads(r["record"])
        return self._log

    def committed(self, step: str) -> dict[str, Any] | None:
        return self._load_log().get(step)

    def commit(self, step: str, record: dict[str, Any]) -> None:
        """Record that ``step`` finished; the record is the only way to see it."""
        payload = json.dumps(record, default=str)
        one = self.spark.range(1).select(F.lit(step).alias("step"), F.lit(payload).alias("record"))
        one.write.mode("errorifexists").json(f"{self.root}/_log/{step}/{uuid.uuid4().hex}")
        self._load_log()[step] = record
