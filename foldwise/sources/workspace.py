"""Folder layout, readers and writers for job outputs."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.runtime import new_scratch_path, create_local_df
from foldwise.sources.filesystem import (
    safe_join,
    escape_glob,
    exists,
    glob_names,
    read_text,
    write_text,
)
from foldwise.sources.store import MemberStore

log = logging.getLogger(__name__)

# A version of a live table stays readable until this many newer ones have been published.
MAX_RETAINED_VERSIONS = 8


@dataclass(frozen=True)
class Workspace:
    """A folder of job outputs. Writing to an existing name overwrites only that output.

    * ``members/``: store of members produced by jobs
    * ``bases/``: store of imported members
    * ``chosen/``: store of the imported members plus the selected pair of internally trained members
    * ``streamed/``: store of saves ingested from a stream
    * ``submissions/<name>/``: CSV files with the header ``id,class``
    * ``rankings/<name>/``: a single small CSV file, sorted best first
    * ``tables/<name>.parquet``: typed tables and report tables
    * ``live/<name>/``: recent versions of a table maintained by a streaming query
    * ``reports/<name>.json``: job metrics and settings
    * ``models/<name>/``: fitted models
    * ``progress/<name>/``: streaming checkpoints
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Workspace":
        """Return the workspace at ``folder``, defaulting to a new one under the session's shared folder."""
        return cls(
            spark, str(folder) if folder else new_scratch_path(spark, "workspace")
        )

    def path(self, *names: str) -> str:
        return safe_join(self.folder, *names)

    @property
    def members(self) -> MemberStore:
        return MemberStore(self.spark, self.path("members"))

    @property
    def bases(self) -> MemberStore:
        return MemberStore(self.spark, self.path("bases"))

    @property
    def chosen(self) -> MemberStore:
        return MemberStore(self.spark, self.path("chosen"))

    @property
    def streamed(self) -> MemberStore:
        return MemberStore(self.spark, self.path("streamed"))

    def table_path(self, name: str) -> str:
        return self.path("tables", f"{name}.parquet")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.table_path(name))
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        if not exists(self.spark, self.table_path(name)):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            escape_glob(self.table_path(name))
        )

    def publish(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` as the next version of a live table. Readers see the previous version until it is committed.

        Versions rotate through a fixed set of folders. An empty ``_version-<number>`` file is the commit marker.
        """
        version = self._latest_version(name) + 1
        df.write.mode("overwrite").parquet(self._version_folder(name, version))
        write_text(
            self.spark,
            safe_join(self._version_folder(name, version), f"_version-{version}"),
            "",
        )

    def read_published(self, name: str, schema: str | StructType) -> DataFrame:
        """Read the latest committed version of a live table, or return an empty DataFrame if there is none."""
        if not (version := self._latest_version(name)):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            escape_glob(self._version_folder(name, version))
        )

    def _latest_version(self, name: str) -> int:
        markers = glob_names(self.spark, self.path("live", name), "*/_version-*")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def _version_folder(self, name: str, version: int) -> str:
        return self.path("live", name, f"slot{version % (MAX_RETAINED_VERSIONS + 1)}")

    def write_submission(
        self, name: str, predictions: DataFrame, single_file: bool = False
    ) -> DataFrame:
        """Write ``id`` and ``class`` as CSV and return a DataFrame that reads them back.

        Each task writes its own file with a header. For a table small enough to upload, set ``single_file`` to write
        one file sorted by id.
        """
        path = self.path("submissions", name)
        df = predictions.select("id", "class")
        if single_file:
            df = df.repartition(1).sortWithinPartitions("id")
        df.write.csv(
            path,
            mode="overwrite",
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        log.info("wrote the submission %s", path)
        return self.spark.read.csv(
            escape_glob(path), schema="id BIGINT, class STRING", header=True
        )

    def write_ranking(self, name: str, ranking: DataFrame, *columns: str) -> None:
        """Write ``columns`` (default: all) of a per-model ranking as a single CSV file, sorted by ``place``."""
        sorted_df = (
            ranking.coalesce(1)
            .sortWithinPartitions("place")
            .selectExpr(*columns or ["*"])
        )
        sorted_df.write.csv(self.path("rankings", name), mode="overwrite", header=True)

    def report(self, name: str, metrics: Mapping, quiet: bool = False) -> None:
        """Write a job's metrics as JSON, and log them unless ``quiet`` is set."""
        if not quiet:
            log.info("%s: %s", name, json.dumps(metrics))
        write_text(
            self.spark,
            self.path("reports", f"{name}.json"),
            json.dumps(metrics, indent=2),
        )

    def read_report(self, name: str) -> dict | None:
        """Return a report's metrics, or None if the file is missing or was only partially written."""
        path = self.path("reports", f"{name}.json")
        try:
            return (
                json.loads(read_text(self.spark, path))
                if exists(self.spark, path)
                else None
            )
        except json.JSONDecodeError:
            return None
