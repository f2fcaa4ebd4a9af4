"""Storage for ensemble member predictions: a Parquet table partitioned by ``member`` and ``split``."""

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.sqltext import is_in, literal
from foldwise.runtime import aggregate, collect_summary, create_local_df
from foldwise.sources.filesystem import list_folder, escape_glob, exists

_SCHEMA = "id BIGINT, proba ARRAY<DOUBLE>, save_id BIGINT, saved_at TIMESTAMP, member STRING, split STRING"
_PARTITION_COLUMNS = ["member", "split"]
_MANAGED_PREFIXES = ("member=", "_", ".spark-staging-")


@dataclass(frozen=True)
class MemberStore:
    """Parquet store of members' predicted probabilities. Filtering by member scans only the matching partitions."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read ``member``, ``split``, ``id``, ``proba`` and, for merged rows, ``save_id`` and ``saved_at``."""
        if exists(self.spark, self.folder):
            df = self.spark.read.schema(_SCHEMA).parquet(escape_glob(self.folder))
        else:
            df = create_local_df(self.spark, [], _SCHEMA)
        # Spark stores an empty-string partition value as null.
        return df.selectExpr(
            *(f"coalesce({name}, '') AS {name}" for name in _PARTITION_COLUMNS),
            "* EXCEPT (member, split)",
        )

    def write(self, predictions: DataFrame) -> None:
        """Overwrite the (member, split) partitions present in ``predictions``, leaving all others unchanged."""
        self._save(
            predictions.select(*_PARTITION_COLUMNS, "id", "proba"),
            "overwrite",
            "dynamic",
        )

    def replace_all(self, predictions: DataFrame, element_type: str = "DOUBLE") -> None:
        """Overwrite the entire store with ``predictions``. An ``element_type`` of ``FLOAT`` halves its size.

        Raises ``FileExistsError`` without writing if the folder contains anything other than a member store.
        """
        if unmanaged := [
            name
            for name in list_folder(self.spark, self.folder)
            if not name.startswith(_MANAGED_PREFIXES)
        ]:
            raise FileExistsError(
                f"{self.folder} is not a member store: it holds {unmanaged[0]}"
            )
        df = predictions.selectExpr(
            *_PARTITION_COLUMNS, "id", f"CAST(proba AS ARRAY<{element_type}>) AS proba"
        )
        self._save(df, "overwrite", "static")

    def current_saves(self, split: str) -> dict[str, int | None]:
        """Return each member's stored save id for ``split``, or None for a member that was written directly."""
        saves_df = aggregate(
            self.read().filter(f"split = {literal(split)}"), ["member"], "max(save_id)"
        )
        return dict(map(tuple, collect_summary(saves_df, "members")))

    def merge(self, saves_df: DataFrame) -> dict[tuple[str, str], int]:
        """Upsert saves (predictions with a ``save_id`` and ``saved_at``), which may be out of order or duplicated.

        The latest save per (member, split) is used, with ties broken by highest save id. A newer save overwrites the
        partition, additional rows of the stored save are appended, and an older save is ignored. The merge is
        idempotent, so it is safe to retry after an interruption.

        Returns the id of each applied save, keyed by (member, split).
        """
        incoming = _get_latest_saves(saves_df)
        stored_df = self.read().filter(
            is_in("member", {member for member, _ in incoming})
        )
        stored = _get_latest_saves(stored_df.filter("save_id IS NOT NULL"))
        to_overwrite = {
            key: save
            for key, save in incoming.items()
            if key not in stored or save > stored[key]
        }
        to_append = {
            key: save for key, save in incoming.items() if save == stored.get(key)
        }
        if to_append:
            existing_df = stored_df.filter(
                is_in("member", {member for member, _ in to_append})
            )
            self._save(
                self._rows_of(saves_df, to_append).join(
                    existing_df, [*_PARTITION_COLUMNS, "id"], "left_anti"
                ),
                "append",
                "dynamic",
            )
        if to_overwrite:
            self._save(self._rows_of(saves_df, to_overwrite), "overwrite", "dynamic")
        return {
            key: save_id for key, (_, save_id) in (to_append | to_overwrite).items()
        }

    def _rows_of(self, saves_df: DataFrame, selected_saves: dict) -> DataFrame:
        keys_df = create_local_df(
            self.spark,
            ((*key, *save) for key, save in selected_saves.items()),
            "member STRING, split STRING, micros BIGINT, save_id BIGINT",
        )
        df = saves_df.selectExpr("*", "unix_micros(saved_at) AS micros").join(
            F.broadcast(keys_df), keys_df.columns
        )
        return df.select(
            *_PARTITION_COLUMNS, "id", "proba", "save_id", "saved_at"
        ).dropDuplicates([*_PARTITION_COLUMNS, "id"])

    def _save(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        # A unique attempt id prevents this write from committing files left behind by a killed write.
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        df.write.mode(mode).options(**options).partitionBy(*_PARTITION_COLUMNS).parquet(
            self.folder
        )


def _get_latest_saves(df: DataFrame) -> dict[tuple[str, str], tuple[int, int]]:
    """Return the latest (timestamp in microseconds, save id) for each (member, split)."""
    saves_df = aggregate(
        df, [*_PARTITION_COLUMNS, "save_id"], "max(unix_micros(saved_at)) AS micros"
    )
    latest_df = aggregate(saves_df, _PARTITION_COLUMNS, "max(struct(micros, save_id))")
    return {
        (member, split): tuple(save)
        for member, split, save in collect_summary(latest_df, "saved members")
    }
