"""Readers for the Parquet tables in a data folder. Explicit schemas avoid reading data for schema inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldwise import sky
from foldwise.dataset import Dataset, with_label
from foldwise.sources.filesystem import safe_join, escape_glob, exists

_MEASUREMENT_FIELDS = ", ".join(f"{name} DOUBLE" for name in sky.MEASUREMENTS)
_OBJECT_FIELDS = (
    f"id BIGINT, {_MEASUREMENT_FIELDS}, spectral_type STRING, galaxy_population STRING"
)
_PREDICTION_FIELDS = "split STRING, id BIGINT, proba ARRAY<DOUBLE>"

SCHEMAS = {
    "sky_train": f"{_OBJECT_FIELDS}, class STRING",
    "sky_test": _OBJECT_FIELDS,
    "sky_external": f"obj_id BIGINT, {_MEASUREMENT_FIELDS}, class STRING, remarks STRING",
    "member_predictions": f"member STRING, {_PREDICTION_FIELDS}",
    "member_saves": f"save_id BIGINT, member STRING, {_PREDICTION_FIELDS}, saved_at TIMESTAMP",
    "epoch_predictions": (
        f"run_id BIGINT, config STRING, replica INT, fold INT, epoch INT, {_PREDICTION_FIELDS}, logged_at TIMESTAMP"
    ),
    "csv_lines": "path STRING, piece BIGINT, line_no BIGINT, line STRING",
    "npy_pieces": "path STRING, piece BIGINT, content BINARY",
    "base_manifest": "path STRING, member STRING, split STRING, layout STRING, class_columns ARRAY<STRING>",
    "submission_scores": (
        "submission_id BIGINT, member STRING, submitted_at TIMESTAMP, public_score DOUBLE, note STRING"
    ),
    "model_weights": (
        "head INT, term STRING, center DOUBLE, factor DOUBLE, w_galaxy DOUBLE, w_qso DOUBLE, w_star DOUBLE"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reader for a data folder that stores each table as a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self._existing_path(name))
        )

    def dataset(self) -> Dataset:
        """Return the training and test sets as a ``Dataset``."""
        return Dataset(self["sky_train"], self["sky_test"], sky.SPEC)

    def labelled_dataset(self) -> Dataset:
        """Return a ``Dataset`` with an empty test set, for jobs that must also run before test data is available."""
        train_df = self["sky_train"]
        return Dataset(train_df, train_df.drop("class").filter("false"), sky.SPEC)

    def labelled(self) -> DataFrame:
        """Return the training set with a ``label`` column."""
        return with_label(self["sky_train"], sky.CLASSES)

    def labels(self) -> DataFrame:
        """Return the ``id`` and ``label`` columns of the training set."""
        return self.labelled().select("id", "label")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream, optionally limiting the number of new files per micro-batch."""
        folder, _, basename = self._existing_path(name).rpartition("/")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A file stream requires a folder or a glob; a glob with one alternative also matches a single file.
        return reader.parquet(escape_glob(folder) + "/{" + basename + "}")

    def _existing_path(self, name: str) -> str:
        path = safe_join(self.folder, f"{name}.parquet")
        if not exists(self.spark, path):
            raise FileNotFoundError(f"the table {name} is missing: there is no {path}")
        return path
