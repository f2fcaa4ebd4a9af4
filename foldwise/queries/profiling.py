"""Data profiling and drift checks for the object tables."""

from pyspark.sql import DataFrame, SparkSession

from foldwise import sky
from foldwise.dataset import tagged_union
from foldwise.functions.numeric import floor_as_double
from foldwise.functions.sqltext import literal
from foldwise.operators import drift, information, profile
from foldwise.operators.derived import difference_exprs, with_features
from foldwise.operators.quantiles import approximate_quantiles
from foldwise.plans.exploration import explore
from foldwise.runtime import checkpoint
from foldwise.sources.catalog import clean_external
from foldwise.sources.tables import Tables
from foldwise.sources.workspace import Workspace

# Maps each object table to its id column.
OBJECT_TABLES = {"sky_train": "id", "sky_test": "id", "sky_external": "obj_id"}

PROFILED_PERCENTILES = [1, 25, 50, 75, 99]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column types and null counts of the three object tables."""
    tables = Tables(spark, data_dir)
    return tagged_union(
        {name: profile.column_profile(tables[name]) for name in OBJECT_TABLES},
        "table_name",
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with duplicate content and rows with duplicate ids in each object table."""
    tables = Tables(spark, data_dir)
    counts = {
        name: profile.duplicate_counts(tables[name], key)
        for name, key in OBJECT_TABLES.items()
    }
    return tagged_union(counts, "table_name")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for each measurement."""
    return profile.describe_numeric(
        Tables(spark, data_dir)["sky_train"], sky.MEASUREMENTS
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage of each class, ranked by descending count."""
    return profile.class_distribution(Tables(spark, data_dir)["sky_train"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurements."""
    return profile.correlation_matrix(
        Tables(spark, data_dir)["sky_train"], sky.MEASUREMENTS
    )


def class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, median and 1st and 99th percentiles of redshift for each class."""
    return profile.class_quantiles(Tables(spark, data_dir)["sky_train"], "redshift")


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for redshift by class."""
    return profile.box_summary(Tables(spark, data_dir)["sky_train"], "redshift")


def high_redshift_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of stars with an implausibly high redshift."""
    rate_df = profile.conditional_rate(
        Tables(spark, data_dir)["sky_train"], sky.IS_STAR, sky.IS_HIGH_REDSHIFT
    )
    return rate_df.toDF("n_stars", "n_high", "percentage")


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each categorical feature within each class."""
    return profile.class_crosstab(
        Tables(spark, data_dir)["sky_train"], sky.CATEGORICALS, sky.CLASSES
    )


def _load_labelled_with_colors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    color_exprs = difference_exprs(sky.ADJACENT_COLORS)
    return with_features(Tables(spark, data_dir).labelled(), color_exprs), [
        *sky.MEASUREMENTS,
        *color_exprs,
    ]


def color_color_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D colour-colour histogram of all labelled objects, using 0.1 by 0.1 bins."""
    return profile.class_density(
        _load_labelled_with_colors(spark, data_dir)[0], "g_r", "r_i", cells_per_unit=10
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measurements, colours and categorical features by mutual information with the class."""
    labelled_df, numeric_cols = _load_labelled_with_colors(spark, data_dir)
    return information.binned_information(
        labelled_df, numeric_cols, sky.CATEGORICALS, sky.N_CLASSES
    )


def mutual_information_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information with the class for each measurement and colour, using nearest neighbours."""
    labelled_df, numeric_cols = _load_labelled_with_colors(spark, data_dir)
    return information.neighbor_information(labelled_df, numeric_cols, sky.N_CLASSES)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the relative frequency of each categorical level between the training and test tables."""
    dataset = Tables(spark, data_dir).dataset()
    return drift.level_shares(dataset.train, dataset.test, sky.CATEGORICALS, decimals=4)


def median_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each measurement in the training and test tables."""
    dataset = Tables(spark, data_dir).dataset()
    return drift.medians(
        {"train": dataset.train, "test": dataset.test}, sky.MEASUREMENTS
    )


def external_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class medians between the external catalogue and the training table.

    Use this to check for distribution shift before training on the external data.
    """
    tables = Tables(spark, data_dir)
    external_df = checkpoint(
        clean_external(tables["sky_external"], sky.SPEC, sky.MISSING_MARKER)
    )
    return drift.class_shift(
        tables["sky_train"], external_df, sky.MEASUREMENTS, sky.CLASSES
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measurement in the training and test tables, using single-pass sketches."""
    dataset = Tables(spark, data_dir).dataset()
    probabilities = [percent / 100 for percent in PROFILED_PERCENTILES]
    tables = {"train": dataset.train, "test": dataset.test}
    quantiles_df = tagged_union(
        {
            split: approximate_quantiles(df, sky.MEASUREMENTS, probabilities)
            for split, df in tables.items()
        },
        "split",
    )
    return quantiles_df.selectExpr(
        "*", f"posexplode({literal(PROFILED_PERCENTILES)}) AS (position, pct)"
    ).selectExpr("split", "feature", "pct", "n_values", "quantiles[position] AS value")


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bucketed and crossed feature, to size dictionaries before building them."""
    column_groups = [*([name] for name in sky.MEASUREMENTS), *sky.SPEC.crosses.values()]
    level_exprs = {
        "_".join(columns): [floor_as_double(column) for column in columns]
        for columns in column_groups
    }
    return profile.approximate_level_counts(
        Tables(spark, data_dir)["sky_train"], level_exprs
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all profiles of the training and test tables and return nine summary metrics."""
    rates = {"high_redshift_star_share": (sky.IS_STAR, sky.IS_HIGH_REDSHIFT)}
    return explore(
        Tables(spark, data_dir).dataset(),
        Workspace.at(spark, output),
        focus="redshift",
        rates=rates,
    )
