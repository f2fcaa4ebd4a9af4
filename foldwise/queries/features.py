"""Cross-validation folds, sampling and feature engineering for the sky objects."""

from pyspark.sql import DataFrame, SparkSession

from foldwise import sky
from foldwise.dataset import Dataset
from foldwise.functions.probability import class_index
from foldwise.functions.sqltext import aliased, literal
from foldwise.operators import binning, derived, encoding, matrices, scaling, splits
from foldwise.runtime import run_concurrently
from foldwise.sources.tables import Tables

# A sample of at most this many rows is enough for a scatter plot.
PLOT_ROWS = 5_000

APPROXIMATE_BINS = 100

_KEY = ["split", "id"]


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the five stratified folds that all models share, so that their out-of-fold scores are comparable."""
    return splits.stratified_folds(
        Tables(spark, data_dir)["sky_train"].select("id", "class")
    )


def fold_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation rows of each fold."""
    train = Tables(spark, data_dir)["sky_train"].select("id", "class")
    fold_rows = splits.expand_fold_splits(
        splits.stratified_folds(train),
        splits.count_nonempty_folds(splits.value_counts(train, "class")),
    )
    return fold_rows.select("fold", "id", "class", "side")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a uniform sample of exactly 5,000 labelled rows, or half of all labelled rows if that is fewer."""
    train = Tables(spark, data_dir)["sky_train"]
    total = train.count()
    sample_condition = splits.uniform_sample_condition(
        train, min(PLOT_ROWS, total // 2), total=total
    )
    return train.selectExpr("id", "class", f"{sample_condition} AS sampled")


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a sample of exactly 90% of the labelled rows, stratified by class; the rest form the holdout set."""
    train = Tables(spark, data_dir)["sky_train"]
    counts = splits.value_counts(train, "class")
    sample_size = sum(counts.values()) * 9 // 10
    quotas = splits.proportional_quotas(counts, sample_size)
    return train.selectExpr(
        "id",
        "class",
        f"bigint(get({literal(list(quotas.values()))}, {class_index('class', list(quotas))})) AS quota",
        f"{splits.stratified_sample_condition(train, 'class', sample_size, counts=counts)} AS kept",
    )


def level_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categorical levels across train and test, with the shared codes used by tree models."""
    level_exprs = {name: name for name in sky.CATEGORICALS}
    return encoding.list_levels(
        encoding.fit_sorted(Tables(spark, data_dir).dataset().both(), level_exprs)
    )


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tree model inputs for train and test: measurements, colours, shared category codes and the label."""
    data = Tables(spark, data_dir).dataset()
    (features, codes), counts = run_concurrently(
        spark,
        lambda: matrices.tree_features(data.both(), sky.SPEC),
        lambda: splits.value_counts(data.train, "class"),
    )
    colors = derived.difference_exprs(sky.ADJACENT_COLORS)
    label = class_index("class", list(counts))
    return features.selectExpr(
        *_KEY, *sky.MEASUREMENTS, *colors, *codes, f"{label} AS label"
    )


def color_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six colours and two brightness-to-redshift ratios for each object."""
    features = {
        **derived.difference_exprs(sky.SIX_COLORS),
        **derived.ratios(sky.SPEC.ratios),
    }
    return (
        Tables(spark, data_dir).dataset().both().selectExpr(*_KEY, *aliased(features))
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's class index and a sample weight that gives all classes equal total weight."""
    return derived.with_balanced_weights(
        Tables(spark, data_dir)["sky_train"].select("id", "class")
    )


def _encode_first_seen(data: Dataset, level_exprs: dict[str, str]) -> DataFrame:
    return encoding.with_codes(
        data.both(), encoding.fit_first_seen(data.train, level_exprs)
    ).select(*_KEY, *level_exprs)


def first_seen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical columns of train and test in order of first appearance in the training table."""
    return _encode_first_seen(
        Tables(spark, data_dir).dataset(), encoding.categorical_level_exprs(sky.SPEC)
    )


def floor_bucket_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each measurement's integer bucket in order of first appearance in the training table."""
    return _encode_first_seen(
        Tables(spark, data_dir).dataset(), encoding.bucket_level_exprs(sky.MEASUREMENTS)
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise declination into 100 and 500 quantile bins, fitted on the training table."""
    data = Tables(spark, data_dir).dataset()
    bins = binning.fit_quantile_bins(data.train, encoding.get_bin_specs(sky.SPEC))
    return binning.with_bins(data.both(), bins).select(*_KEY, *bins)


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise declination into 100 approximate quantile bins, fitted in a single pass."""
    data = Tables(spark, data_dir).dataset()
    declinations = data.both().select(*_KEY, "delta")
    bins = binning.fit_approximate_bins(data.train, "delta", APPROXIMATE_BINS)
    return (
        declinations.selectExpr("*", "-1 AS delta_bin")
        if bins is None
        else binning.with_bins(declinations, {"delta_bin": bins})
    )


def cross_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each object's sky-position and brightness feature crosses in order of first appearance."""
    data = Tables(spark, data_dir).dataset()
    codebook = encoding.fit_crosses(data.train, sky.SPEC)
    return codebook.apply(data.both()).select(*_KEY, *codebook.crosses)


def code_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded column's cardinality and the number of out-of-range codes that would be clipped."""
    data = Tables(spark, data_dir).dataset()
    codebook = encoding.fit_codebook(data.train, sky.SPEC)
    return encoding.code_cardinalities(
        codebook.apply(data.both()), list(codebook.n_levels)
    )


def one_hot_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the code columns with at most ten levels."""
    data = Tables(spark, data_dir).dataset()
    return encoding.one_hot_small(
        data.both(), encoding.fit_codebook(data.train, sky.SPEC), _KEY
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the two feature crosses per fold, with smoothing. A row's encoding never uses its own label."""
    tables = Tables(spark, data_dir)
    required_columns = [
        "id",
        *(column for pair in sky.SPEC.crosses.values() for column in pair),
    ]
    data = Dataset(
        tables["sky_train"].select(*required_columns, "class"),
        tables["sky_test"].select(*required_columns),
        sky.SPEC,
    )
    encoded = matrices.encode_folds(data, encoding.fit_crosses)
    return encoded.rows.select("fold", "side", "id", *encoded.numeric)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the train and test measurements using the training median and interquartile range."""
    data = Tables(spark, data_dir).dataset()
    scales = scaling.fit_scales(data.train, sky.MEASUREMENTS)
    return scaling.robust_scale(data.both().select(*_KEY, *sky.MEASUREMENTS), scales)


def smooth_clip_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth-clip the scaled measurements and return them before and after row-wise L2 normalisation."""
    clipped = scaling.apply_smooth_clip(robust_scale(spark, data_dir), sky.MEASUREMENTS)
    with_norm = clipped.selectExpr(
        "*", f"{scaling.l2_norm_expr(sky.MEASUREMENTS)} AS length"
    )
    unpivoted = scaling.unpivot_features(
        with_norm, [*_KEY, "length"], sky.MEASUREMENTS, "clipped"
    )
    return unpivoted.selectExpr(
        *_KEY, "feature", "clipped", "clipped / length AS normalized"
    )


def periodic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four seeded cosine features for each scaled measurement."""
    return scaling.periodic_features(
        robust_scale(spark, data_dir), _KEY, sky.MEASUREMENTS
    )


def fold_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leakage-free network inputs per fold: 22 scaled numerics and 14 codes for train, validation and test."""
    return matrices.fold_feature_matrix(Tables(spark, data_dir).dataset()).rows.drop(
        "label"
    )
