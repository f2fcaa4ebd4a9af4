"""A quality classifier learned from pairwise preferences (Bradley and Terry, 1952).

A text's Bradley-Terry *strength* is linear in its features, and one text is preferred to another with probability
sigmoid(difference of strengths). Preferences define a ranking but no decision threshold, so the cutoff is a quantile of
the strengths across the corpus. Texts are processed within their partitions and are never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_vectors
from foldwise.llm.text import Words, code_points, map_characters, map_texts
from foldwise.operators.quantiles import exact_quantiles
from foldwise.runtime import (
    aggregate,
    checkpoint,
    collect_summary,
    delete_checkpoint,
    create_local_df,
)

MAX_PAIRS = 20_000
SCORE_THRESHOLD = 0.3
QUANTILE_STEPS = 1000

# Character classes whose ratios are used as features. The first match applies; unmatched characters count as symbols.
_CHAR_CLASSES = (
    str.isupper,
    str.isalpha,
    str.isdigit,
    lambda character: character == "\n",
    str.isspace,
    lambda character: character in ".?",
    lambda character: character in ",;:",
    lambda character: character in "'\"()-",
    lambda character: character == "!",
)


def _classify_char(character: str) -> int:
    return next(
        (i for i, predicate in enumerate(_CHAR_CLASSES) if predicate(character)),
        len(_CHAR_CLASSES),
    )


def text_features(texts: Sequence[str]) -> np.ndarray:
    """Compute a row of length, character class, word length and repetition features per text; NaN if it has no words."""
    n = len(texts)
    n_classes = len(_CHAR_CLASSES) + 1
    words = Words.of(texts)
    n_chars = np.array([len(text) for text in texts], np.int64)
    n_words = np.diff(words.bounds)
    classes = map_characters(code_points("".join(texts)), _classify_char, np.uint8)
    counts = np.bincount(
        np.repeat(np.arange(n) * n_classes, n_chars) + classes, minlength=n * n_classes
    ).reshape(n, n_classes)

    def mean_per_word(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, n) / np.maximum(n_words, 1)

    def duplicate_ngram_ratio(ngram_size: int) -> np.ndarray:
        positions, hashes = words.grams(ngram_size)
        keys = np.sort(
            words.owner[positions].astype(np.int64) << 40
            | (hashes >> 24).astype(np.int64)
        )
        return mean_per_word(keys[1:][keys[1:] == keys[:-1]] >> 40)

    lengths = words.ends - words.starts
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )
    ratios = np.column_stack(
        [
            counts / np.maximum(n_chars, 1)[:, None],
            mean_per_word(words.owner, lengths <= 3),
            mean_per_word(words.owner, lengths >= 15),
            mean_per_word(words.owner[1:], repeats_previous),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
        ]
    )
    features = np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(n_words),
            np.log1p(mean_per_word(words.owner, lengths)),
        ]
    )
    return np.where(n_words[:, None] > 0, features, np.nan)


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per feature."""

    weights: tuple[float, ...]

    def strength(self, text: Column | str) -> Column:
        """Return the Bradley-Terry strength (higher is better), or null if the text is null or has no words."""
        weights = np.array(self.weights)
        strength = map_texts(
            text,
            lambda texts: (text_features(texts) * weights).sum(axis=1),
            pa.float64(),
        )
        return F.nanvl(strength, F.lit(None))


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker with a strength cutoff (``cut``) at the given ``quantile`` of a corpus."""

    ranker: Ranker
    quantile: float
    cut: float
    pass_mark: float = SCORE_THRESHOLD

    def score(self, text: Column | str) -> Column:
        """Return a score in [0, 1] that increases with strength: ``pass_mark`` at the cutoff, 0 if there are no words."""
        return self.score_of_strength(self.ranker.strength(text))

    def score_of_strength(self, strength: Column) -> Column:
        """Convert a precomputed strength to a score."""
        odds_against = (1 - self.pass_mark) * F.exp(self.cut - strength)
        return F.coalesce(self.pass_mark / (self.pass_mark + odds_against), F.lit(0.0))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``kept`` columns, which depend only on the text. Texts exactly at the cutoff are kept.

        Texts are scored without truncation, and empty input produces empty output.
        """
        return docs.withColumn("score", self.score("text")).withColumn(
            "kept", F.col("score") >= self.pass_mark
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that meet the score threshold, unchanged."""
        return docs.filter(self.score("text") >= self.pass_mark)


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )


def preferences_from_labels(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, n_rounds: int = 8
) -> DataFrame:
    """Sample at most ``max_pairs`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (``quality`` 0).

    Each round hashes the labelled ids into about as many buckets as the minority class has ids, and each bucket that
    contains both classes yields one pair. Rows with a null id or any other quality value are ignored.
    """
    labels = _filter_valid_labels(labels)
    n_rounds = min(n_rounds, max_pairs)
    n_minority = min(
        aggregate(labels, [], "count_if(quality = 0)", "count_if(quality = 1)").first()
    )
    bucketed = labels.selectExpr(
        "*", f"explode(sequence(1, {n_rounds})) AS deal"
    ).selectExpr(
        "*",
        "xxhash64(doc_id, deal) AS draw",
        f"pmod(draw, {max(1, min(n_minority, max_pairs // n_rounds))}) AS hand",
    )
    pairs = aggregate(
        bucketed,
        ["deal", "hand"],
        "min_by(doc_id, draw) FILTER (WHERE quality = 1) AS winner",
        "min_by(doc_id, draw) FILTER (WHERE quality = 0) AS loser",
    )
    return pairs.select("winner", "loser").dropna()


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker by minimising logistic loss on the feature differences between each ``winner`` and ``loser``.

    Uses a deterministic sample of at most ``max_pairs`` preferences. A pair is skipped if either id has no text
    containing words. Duplicate ids resolve to the row with the smallest feature vector. If no pairs remain, all texts
    get the same strength.
    """
    sampled = preferences.select("winner", "loser").orderBy(
        F.xxhash64("winner", "loser"), "winner", "loser"
    )
    pairs = sampled.limit(max_pairs).collect()
    ids = create_local_df(
        docs.sparkSession,
        {(doc_id,) for pair in pairs for doc_id in pair},
        "doc_id BIGINT",
    )
    features_df = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(
        "doc_id",
        map_texts(
            "text",
            lambda texts: to_vectors(text_features(texts)),
            pa.list_(pa.float64()),
        ).alias("x"),
    )
    feature_rows = aggregate(features_df, ["doc_id"], "min(x)").collect()
    features = {
        doc_id: np.array(x) for doc_id, x in feature_rows if not math.isnan(x[0])
    }
    differences = [
        features[winner] - features[loser]
        for winner, loser in pairs
        if {winner, loser} <= features.keys()
    ]
    if not differences:
        return Ranker((0.0,) * text_features([""]).shape[1])
    return Ranker(
        tuple(_fit_newton_weights(np.array(differences), l2_penalty).tolist())
    )


def _fit_newton_weights(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    # The minimum scale prevents features with near-zero variance in the sample from getting huge weights.
    scale = np.sqrt((differences**2).mean(axis=0)) + 0.05
    x = differences / scale
    weights = np.zeros(differences.shape[1])
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, x @ weights))
        hessian = (x.T * (error_prob * (1 - error_prob))) @ x / len(
            x
        ) + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, x.T @ error_prob / len(x) - l2_penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def calibrate_at_quantile(
    ranker: Ranker, docs: DataFrame, quantile: float, threshold: float = SCORE_THRESHOLD
) -> QualityClassifier:
    """Build a classifier that rejects texts below the exact ``quantile`` of the strengths of all ``docs``."""
    if not 0 <= quantile <= 1:
        raise ValueError("the quantile must lie between 0 and 1")
    (cutoff,) = _compute_cutoffs(_compute_strengths(ranker, docs), [Fraction(quantile)])
    return QualityClassifier(ranker, quantile, cutoff, threshold)


def calibrate_at_best_quantile(
    ranker: Ranker,
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = SCORE_THRESHOLD,
) -> QualityClassifier:
    """Set the cutoff at the quantile of ``docs`` (in steps of 0.001) that minimises the error cost on ``labels``.

    A false positive (keeping a bad text) costs ``threshold`` and a false negative costs ``1 - threshold``. Among tied
    cutoffs, the one closest to their midpoint is chosen. With no negative labels, the cutoff is the minimum strength.
    """
    strengths = _compute_strengths(ranker, docs)
    classifier = _select_best_cutoff(ranker, strengths, labels, threshold)
    delete_checkpoint(strengths)
    return classifier


def _select_best_cutoff(
    ranker: Ranker, strengths: DataFrame, labels: DataFrame, threshold: float
) -> QualityClassifier:
    cutoffs = _compute_cutoffs(
        strengths,
        [Fraction(step, QUANTILE_STEPS) for step in range(QUANTILE_STEPS + 1)],
    )
    cutoffs, steps = np.unique(cutoffs, return_index=True)
    bucketizer = Bucketizer(
        splits=[-math.inf, *cutoffs.tolist(), math.inf],
        inputCol="strength",
        outputCol="bucket",
    )
    labelled = bucketizer.transform(
        strengths.dropna().join(_filter_valid_labels(labels).distinct(), "doc_id")
    )
    counts = np.zeros((2, len(cutoffs) + 1))
    for quality, bucket, n in collect_summary(
        labelled.groupBy("quality", "bucket").count(), "strength buckets"
    ):
        counts[quality, int(bucket)] = n
    true_negatives, false_negatives = counts.cumsum(axis=1)[:, :-1]
    cost = (1 - threshold) * false_negatives - threshold * true_negatives
    candidates = (
        np.flatnonzero(cost == cost.min()) if counts[0].any() else np.array([0])
    )
    best_index = candidates[
        np.abs(cutoffs[candidates] - cutoffs[candidates[[0, -1]]].mean()).argmin()
    ]
    return QualityClassifier(
        ranker,
        int(steps[best_index]) / QUANTILE_STEPS,
        float(cutoffs[best_index]),
        threshold,
    )


def _compute_strengths(ranker: Ranker, docs: DataFrame) -> DataFrame:
    return checkpoint(docs.select("doc_id", ranker.strength("text").alias("strength")))


def _compute_cutoffs(strengths: DataFrame, fractions: list[Fraction]) -> list[float]:
    quantiles = exact_quantiles(strengths, ["strength"], fractions)["strength",]
    return [quantiles.linear(fraction) or 0.0 for fraction in fractions]


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityClassifier:
    """Train a classifier on at most ``max_pairs`` preferences sampled from labels (``doc_id``, ``quality`` 0 or 1)."""
    ranker = fit_ranker(docs, preferences_from_labels(labels, max_pairs), max_pairs)
    return calibrate_at_best_quantile(ranker, docs, labels)


def train_and_score(
    docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Train a classifier as in :func:`train_classifier` and return ``doc_id``, ``score`` and ``kept`` for each row.

    Reuses the strengths computed for calibration to avoid extracting features again.
    """
    ranker = fit_ranker(docs, preferences_from_labels(labels, max_pairs), max_pairs)
    strengths = _compute_strengths(ranker, docs)
    score = _select_best_cutoff(
        ranker, strengths, labels, SCORE_THRESHOLD
    ).score_of_strength(F.col("strength"))
    return strengths.select(
        "doc_id", score.alias("score"), (score >= SCORE_THRESHOLD).alias("kept")
    )
