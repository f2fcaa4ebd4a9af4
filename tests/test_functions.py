import math

import numpy as np
import pytest

from foldwise.functions import numeric, probability
from foldwise.functions.sqltext import is_in, literal, quote


def evaluate(spark, *expressions) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def test_sql_literals_round_trip(spark):
    strings = ["it's", "back\\slash", "${env:HOME}", "", "é\n"]
    values = [*strings, 0.1 + 0.2, 5e-324, math.inf, -(2**63), True, None, [1, 2]]
    assert evaluate(spark, *map(literal, values)) == values


def test_quote_escapes_special_characters_in_column_names(spark):
    name = "odd `name`.x"
    assert spark.range(1).selectExpr(f"7 AS {quote(name)}").selectExpr(
        quote(name)
    ).columns == [name]


def test_is_in_returns_false_for_empty_list(spark):
    assert evaluate(spark, is_in("1", []), is_in("'a'", ["a", "b"])) == [False, True]


def test_prediction_ties_resolve_to_lowest_class_index(spark):
    prediction_exprs = [
        probability.predict_class_index(literal([0.4, 0.4, 0.2]), 3),
        probability.predict_class_index(literal([0.2, 0.4, 0.4]), 3),
        probability.predict_class_index(literal([0.4, 0.4, 0.2]), 3, [1.0, 1.0, 2.5]),
        probability.predict_class_index("CAST(NULL AS ARRAY<DOUBLE>)", 3),
    ]
    assert evaluate(spark, *prediction_exprs) == [0, 1, 2, None]


def test_clipped_logits_are_finite(spark):
    logits = evaluate(
        spark, *(probability.clipped_logit(literal(p)) for p in (0.0, 0.5, 1.0, 0.75))
    )
    assert logits == pytest.approx([-30, 0, 30, math.log(3)])


def test_valid_vector_requires_one_finite_value_per_class(spark):
    vectors = [
        [0.0, 1.0],
        [1.0],
        [0.5, 0.25, 0.25],
        [None, 1.0],
        [math.nan, 1.0],
        [0.0, -math.inf],
        None,
    ]
    checks = (
        probability.is_valid_vector(f"CAST({literal(vector)} AS ARRAY<DOUBLE>)", 2)
        for vector in vectors
    )
    assert evaluate(spark, *checks) == [True, *[False] * 6]


def test_rounded_ratio_rounds_half_up(spark):
    ratios = numeric.rounded_ratio("201L", "200L", 2), numeric.rounded_ratio(
        "1L", "0L", 2
    )
    assert evaluate(spark, *ratios) == [1.01, None]


def test_equivalent_mean_ratios_are_exactly_equal(spark):
    def build_mean_expr(numerators, denominators):
        return numeric.mean_ratio(
            list(map(str, numerators)), list(map(str, denominators))
        )

    a, b, c, d, undefined_mean = evaluate(
        spark,
        build_mean_expr([1, 2], [10, 10]),
        build_mean_expr([3, 0], [10, 10]),
        build_mean_expr([1, 1, 1], [3, 3, 3]),
        build_mean_expr([2, 0, 0], [3, 7, 0]),
        build_mean_expr([0], [0]),
    )
    assert (a == b, c == d, undefined_mean) == (True, True, None)


def test_digamma_matches_harmonic_numbers(spark):
    points = [1, 2, 3, 50, 4000]
    expected = [sum(1 / k for k in range(1, n)) - np.euler_gamma for n in points]
    assert evaluate(spark, *(numeric.digamma(str(n)) for n in points)) == pytest.approx(
        expected, abs=1e-8
    )


def test_floor_preserves_values_beyond_bigint_range(spark):
    values = [-0.01, 0.01, 1e19, 2e19, math.nan]
    assert evaluate(spark, *(numeric.floor_as_double(literal(x)) for x in values)) == [
        -1,
        0,
        1e19,
        2e19,
        None,
    ]


def test_seeded_samples_are_standard_normal(spark):
    samples_df = spark.range(40_000).selectExpr(
        f"{numeric.seeded_normal('salt', 'id')} AS x"
    )
    moments = samples_df.selectExpr("avg(x)", "stddev(x)", "kurtosis(x) / 4").first()
    assert tuple(moments) == pytest.approx((0, 1, 0), abs=0.03)
