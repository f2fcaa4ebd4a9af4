"""SQL expressions for scalar arithmetic."""

from collections.abc import Sequence
from functools import reduce

from foldwise.functions.sqltext import literal


def is_finite(value: str) -> str:
    """Check that ``value`` is neither infinite nor NaN, which Spark sorts above infinity. Null input returns null."""
    return f"abs({value}) < double('inf')"


def clip(value: str, low: float, high: float) -> str:
    """Clip a non-null ``value`` to the range [``low``, ``high``]."""
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def floor_as_double(value: str) -> str:
    """Return the floor of ``value`` as a double to avoid overflow on very large values."""
    return f"IF(abs({value}) < {literal(2.0**52)}, double(floor({value})), nanvl({value}, NULL))"


def smooth_clip(value: str, bound: float = 3.0) -> str:
    """Apply soft clipping, x / sqrt(1 + (x / bound)^2), which preserves sign and ordering."""
    return f"({value}) / hypot(1, ({value}) / {literal(bound)})"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Return the ratio of two counts, rounded half up. Uses integer arithmetic so exact halves round correctly."""
    scale = 10**decimals
    return f"(({2 * scale} * ({numerator}) + {denominator}) div nullif(2 * {denominator}, 0)) / {scale}"


def mean_ratio(numerators: Sequence[str], denominators: Sequence[str]) -> str:
    """Return the mean of count ratios as a decimal with scale 20, skipping zero denominators.

    With doubles, rounding error in the sum could break ties between equal means such as 1/10 + 2/10 and 3/10 + 0/10.
    Computing the ratios with four guard digits keeps ties and threshold comparisons exact.
    """
    ratios = [
        f"coalesce(CAST(try_divide(CAST({numerator} AS DECIMAL(38, 24)), CAST({denominator} AS DECIMAL(14, 0))) "
        "AS DECIMAL(28, 24)), 0)"
        for numerator, denominator in zip(numerators, denominators)
    ]
    total = reduce(
        lambda acc, ratio: f"CAST({acc} + {ratio} AS DECIMAL(28, 24))", ratios
    )
    n_valid = " + ".join(f"int({denominator} > 0)" for denominator in denominators)
    return f"round(try_divide({total}, CAST({n_valid} AS DECIMAL(4, 0))), 20)"


def digamma(value: str) -> str:
    """Approximate the digamma function for values >= 1 using six recurrence steps and the asymptotic series."""
    recurrence_sum = " + ".join(f"1 / ({value} + {shift})" for shift in range(6))
    x = f"double({value} + 6)"
    x_squared = f"({x} * {x})"
    series = (
        f"(1 / 12 - (1 / 120 - 1 / (252 * {x_squared})) / {x_squared}) / {x_squared}"
    )
    return f"(ln({x}) - 1 / (2 * {x}) - {series} - ({recurrence_sum}))"


def seeded_normal(salt: str, *keys: str) -> str:
    """Sample a standard normal value seeded by ``salt`` and the row's ``keys``, so task retries are deterministic."""

    def sample_uniform(salt_suffix: str) -> str:
        bits = f"shiftrightunsigned(xxhash64({literal(f'{salt}:{salt_suffix}')}, {', '.join(keys)}), 11)"
        return f"({bits} + 1) / {literal(2.0**53)}"

    return f"sqrt(-2 * ln({sample_uniform('radius')})) * cos(2 * pi() * {sample_uniform('angle')})"
