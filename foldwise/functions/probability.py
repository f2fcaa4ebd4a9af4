"""SQL expressions for class names, class indices and probability vectors."""

from collections.abc import Sequence

from foldwise.functions.numeric import clip, is_finite
from foldwise.functions.sqltext import array, literal, quote

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logit, which is then clipped to [-bound, bound].
LOGIT_EPSILON = 1e-15
LOGIT_BOUND = 30.0


def class_index(name: str, classes: Sequence[str]) -> str:
    """Return the zero-based index of a class name in ``classes``, or null if it is not found."""
    return f"int(nullif(array_position(CAST({literal(classes)} AS ARRAY<STRING>), {name}), 0) - 1)"


def class_name(index: str, classes: Sequence[str]) -> str:
    """Return the class name at ``index`` in ``classes``."""
    return f"get({literal(classes)}, {index})"


def elements(proba: str, n_classes: int) -> list[str]:
    """Return one element expression per class. Out-of-bounds elements evaluate to null."""
    return [f"get({proba}, {index})" for index in range(n_classes)]


def all_finite(values: Sequence[str]) -> str:
    """Check that every value is finite. Never evaluates to null."""
    return f"coalesce({' AND '.join(map(is_finite, values))}, false)"


def is_valid_vector(proba: str, n_classes: int) -> str:
    """Check that a vector has exactly one finite value per class. Never evaluates to null."""
    return f"({all_finite(elements(proba, n_classes))} AND size({proba}) = {n_classes})"


def valid_vector_or_null(proba: str, n_classes: int) -> str:
    """Return the vector if it is valid, otherwise null."""
    return f"IF({is_valid_vector(proba, n_classes)}, {proba}, NULL)"


def class_columns(proba: str, classes: Sequence[str], prefix: str = "p") -> list[str]:
    """Build a projection that expands a vector into columns named ``<prefix>_<class>``."""
    values = elements(proba, len(classes))
    return [
        f"{value} AS {quote(name)}"
        for value, name in zip(values, class_column_names(prefix, classes))
    ]


def class_column_names(prefix: str, classes: Sequence[str]) -> list[str]:
    """Return ``<prefix>_<class>`` column names, with the class name lowercased."""
    return [f"{prefix}_{name.lower()}" for name in classes]


def predict_class_index(
    proba: str, n_classes: int, multipliers: Sequence[float] | None = None
) -> str:
    """Return the argmax after applying any class multipliers. Ties use the lowest index; a null vector returns null."""
    scores = elements(proba, n_classes)
    if multipliers is not None:
        scores = [
            f"{score} * {literal(multiplier)}"
            for score, multiplier in zip(scores, multipliers)
        ]
    max_score = f"greatest({', '.join(scores)})"
    return f"CASE {' '.join(f'WHEN {score} = {max_score} THEN {index}' for index, score in enumerate(scores))} END"


def predict_class_name(
    proba: str, classes: Sequence[str], multipliers: Sequence[float] | None = None
) -> str:
    """Return the name of the class selected by :func:`predict_class_index`."""
    return class_name(predict_class_index(proba, len(classes), multipliers), classes)


def clipped_logit(probability: str) -> str:
    """Return ln(p / (1 - p)), clipped to stay finite at 0 and 1."""
    p = clip(probability, LOGIT_EPSILON, 1 - LOGIT_EPSILON)
    return clip(f"ln({p} / (1 - {p}))", -LOGIT_BOUND, LOGIT_BOUND)


def weighted_sum(vectors: Sequence[str], weights: Sequence[str], n_classes: int) -> str:
    """Return the element-wise weighted sum of vectors. Terms are added in order because rounding can affect ties."""
    return array(
        " + ".join(
            f"{weight} * get({vector}, {index})"
            for vector, weight in zip(vectors, weights)
        )
        for index in range(n_classes)
    )


def vector_mean(vectors: Sequence[str], n_classes: int) -> str:
    """Return the element-wise mean of vectors."""
    return array(
        f"({' + '.join(f'get({vector}, {index})' for vector in vectors)}) / {len(vectors)}"
        for index in range(n_classes)
    )


def divide_by_priors(
    probabilities: Sequence[str], class_counts: Sequence[int]
) -> list[str]:
    """Divide each probability by its class prior and renormalize to sum to 1. Classes with no rows get 0."""
    total = sum(class_counts)
    adjusted = [
        f"({probability}) / {literal(count / total)}" if count else "0D"
        for probability, count in zip(probabilities, class_counts)
    ]
    return [f"try_divide({value}, {' + '.join(adjusted)})" for value in adjusted]
