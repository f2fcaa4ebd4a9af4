"""Helpers for rendering identifiers and Python values as Spark SQL."""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Render a Python value as a SQL literal. Floats keep full precision; lists and tuples become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # An unescaped dollar sign would trigger Spark's variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        text = repr(float(value))
        return f"{text}D" if text[0].isdigit() else f"double('{text}')"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (list, tuple)):
        return array(map(literal, value))
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def is_in(value: str, choices: Iterable) -> str:
    """Build an IN predicate that tests ``value`` against the literals in ``choices``, or ``false`` if it is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def unnest(records: Iterable[dict[str, str]]) -> str:
    """Build an ``inline`` generator that emits one row per record. Each record maps column names to expressions."""
    structs = (
        f"struct({', '.join(f'{value} AS {quote(name)}' for name, value in record.items())})"
        for record in records
    )
    return f"inline({array(structs)})"


def aliased(expressions: dict[str, str]) -> list[str]:
    """Build a projection list from a mapping of aliases to expressions."""
    return [f"{value} AS {quote(name)}" for name, value in expressions.items()]


def in_wide_projection(expression: str) -> str:
    """Wrap an expression in an identity lambda to exclude its projection from whole-stage code generation.

    Use this on one column of a projection with hundreds of operations. Whole-stage codegen would put them all in a
    single method, and the JVM does not JIT-compile methods over 8,000 bytes, making it about 20x slower. A lambda
    anywhere in the projection makes Spark generate its code separately, split into small methods.
    """
    return f"transform(array({expression}), value -> value)[0]"


def over(partition_cols: Iterable[str], order_by: str | None = None) -> str:
    """Build an OVER clause. The frame is the whole partition, or a running frame if ``order_by`` is given."""
    column_list = ", ".join(map(quote, partition_cols))
    partition_clause = f"PARTITION BY {column_list}" if column_list else ""
    order_clause = f" ORDER BY {order_by} ROWS UNBOUNDED PRECEDING" if order_by else ""
    return f"OVER ({partition_clause}{order_clause})"
