"""SQL expression and join helpers shared by the text operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``body``, so ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def indexes(start: str, end: str) -> str:
    """Build SQL for the integer range ``[start, end)``, which is empty if ``end <= start``."""
    return f"IF({end} > {start}, sequence({start}, {end} - 1), array())"


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Build SQL for the n + 1 prefix sums of n non-negative integers, starting at 0, or a scan with a custom ``combine``.

    Appending to an array copies it, so values are scanned in about sqrt(n) blocks, followed by a scan of block totals.
    """

    def scan(array: str) -> str:
        step = combine.format("element_at(totals, -1)", "x")
        return (
            f"aggregate({array}, array(0), (totals, x) -> array_append(totals, {step}))"
        )

    blocks = f"transform(sequence(0, size(xs), width), origin -> {scan('slice(xs, origin + 1, width)')})"
    total = combine.format("carried[i div width]", "blocks[i div width][i % width]")
    body = f"transform(sequence(0, size(xs)), i -> {total})"
    body = let(
        "carried", scan("transform(blocks, block -> element_at(block, -1))"), body
    )
    return let(
        "xs",
        values,
        let("width", "int(sqrt(size(xs))) + 16", let("blocks", blocks, body)),
    )


def row_key(doc_id: str = "doc_id", text_hash: str = "xxhash64(text)") -> str:
    """Build SQL for a document key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return f"concat_ws(':', {doc_id}, {text_hash})"


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left-join ``findings`` (one row per ``key``) on the row key, adding ``value`` as ``output_col``, null if unmatched.

    The findings are smaller, so they form the build side of a shuffle hash join. Texts are shuffled once without a sort.
    """
    packed_findings = findings.selectExpr(f"struct(key, value) AS {output_col}").hint(
        "shuffle_hash"
    )
    joined = docs.drop(output_col).join(
        packed_findings, F.expr(row_key()) == F.col(output_col)["key"], "left"
    )
    return joined.withColumn(output_col, F.col(output_col)["value"])


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of an expensive struct expression as top-level columns.

    The struct is wrapped in a generator (``explode``) so the optimizer cannot inline it into downstream filters.
    """
    temp_col = field_names[0]
    return df.withColumn(temp_col, F.explode(F.array(struct_col))).withColumns(
        {n: F.col(temp_col)[n] for n in field_names}
    )
