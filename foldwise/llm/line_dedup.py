"""Deduplicate sequences of lines across a corpus. Text is processed with built-in SQL functions only.

Duplicate detection shuffles 128-bit window hashes, never the lines themselves. First occurrences are found by
aggregation, so a hot key (such as a window shared by a third of all documents) is reduced map-side. A prefilter lets
unchanged texts bypass the shuffle that joins the remaining texts to their removal ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import literal
from foldwise.llm.frames import WHITE_SPACE, indexes, let, row_key
from foldwise.llm.sieve import join_sparse_findings
from foldwise.operators.lookup import Lookup
from foldwise.runtime import aggregate, checkpoint, delete_checkpoint

_LINES = "split(text, '\\n')"


def remove_repeated_windows(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a second or later occurrence of a window.

    A window is ``window_lines`` consecutive lines, compared after trimming whitespace. Blank lines are skipped and are
    removed only when inside a removed window. Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then
    line number; duplicates within a text also count. Rows with the same id and text are treated as one document and
    all get the same result. Null texts and texts shorter than a window are unchanged. Texts are never truncated for
    the search, and empty input produces empty output.

    Adds ``removed_lines``, the merged zero-based line ranges (``start``, ``end``), and ``n_removed_lines``.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    hashed = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    windows = checkpoint(
        hashed.selectExpr(
            "doc_id", "text_hash", f"inline({_line_windows(window_lines)})"
        )
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, start)"
    repeated = aggregate(
        windows, ["high", "low"], f"min({sort_key}) AS value", "count(*) AS n_rows"
    ).filter("n_rows > 1")
    first_occurrences = Lookup.unbounded(repeated, ["high", "low"])
    joined = first_occurrences.attach(
        windows, ["high", "low"], "first", "doc_id, text_hash"
    )
    duplicates = joined.filter(f"{sort_key} > first").selectExpr(
        f"{row_key(text_hash='text_hash')} AS key", "start", "end"
    )
    ranges_by_doc = aggregate(
        duplicates, ["key"], "sort_array(collect_set(struct(start, end))) AS covered"
    )
    removal_ranges = checkpoint(
        ranges_by_doc.selectExpr("key", f"{_merge_ranges('covered')} AS value")
    )
    for intermediate_df in (windows, first_occurrences.table):
        delete_checkpoint(intermediate_df)

    docs_with_ranges = join_sparse_findings(docs, removal_ranges, "removed_lines")
    ranges = "coalesce(removed_lines, array())"
    return docs_with_ranges.withColumns(
        {
            "text": F.expr(
                f"IF(removed_lines IS NULL, text, {_remove_line_ranges('removed_lines')})"
            ),
            "removed_lines": F.expr(ranges),
            "n_removed_lines": F.expr(
                f"aggregate({ranges}, 0L, (total, r) -> total + r.end - r.start)"
            ),
        }
    )


def _line_windows(window_lines: int) -> str:
    numbered = f"transform({_LINES}, (line, number) -> struct(btrim(line, {literal(WHITE_SPACE)}) AS line, number))"
    lines = ", ".join(f"filled[i + {offset}].line" for offset in range(window_lines))
    window = (
        f"struct(xxhash64({lines}) AS high, xxhash64(1, {lines}) AS low, "
        f"filled[i].number AS start, filled[i + {window_lines - 1}].number + 1 AS end)"
    )
    windows = f"transform({indexes('0', f'size(filled) - {window_lines - 1}')}, i -> {window})"
    return let("filled", f"filter({numbered}, entry -> entry.line != '')", windows)


def _merge_ranges(ranges: str) -> str:
    """Build SQL that merges adjacent or overlapping ranges. Both starts and ends must be in ascending order."""
    starts = f"filter({ranges}, (r, i) -> i = 0 OR r.start > get({ranges}, i - 1).end)"
    ends = f"filter({ranges}, (r, i) -> i = size({ranges}) - 1 OR r.end < get({ranges}, i + 1).start)"
    return f"zip_with({starts}, {ends}, (opening, closing) -> struct(opening.start, closing.end))"


def _remove_line_ranges(ranges: str) -> str:
    gap = indexes(
        f"coalesce(get({ranges}, g - 1).end, 0)",
        f"coalesce(get({ranges}, g).start, size(lines))",
    )
    retained_indices = f"flatten(transform(sequence(0, size({ranges})), g -> {gap}))"
    return let(
        "lines",
        _LINES,
        f"array_join(transform({retained_indices}, i -> lines[i]), '\\n')",
    )
