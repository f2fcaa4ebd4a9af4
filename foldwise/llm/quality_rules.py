"""Heuristic quality rules as a short-circuit cascade. Filtering uses only built-in SQL functions and needs no shuffle.

A rule is a predicate over *signals*, such as a text's words or word count. Signal costs and rule rejections are
profiled on a sample. The cascade then evaluates rules in order of rejections per unit cost, computes each signal lazily
and at most once, and stops at the first rejection. Rule order affects the cost and the reported rejection reason, but
never whether a text is kept.
"""

import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import array, literal
from foldwise.llm.frames import WHITE_SPACE, indexes, let, with_struct_fields
from foldwise.runtime import checkpoint, collect_summary

SAMPLE_ROWS = 1000

# Lower bound on a measured cost, in seconds; roughly the timing resolution.
_MIN_COST = 1e-3


def _count_characters(char_class: str) -> str:
    return f"length(concat_ws('', regexp_extract_all(body, {literal(f'[{char_class}]+')}, 0)))"


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by trigrams occurring more than once.

    Candidates are found by sorting packed (hash, position) integers, then verified by sorting the actual trigrams.
    """

    def find_duplicates(entries: str, key: str) -> str:
        current, lag, lead = (
            key.format(entry)
            for entry in ("entry", "get(sorted, k - 1)", "get(sorted, k + 1)")
        )
        return let(
            "sorted",
            f"sort_array({entries})",
            f"filter(sorted, (entry, k) -> {current} IN ({lag}, {lead}))",
        )

    trigram = "words[i], words[i + 1], words[i + 2]"
    hashed = f"transform({indexes('0', 'size(words) - 2')}, i -> shiftleft(bigint(hash({trigram})), 32) | i)"
    candidates = f"transform({find_duplicates(hashed, 'shiftright({}, 32)')}, entry -> int(entry & 2147483647))"
    phrases = (
        f"transform({candidates}, i -> struct(concat_ws(' ', {trigram}) AS phrase, i))"
    )
    covered = f"flatten(transform({find_duplicates(phrases, '{}.phrase')}, entry -> sequence(entry.i, entry.i + 2)))"
    return f"size(array_distinct({covered}))"


_COUNTS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": _count_characters("#*$%&|<>"),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _count_repeated_words(),
    "n_lines": "size(lines)",
    "n_capitals": _count_characters(r"\p{Lu}"),
    "n_digits": _count_characters("0-9"),
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_cut_lines": r"size(filter(lines, line -> right(rtrim(line), 4) RLIKE '([.]{3}|…)\r?\\z'))",
}

# SQL expressions over ``body`` (the text, with null treated as empty) and previously listed signals. Words are split on
# ASCII whitespace, and blank lines are ignored.
SIGNALS = {
    "words": r"array_remove(split(regexp_replace(body, '[\t-\r]', ' '), ' '), '')",
    "lines": f"filter(split(body, '\\n'), line -> btrim(line, {literal(WHITE_SPACE)}) != '')",
    **{name: f"bigint({count})" for name, count in _COUNTS.items()},
}


class Rule(NamedTuple):
    """A rule that rejects a text when ``rejects``, a SQL predicate over signal names, is true."""

    name: str
    rejects: str


TOO_SHORT = Rule("too_short", "n_words < 50")
REPETITIVE = Rule("repetitive", "100 * n_repeat_words > 50 * n_words")

RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("mostly_capitals", "2 * n_capitals > word_chars"),
    Rule("mostly_digits", "2 * n_digits > word_chars"),
    Rule("bullet_list", "10 * n_bullet_lines > 9 * n_lines"),
    Rule("cut_lines", "n_cut_lines > 1 AND 10 * n_cut_lines > 3 * n_lines"),
)


class CascadeStep(NamedTuple):
    """A rule with the fraction of the sample it is the first to reject and its incremental cost in seconds."""

    rule: Rule
    rejection: float
    cost: float


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order. The ``reported`` signals are computed for every text."""

    steps: Sequence[CascadeStep]
    signals: Mapping[str, str]
    reported: Sequence[str] = ()

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the reported signals, ``rejected_by`` (the first rule that rejects, else null) and ``kept``.

        Rows are evaluated independently, and null text is treated as empty. A null predicate does not reject.
        """
        fields = "".join(f"{name}, " for name in self.reported)
        computed = _required_signals(fields, self.signals)
        struct_expr = f"struct({fields}{self._first_rejection(self.steps, computed)} AS rejected_by)"
        struct_expr = _bind_text(_with_signals(computed, self.signals, struct_expr))
        evaluated = with_struct_fields(
            docs, F.expr(struct_expr), [*self.reported, "rejected_by"]
        )
        return evaluated.withColumn("kept", F.isnull("rejected_by"))

    def _first_rejection(self, steps: Sequence[CascadeStep], computed: set[str]) -> str:
        if not steps:
            return "string(NULL)"
        rule = steps[0].rule
        required = _required_signals(rule.rejects, self.signals)
        expr = f"IF({rule.rejects}, {literal(rule.name)}, {self._first_rejection(steps[1:], computed | required)})"
        return _with_signals(required - computed, self.signals, expr)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    signals: Mapping[str, str] = SIGNALS,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> Cascade:
    """Profile signal costs and rule rejections on about ``sample_rows`` random texts and order the rules accordingly."""
    texts = docs.select("text")
    sample = checkpoint(
        texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0).repartition(
            1
        )
    )
    required = _required_signals(" ".join(rule.rejects for rule in rules), signals)
    flags_expr = _with_signals(
        required, signals, array(f"({rule.rejects}) IS TRUE" for rule in rules)
    )
    outcomes = (
        sample.selectExpr(f"{_bind_text(flags_expr)} AS verdicts")
        .groupBy("verdicts")
        .count()
    )
    outcomes = collect_summary(outcomes, "combinations of verdicts")

    def time_signal(signal: str) -> float:
        query = sample.selectExpr(
            f"count({_bind_text(_with_signals(_required_signals(signal, signals), signals, signal))})"
        )
        start = time.perf_counter()
        query.collect()
        return time.perf_counter() - start

    overhead = min(time_signal("octet_length(body)") for _ in range(2))
    costs = {}
    for name in [name for name in signals if name in required]:
        dependency_cost = sum(
            costs[dependency]
            for dependency in _required_signals(signals[name], signals)
        )
        costs[name] = max(time_signal(name) - overhead - dependency_cost, _MIN_COST)
    costs |= dict.fromkeys(_required_signals(" ".join(reported), signals), 0.0)
    return Cascade(
        order_rules(rules, signals, costs, outcomes), signals, tuple(reported)
    )


def order_rules(
    rules: Sequence[Rule],
    signals: Mapping[str, str],
    costs: Mapping[str, float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Greedily order rules by rejections per unit cost, breaking ties by lower cost, then input order.

    Each step counts only texts not already rejected and the cost of signals not already required by an earlier rule.

    Args:
        costs: each signal's cost in seconds, excluding its dependencies.
        outcomes: each combination of per-rule rejection flags, with its count in the sample.
    """
    n_texts, remaining, costs, steps = (
        max(sum(n for _, n in outcomes), 1),
        dict(enumerate(rules)),
        dict(costs),
        [],
    )
    while remaining:
        candidates = {
            rule_index: CascadeStep(
                rule,
                sum(n for flags, n in outcomes if flags[rule_index]) / n_texts,
                sum(costs[name] for name in _required_signals(rule.rejects, signals)),
            )
            for rule_index, rule in remaining.items()
        }
        best = max(
            candidates,
            key=lambda k: (
                candidates[k].rejection / (candidates[k].cost + _MIN_COST),
                -candidates[k].cost,
            ),
        )
        steps.append(candidates[best])
        costs |= dict.fromkeys(
            _required_signals(remaining.pop(best).rejects, signals), 0.0
        )
        outcomes = [(flags, n) for flags, n in outcomes if not flags[best]]
    return steps


def _required_signals(expression: str, signals: Mapping[str, str]) -> set[str]:
    """Return the signals an expression references, including their transitive dependencies."""
    referenced = set(re.findall(r"\w+", expression)) & signals.keys()
    return referenced.union(
        *(_required_signals(signals[name], signals) for name in referenced)
    )


def _with_signals(names: set[str], signals: Mapping[str, str], expression: str) -> str:
    for name in reversed([name for name in signals if name in names]):
        expression = let(name, signals[name], expression)
    return expression


def _bind_text(expression: str) -> str:
    return let("body", "coalesce(text, '')", expression)
