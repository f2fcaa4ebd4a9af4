"""Detect credentials in code and configuration using regex patterns and sensitive variable names.

Passwords have no fixed format, but can be identified by the variables that hold them. Each text is parsed into
assignments, constants are propagated through variables, concatenations and interpolations, and every literal that flows
into a sensitive name is scored on that name and the full value. This takes one pass over the texts and no shuffle.

Arrow's regex engine reads each byte once, whereas Python's tries every pattern at every position. Arrow therefore
prefilters the texts on patterns that any finding requires, and Python scans only the texts that match.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldwise.llm.assignments import Assignment, ValuePart, parse_assignments
from foldwise.llm.text import map_texts


class SecretPattern(NamedTuple):
    """A regex rule for one kind of secret. ``min_length`` applies to the last group, if any, or to the whole match.

    ``cue`` is a prefilter pattern in RE2 syntax that must occur in every match.
    """

    kind: str
    pattern: str
    min_length: int
    cue: str


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        cue="(?i:password|passwd|secret|token|api_?key)",
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 18, cue="AKIA"),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16, cue="[0-9a-f]{16}"),
)

# Span kind for secrets detected by variable name.
LITERAL = "literal"

# Confidence that a name containing these words holds a credential, ignoring case and separators.
SENSITIVE_NAMES = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "private key",
            "api key",
            "access key",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "credential",
            "credentials",
            "signing key",
            "encryption key",
            "master key",
            "auth key",
        ],
        0.9,
    ),
    **dict.fromkeys(["token", "authorization", "pwd", "db pass", "license key"], 0.7),
}

# After a sensitive word, these indicate metadata about a credential rather than the credential itself.
DESCRIPTIVE_WORDS = frozenset(
    "count dir enabled endpoint env error expires expiry field file format header hint id ids label len length limit "
    "message method name path pattern policy prefix prompt ref regex required size timeout ttl type uri url".split()
)

# Placeholder values that are not real credentials.
_PLACEHOLDER = re.compile(
    r"(?i)<[^<>]*>|\[[^\[\]]*\]|%\w+%?|(?:none|null|nil|true|false|todo|password|secret|string)\d{0,2}"
    r"|(?s:.*)(?:change_?me|example|placeholder|redacted|dummy|your[_ -]|xxxx|\*\*\*|\.\.\.)(?s:.*)"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Estimated entropy, in bits, at which a value is half as plausible as a very long one.
_HALF_PLAUSIBLE_BITS = 12

# Plausibility multiplier for values that look like prose or an unresolved variable.
_WORD_LIKENESS_THRESHOLD = 0.45

SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)


class _Constant(NamedTuple):
    """Scoring features of a constant-folded value. The text is not stored, as its length can double with every line."""

    length: int = 0
    characters: frozenset[str] = frozenset()
    n_blanks: int = 0
    quoted: bool = False
    placeholder: bool = False

    @classmethod
    def of(cls, literal: str, quoted: bool) -> "_Constant":
        return cls(
            len(literal),
            frozenset(literal),
            literal.count(" "),
            quoted,
            bool(_PLACEHOLDER.fullmatch(literal)),
        )

    @classmethod
    def joined(cls, parts: Sequence["_Constant"]) -> "_Constant":
        lengths, characters, space_counts, quoted, placeholders = zip(cls(), *parts)
        total_length, n_spaces = (
            min(sum(counts), 2**31) for counts in (lengths, space_counts)
        )
        return cls(
            total_length,
            frozenset().union(*characters),
            n_spaces,
            any(quoted),
            any(placeholders),
        )

    @property
    def plausibility(self) -> float:
        if self.placeholder or not self.length:
            return 0.0
        is_word_like = self.n_blanks > 1 or not (
            self.quoted or any(map(str.isdigit, self.characters))
        )
        entropy_bits = self.length * math.log2(len(self.characters))
        return (1 - 0.5 ** (entropy_bits / _HALF_PLAUSIBLE_BITS)) * (
            _WORD_LIKENESS_THRESHOLD if is_word_like else 1
        )


@dataclass(frozen=True)
class SecretScanner:
    """A secret scanner with configurable sensitive names and score threshold.

    Attributes:
        names: maps lowercase words or space-separated phrases to weights from 0 to 1.
        min_score: minimum score (name weight times value plausibility) for a literal to be reported.
    """

    names: Mapping[str, float] = field(default_factory=SENSITIVE_NAMES.copy)
    min_score: float = 0.5

    @cached_property
    def _sensitive(self) -> dict[re.Pattern, float]:
        return {
            re.compile(rf"{' ?'.join(map(re.escape, words.split()))}\b"): w
            for words, w in self.names.items()
        }

    @cached_property
    def _cues(self) -> str:
        """Prefilter regex matching any pattern's ``cue``, or any sensitive name regardless of case and separators."""
        name_patterns = (
            "[^A-Za-z]*".join(f"(?i:{re.escape(word)})" for word in words.split())
            for words in self.names
        )
        # Without a positive threshold any name qualifies, so the prefilter must match every text.
        return (
            "|".join([*(rule.cue for rule in SECRET_PATTERNS), *name_patterns])
            if self.min_score > 0
            else ""
        )

    def weight(self, name: str) -> float:
        """Return a name's sensitivity weight, e.g. 1 for ``dbPassword``, 0 for ``password_file`` or ``tokenizer``."""
        words = " ".join(_NAME_WORD.findall(name)).lower()
        matches = (
            (pattern.search(words), weight)
            for pattern, weight in self._sensitive.items()
        )
        weights = (
            weight
            for match, weight in matches
            if match and DESCRIPTIVE_WORDS.isdisjoint(words[match.end() :].split())
        )
        return max(weights, default=0)

    def scan_all(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the result of :meth:`scan` for each text."""
        candidate_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), self._cues
        ).to_pylist()
        return [
            self.scan(text) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]

    def scan(self, text: str) -> list[tuple]:
        """Return the secrets in ``text`` as ``SECRET_TYPE`` records."""
        findings = [
            (rule.kind, *match.span(), None, None)
            for rule in SECRET_PATTERNS
            for match in re.finditer(rule.pattern, text)
            if len(match[match.lastindex or 0]) >= rule.min_length
        ]
        # Skip parsing if the text has no sensitive word, since every name would score 0.
        lowercase_text = text.lower()
        if any(
            word in lowercase_text
            for word in {words.split()[-1] for words in self.names}
        ):
            findings += self._literals(text)
        return sorted(findings, key=lambda secret: secret[1])

    def _literals(self, text: str) -> Iterator[tuple]:
        """Yield each literal that flows into a sensitive name, attributed to the highest-scoring name."""
        assignments = parse_assignments(text)
        sources, constants = _propagate_constants(text, assignments)
        weights = {
            name: self.weight(name) for name in {name for name, _ in assignments}
        }
        scores = [
            weights[name] * constant.plausibility
            for (name, _), constant in zip(assignments, constants)
        ]
        seen = set()
        targets = (
            index for index, score in enumerate(scores) if score >= self.min_score
        )
        for target in sorted(targets, key=lambda index: -scores[index]):
            pending = [target]
            while pending:
                if (source := pending.pop()) not in seen:
                    seen.add(source)
                    if isinstance(source, ValuePart):
                        yield LITERAL, source.start, source.end, assignments[
                            target
                        ].name, scores[target]
                    else:
                        pending += sources[source]


def _normalise_variable_name(name: str) -> str:
    return name.lstrip("$@*").removeprefix("self.").removeprefix("this.")


def _propagate_constants(
    text: str, assignments: Sequence[Assignment]
) -> tuple[list[list[ValuePart | int]], list[_Constant]]:
    """Return each assignment's sources (literals and indices of other assignments) and its constant-folded value.

    A variable resolves to its most recent assignment. A forward reference resolves to the variable's first assignment,
    provided that assignment contains only literals.
    """
    bindings, sources, constants = {}, [], {}
    for index, (name, parts) in reversed(list(enumerate(assignments))):
        bindings.pop(_normalise_variable_name(name), None)
        if all(part.can_be_literal for part in parts):
            bindings[_normalise_variable_name(name)] = index
            constants[index] = _Constant.joined(
                [_Constant.of(text[p.start : p.end], p.quoted) for p in parts]
            )

    def resolve_constant(source: ValuePart | int) -> _Constant:
        is_literal = isinstance(source, ValuePart)
        return (
            _Constant.of(text[source.start : source.end], source.quoted)
            if is_literal
            else constants[source]
        )

    for index, (name, parts) in enumerate(assignments):
        operands = []
        for part in parts:
            if (
                source_index := (
                    bindings.get(_normalise_variable_name(part.refers), index)
                    if part.refers
                    else index
                )
            ) != index:
                operands.append(source_index)
            elif part.can_be_literal and part.start < part.end:
                operands.append(part)
        sources.append(operands)
        constants[index], bindings[_normalise_variable_name(name)] = (
            _Constant.joined(list(map(resolve_constant, operands))),
            index,
        )
    return sources, [constants[index] for index in range(len(assignments))]


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add ``secrets``: spans with their ``kind``, sorted by start and then by kind in ``SECRET_PATTERNS`` order.

    Each pattern reports its leftmost non-overlapping matches that meet its minimum length. A ``literal`` span also has
    the ``name`` it flows into and a ``score``, and may overlap other spans.

    Null and empty texts have no secrets. Long texts are scanned in full, so runtime grows with text length. Duplicate
    rows get the same result, and empty input gives empty output.
    """
    return docs.withColumn(
        "secrets", map_texts("text", scanner.scan_all, pa.list_(SECRET_TYPE))
    )
