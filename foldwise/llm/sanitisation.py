"""Mask personal data (PII) and the terms that could re-identify it, using only built-in SQL functions.

Masking an address is of little use if some word in the corpus occurs only in texts with that address. Following
Sánchez and Batet (C-sanitized, 2016), a term t discloses the fraction PMI(c; t) / IC(c) of an entity c. If P(c) is
the fraction of all documents that mention c, and P(c | t) the same fraction among documents containing t, this equals

    ln(P(c | t) / P(c)) / -ln P(c)

which is 0 for an uninformative term and 1 for a term that occurs only with the entity. For a generalised term, a
document is counted once for each of its distinct words that the term covers.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import literal
from foldwise.llm.frames import (
    let,
    row_key,
    prefix_scan,
    with_struct_fields,
    join_findings,
)
from foldwise.operators.lookup import Lookup, fits_broadcast
from foldwise.runtime import aggregate, checkpoint, delete_checkpoint, create_local_df


class EntityKind(NamedTuple):
    """An entity type. ``valid`` and ``identity`` are SQL over the matched ``value``; ``clue`` is a cheap prefilter."""

    name: str
    pattern: str
    valid: str = "true"
    identity: str = "lower(value)"
    clue: str = ""


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN = "transform(split(reverse(digits), ''), (d, i) -> IF(i % 2 = 0, int(d), int(d) * 2 % 10 + int(int(d) > 4)))"
_IS_VALID_CARD = f"length(digits) BETWEEN 12 AND 19 AND aggregate({_LUHN}, 0, (total, d) -> total + d) % 10 = 0"
_HAS_VALID_OCTETS = "forall(split(value, '[.]'), part -> double(part) <= 255)"

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and stack
# overflows in Java's regex engine on long character runs.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _HAS_VALID_OCTETS),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        let("digits", _DIGITS, _IS_VALID_CARD),
        _DIGITS,
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        _DIGITS,
        clue="+",
    ),
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REMOVED = "[REMOVED]"

_TERMS = f"array_distinct(transform(regexp_extract_all(text, {literal(TERM_PATTERN)}, 0), word -> lower(word)))"

# substr scans from the start of the string, so substrings are read from pages of this many characters.
_PAGE_SIZE = 256


@dataclass(frozen=True)
class Policy:
    """Configuration for which entities to protect and how strictly.

    Attributes:
        max_disclosure: disclosure score at or above which a term is rewritten.
        min_texts: minimum number of distinct texts in which a term and an entity must co-occur to count as evidence.
            If set to 1, every word unique to a single text is rewritten whenever that text mentions an entity.
        names: additional entities of kind ``name``, matched case-insensitively as whole words or phrases.
        taxonomy: maps a lowercase term to its generalisations, most specific first. Other terms are truncated to three
            characters and then to one, where that drops about half the term or more: ``94110``, ``941*``, ``9*``.
        all_texts: rewrite a disclosing term across the whole corpus, not just in texts that mention its entity.
            This also catches texts that identify someone indirectly, but it modifies unrelated texts that share a
            rare word with them, and shuffles all texts once.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    names: Sequence[str] = ()
    taxonomy: Mapping[str, Sequence[str]] = field(default_factory=dict)
    all_texts: bool = False

    @property
    def kinds(self) -> tuple[EntityKind, ...]:
        alternatives = "|".join(
            map(re.escape, sorted(filter(None, self.names), key=len, reverse=True))
        )
        name_kind = EntityKind(
            "name", rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
        )
        return (*ENTITY_KINDS, name_kind) if alternatives else ENTITY_KINDS


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add ``spans`` (``start``, ``end``, ``kind``, ``replacement``) and the ``sanitised`` text.

    Mentions are the leftmost non-overlapping matches of each entity kind that pass validation. A word that reaches the
    disclosure threshold for a mentioned entity produces a ``term`` span at each occurrence in that text. It is replaced
    by the most specific generalisation that is safe along with all broader ones, or removed if there is none. Spans are
    sorted by start, then by kind; mentions of different kinds may overlap.

    Null and empty texts are returned unchanged. Texts without mentions are also unchanged and skip the shuffle, unless
    the policy sets ``all_texts``. Long texts are counted and rewritten in full, and empty input gives empty output.
    Duplicate rows are all counted and get the same result, but identical texts count once towards ``min_texts``.
    """
    annotated = with_struct_fields(
        docs,
        F.expr(f"named_struct('spans', {_find_mentions(policy.kinds)})"),
        ["spans"],
    )
    docs_with_mentions = checkpoint(annotated.filter("size(spans) > 0"))
    cooccurrences = _entity_term_cooccurrences(docs_with_mentions, policy)
    disclosing_forms = _find_disclosing_forms(docs, cooccurrences, policy)
    disclosures = disclosing_forms.attach(
        cooccurrences, ["entity", "form"], "reveals", spread_by="key"
    ).filter("reveals")
    keys = ["term"] if policy.all_texts else ["key", "term"]
    replacements = checkpoint(
        aggregate(disclosures, keys, "max_by(broader, level) AS replacement")
    )
    delete_checkpoint(cooccurrences)
    delete_checkpoint(disclosing_forms.table)
    if policy.all_texts:
        words = docs.selectExpr(f"{row_key()} AS key", "text").selectExpr(
            "key", f"explode({_TERMS}) AS word"
        )
        rewritten = _rewrite(
            annotated,
            words.selectExpr("key", "xxhash64(word) AS term").join(
                replacements, "term"
            ),
            policy,
        )
    else:
        unchanged = (
            annotated.filter("size(spans) = 0")
            .drop("sanitised")
            .withColumn("sanitised", F.col("text"))
        )
        rewritten = unchanged.unionByName(
            _rewrite(docs_with_mentions, replacements, policy)
        )
    return rewritten.withColumn(
        "spans",
        F.expr("transform(spans, s -> struct(s.start, s.end, s.kind, s.replacement))"),
    )


def _rewrite(
    annotated: DataFrame, replacements: DataFrame, policy: Policy
) -> DataFrame:
    """Mask mentions and substitute the ``replacement`` for each hashed ``term`` in the text identified by ``key``."""
    replacements_by_key = aggregate(
        replacements, ["key"], "collect_set(struct(term, replacement)) AS value"
    )
    spans = f"IF(sanitised IS NULL, spans, {_add_term_spans('sanitised', len(policy.kinds))})"
    with_spans = join_findings(annotated, replacements_by_key, "sanitised").withColumn(
        "spans", F.expr(spans)
    )
    return with_spans.withColumn(
        "sanitised", F.expr(f"IF(size(spans) = 0, text, {_rewritten_text()})")
    )


def _add_term_spans(terms: str, rank: int) -> str:
    """Return SQL that extends ``spans`` with a span for each uncovered word that has a replacement in ``terms``.

    Map lookups scan the keys linearly, so n terms are bucketed into about sqrt(n) maps.
    """
    maps = f"transform(sequence(0, n - 1), m -> map_from_entries(filter({terms}, t -> pmod(t.term, n) = m)))"
    replacement = let(
        "term", "xxhash64(lower(word.value))", "maps[int(pmod(term, n))][term]"
    )
    span = f"struct(word.start, {rank} AS rank, word.end, 'term' AS kind, {replacement} AS replacement, 0L AS entity)"
    term_spans = f"filter(transform({_located('text', TERM_PATTERN)}, word -> {span}), s -> s.replacement IS NOT NULL)"
    term_spans = let("n", f"int(sqrt(size({terms})))", let("maps", maps, term_spans))
    filtered_spans = let(
        "covered",
        _covered_offsets("merged"),
        "filter(merged, (s, i) -> s.kind != 'term' OR s.end > covered[i])",
    )
    return let("merged", f"sort_array(concat(spans, {term_spans}))", filtered_spans)


def _located(text: str, pattern: str) -> str:
    """Return SQL for the matches of ``pattern`` as structs of ``value``, ``start`` and ``end``."""
    offset_deltas = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    ends = prefix_scan(let("gaps", f"split({text}, {literal(pattern)})", offset_deltas))
    matches = "transform(found, (value, i) -> struct(value, ends[i + 1] - length(value) AS start, ends[i + 1] AS end))"
    body = f"IF(size(found) = 0, array(), {let('ends', ends, matches)})"
    return let("found", f"regexp_extract_all({text}, {literal(pattern)}, 0)", body)


def _find_mentions(kinds: Sequence[EntityKind]) -> str:
    def build_mentions_sql(rank: int, kind: EntityKind) -> str:
        name = literal(kind.name)
        mask = literal(f"[{kind.name.upper()}]")
        valid_matches = f"filter({_located('text', kind.pattern)}, m -> {let('value', 'm.value', kind.valid)})"
        entity = let("value", "m.value", f"xxhash64({name}, {kind.identity})")
        span = f"struct(m.start, {rank} AS rank, m.end, {name} AS kind, {mask} AS replacement, {entity} AS entity)"
        return f"IF(contains(text, {literal(kind.clue)}), transform({valid_matches}, m -> {span}), array())"

    return f"sort_array(concat({', '.join(build_mentions_sql(*ranked_kind) for ranked_kind in enumerate(kinds))}))"


def _covered_offsets(spans: str) -> str:
    """Return SQL for an array whose element i is the maximum end offset of the spans before span i."""
    return prefix_scan(f"transform({spans}, s -> s.end)", "greatest({}, {})")


def _bind_span_context(text: str, body: str) -> str:
    """Wrap ``body`` with bindings for the text's ``pages`` and the ``covered`` offsets of its ``spans``."""
    return let(
        "pages",
        f"regexp_extract_all({text}, '(?s).{{1,{_PAGE_SIZE}}}', 0)",
        let("covered", _covered_offsets("spans"), body),
    )


def _paged_substring(start: str, end: str) -> str:
    pages = f"transform(sequence(({start}) div {_PAGE_SIZE}, ({end}) div {_PAGE_SIZE}), page -> get(pages, int(page)))"
    return f"IF({end} > {start}, substr(array_join({pages}, ''), ({start}) % {_PAGE_SIZE} + 1, {end} - ({start})), '')"


def _rewritten_text() -> str:
    segment = f"IF(s.end > covered[i], concat({_paged_substring('covered[i]', 's.start')}, s.replacement), '')"
    suffix = "substr(text, element_at(covered, -1) + 1)"
    return _bind_span_context(
        "text",
        f"concat(array_join(transform(spans, (s, i) -> {segment}), ''), {suffix})",
    )


def _entity_term_cooccurrences(
    docs_with_mentions: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per document, ``entity``, ``term`` and generalisation ``level``, with the next ``broader`` form
    and the entity's document count, ``n_mentioning``. Entities in fewer than ``min_texts`` texts are excluded.

    Entities mentioned by exactly the same texts have the same disclosure scores and are merged. This avoids a cross
    product of entities and words for texts such as address lists.
    """
    mentions = docs_with_mentions.selectExpr("xxhash64(text) AS text_hash", "spans")
    mentions = mentions.selectExpr(
        "text_hash", "explode(array_distinct(spans.entity)) AS entity"
    )
    mention_counts = checkpoint(
        aggregate(mentions, ["text_hash", "entity"], "count(*) AS n_copies")
    )
    merged_entity = (
        "struct(bit_xor(text_hash) AS entity, sum(n_copies) AS n_mentioning) AS value"
    )
    entity_counts = aggregate(
        mention_counts, ["entity"], "count(*) AS n_rows", merged_entity
    ).filter(F.col("n_rows") >= policy.min_texts)
    entity_lookup = Lookup.unbounded(entity_counts, ["entity"])
    matched = entity_lookup.attach(
        mention_counts, ["entity"], "found", spread_by="text_hash"
    ).filter("found IS NOT NULL")
    entities_by_text = aggregate(
        matched, ["text_hash"], "collect_set(found) AS value", "max(n_copies) AS n_rows"
    )
    text_lookup = Lookup.unbounded(entities_by_text, ["text_hash"])

    texts = docs_with_mentions.selectExpr(
        f"{row_key()} AS key", "xxhash64(text) AS text_hash", "text"
    )
    terms = (
        text_lookup.attach(texts, ["text_hash"], "entities", spread_by="key")
        .filter("entities IS NOT NULL")
        .selectExpr("key", "text_hash", "entities", f"explode({_TERMS}) AS term")
    )
    levels = _with_generalisations(terms, policy).selectExpr(
        "*", "posexplode(forms) AS (level, spelled)"
    )
    cooccurrences = checkpoint(
        levels.selectExpr(
            *("key", "text_hash", "inline(entities)", "level"),
            "xxhash64(term) AS term",
            "xxhash64(spelled) AS form",
            f"coalesce(get(forms, level + 1), {literal(REMOVED)}) AS broader",
        )
    )
    for intermediate in (mention_counts, entity_lookup.table, text_lookup.table):
        delete_checkpoint(intermediate)
    return cooccurrences


def _with_generalisations(terms: DataFrame, policy: Policy) -> DataFrame:
    """Add ``forms``: the ``term`` followed by its generalisations, most specific first."""
    taxonomy = create_local_df(
        terms.sparkSession, policy.taxonomy.items(), "term STRING, listed ARRAY<STRING>"
    )
    n_bytes = sum(
        64 + 4 * len(form)
        for term, broader in policy.taxonomy.items()
        for form in (term, *broader)
    )
    joined = terms.join(
        F.broadcast(taxonomy) if fits_broadcast(n_bytes) else taxonomy, "term", "left"
    )
    prefixes = "transform(filter(array(3, 1), n -> length(term) > greatest(2 * n - 2, 1)), n -> concat(left(term, n), '*'))"
    return joined.withColumn(
        "forms", F.expr(f"concat(array(term), coalesce(listed, {prefixes}))")
    )


def _find_disclosing_forms(
    docs: DataFrame, cooccurrences: DataFrame, policy: Policy
) -> Lookup:
    """Return a lookup of the (``entity``, ``form``) pairs that reach the disclosure threshold."""
    agg_exprs = (
        "count(*) AS n_rows",
        "count(DISTINCT text_hash) AS n_texts",
        "max(n_mentioning) AS n_mentioning",
    )
    pairs = checkpoint(
        aggregate(cooccurrences, ["entity", "form"], *agg_exprs).filter(
            F.col("n_texts") >= policy.min_texts
        )
    )

    vocabulary = aggregate(
        docs.selectExpr(f"explode({_TERMS}) AS term"), ["term"], "count(*) AS n"
    )
    forms = _with_generalisations(vocabulary, policy).selectExpr(
        "n", "explode(forms) AS spelled"
    )
    form_counts = forms.selectExpr("xxhash64(spelled) AS form", "n", "0L AS uses")
    candidate_forms = pairs.selectExpr("form", "0L AS n", "1L AS uses")
    totals = aggregate(
        form_counts.unionByName(candidate_forms),
        ["form"],
        "sum(n) AS value",
        "sum(uses) AS n_rows",
    )
    frequencies = Lookup.unbounded(totals.filter("n_rows > 0"), ["form"])

    disclosure = f"1 - try_divide(ln(try_divide(n_rows, n_form)), ln(n_mentioning / {max(docs.count(), 1)}))"
    pair_stats = frequencies.attach(pairs, ["form"], "n_form", spread_by="entity, form")
    disclosing = pair_stats.filter(F.expr(disclosure) >= policy.max_disclosure)
    lookup = Lookup.unbounded(
        disclosing.selectExpr("entity", "form", "n_rows", "true AS value"),
        ["entity", "form"],
    )
    delete_checkpoint(pairs)
    delete_checkpoint(frequencies.table)
    return lookup
