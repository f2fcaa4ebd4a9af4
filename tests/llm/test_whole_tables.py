"""Compare jobs on the full sample tables with reference implementations that use no hashing, indexing or banding."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd
import pytest

from foldwise.llm import queries
from foldwise.llm.license_templates import TEMPLATES
from foldwise.llm.markup import BLOCK_TAGS
from foldwise.llm.quality_ranking import preferences_from_labels
from foldwise.llm.warc import build_derivatives
from tests.llm.test_warc import parse, response, sha1, table
from tests.support import collect_sorted_rows

# One kana or Han character, or a run of other letters and digits.
WORD_PATTERN = re.compile(
    r"(?=\w)[\u3005-\u30ff\u3400-\u9fff]|[^\W_\u3005-\u30ff\u3400-\u9fff]+"
)


def read_texts(data_dir: str, table_name: str, column: str = "text") -> dict[int, str]:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(pdf.iloc[:, 0], pdf[column].fillna(""))))


def words_of(text: str) -> list[str]:
    return [word.lower() for word in WORD_PATTERN.findall(text)]


def get_ngrams(words: list[str], n: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(n))))


def classify_char(c: str) -> int:
    type_flags = c.isupper(), c.isalpha(), c.isdigit(), c == "\n", c.isspace()
    return [*type_flags, c in ".?", c in ",;:", c in "'\"()-", c == "!", True].index(
        True
    )


def reference_features(text: str) -> np.ndarray:
    words = words_of(text)
    char_class_counts = Counter()
    for character, n in Counter(text).items():
        char_class_counts[classify_char(character)] += n
    lengths = np.array([len(word) for word in words])
    duplicate_counts = (
        len(ngrams) - len(set(ngrams)) for ngrams in (words, get_ngrams(words, 3))
    )
    counts = (
        (lengths <= 3).sum(),
        (lengths >= 15).sum(),
        sum(a == b for a, b in pairwise(words)),
        *duplicate_counts,
    )
    ratios = [char_class_counts[char_class] / len(text) for char_class in range(10)] + [
        n / len(words) for n in counts
    ]
    return np.r_[ratios, np.sqrt(ratios), np.log1p([len(words), lengths.mean()])]


def fit_pairwise_logistic(differences: np.ndarray) -> np.ndarray:
    """Return the weights that minimize pairwise logistic loss, using gradient descent with momentum."""
    scale = np.sqrt((differences**2).mean(axis=0)) + 0.05
    x, (weights, velocity) = differences / scale, np.zeros((2, len(scale)))
    for _ in range(6000):
        velocity = 0.99 * velocity + 0.3 * (
            x.T @ (1 - np.tanh(x @ weights / 2)) / (2 * len(x)) - 1e-4 * weights
        )
        weights = weights + velocity
    return weights / scale


def test_quality_scores_match_reference_model_with_optimal_threshold(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas().set_index("doc_id")
    labels_df = queries.read_table(spark, sample_dir, "labels").where(
        f"NOT {queries.HELD_OUT}"
    )
    features = {
        key: reference_features(text)
        for key, text in read_texts(sample_dir, "documents").items()
        if words_of(text)
    }
    pairs = [
        pair
        for pair in collect_sorted_rows(preferences_from_labels(labels_df))
        if features.keys() >= set(pair)
    ]
    weights = fit_pairwise_logistic(
        np.array([features[winner] - features[loser] for winner, loser in pairs])
    )
    raw_scores = pd.Series({key: x @ weights for key, x in features.items()})
    quality = labels_df.toPandas().set_index("doc_id").quality.reindex(raw_scores.index)

    thresholds = np.unique(np.quantile(raw_scores, np.linspace(0, 1, 1001)))
    pos_scores, neg_scores = (
        raw_scores[quality == label].to_numpy() for label in (1, 0)
    )
    costs = np.array(
        [7 * (pos_scores < t).sum() + 3 * (neg_scores >= t).sum() for t in thresholds]
    )
    best_thresholds = thresholds[costs == costs.min()]
    threshold = min(
        best_thresholds,
        key=lambda t: abs(t - (best_thresholds[0] + best_thresholds[-1]) / 2),
    )
    expected = (0.3 / (0.3 + 0.7 * np.exp(threshold - raw_scores))).reindex(
        scores.index, fill_value=0
    )
    assert scores.score.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-6)


def find_best_alignment(
    template: list[str], text: list[str | None]
) -> tuple[int, int, int, int]:
    """Return the best local alignment's score, matched word count, and first and last word indices in ``text``."""
    best, prev_row = (0, 0, 0, 0), {}
    for word in template:
        row = {}
        for j, other in enumerate(text):
            score, n, first = prev_row.get(j - 1, (0, 0, j))
            gaps = [
                (cell[0] - 1, *cell[1:])
                for cell in (prev_row.get(j), row.get(j - 1))
                if cell
            ]
            if (
                cell := max(
                    [
                        (
                            (score + 2, n + 1, first)
                            if word == other
                            else (score - 1, n, first)
                        ),
                        *gaps,
                    ]
                )
            )[0] >= 0:
                row[j], best = cell, max(best, (*cell, j))
        prev_row = row
    return best


def reference_license_matches(
    text: str, tokenized_templates: list[tuple]
) -> list[tuple]:
    words = words_of(text)
    spans = list(WORD_PATTERN.finditer(text))
    alignments = []
    used_indices = set()
    matches = []
    word_counts = Counter(words)
    normalized_text = " ".join(words)
    for template, tpl_words, tpl_counts, key, grant in tokenized_templates:
        if (
            key not in normalized_text
            or sum(
                min(tpl_counts[w], word_counts[w])
                for w in tpl_counts.keys() & word_counts.keys()
            )
            / len(tpl_words)
            < 0.6
        ):
            continue
        remaining = list(words)
        while (best := find_best_alignment(tpl_words, remaining))[1] / len(
            tpl_words
        ) >= 0.6:
            score, n, first, last = best
            remaining[first : last + 1] = [None] * (last + 1 - first)
            if key in " ".join(words[first : last + 1]) and grant in " ".join(
                words[max(first - 4, 0) : last + 1]
            ):
                alignments.append(
                    (score, n / len(tpl_words), template, n, range(first, last + 1))
                )
    for _, coverage, template, n, indices in sorted(
        alignments, key=lambda entry: (-entry[0], -entry[1])
    ):
        if used_indices.isdisjoint(indices):
            used_indices.update(indices)
            matches.append(
                (
                    template.license,
                    template.form,
                    coverage,
                    n,
                    spans[indices[0]].start(),
                    spans[indices[-1]].end(),
                )
            )
    return matches


def test_license_matches_equal_brute_force_alignment(spark, sample_dir):
    templates = []
    for template in TEMPLATES:
        words, key, grant = map(words_of, (template.text, template.key, template.grant))
        templates.append(
            (template, words, Counter(words), " ".join(key), " ".join(grant))
        )
    texts = read_texts(sample_dir, "documents")
    expected = sorted(
        (doc_id, *match)
        for doc_id, text in texts.items()
        for match in reference_license_matches(text, templates)
    )
    assert (
        expected
        and collect_sorted_rows(queries.license_matches(spark, sample_dir).dropna())
        == expected
    )


def reference_greedy_tiles(item: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Return each tile's start index in ``text`` and its length by repeatedly extending all matching 4-grams."""
    item, text, tiles, item_ngrams = list(item), list(text), [], get_ngrams(item, 4)
    shared_ngrams = [
        (j, ngram)
        for j, ngram in enumerate(get_ngrams(text, 4))
        if ngram in item_ngrams
    ]
    seeds = [
        (i, j)
        for i, ngram in enumerate(item_ngrams)
        for j, text_ngram in shared_ngrams
        if ngram == text_ngram
    ]
    while True:
        matches = (
            (len(commonprefix([item[i:], text[j : j + len(item)]])), i, j)
            for i, j in seeds
        )
        n, i, j = max(matches, key=lambda match: match[0])
        if n < 4:
            return tiles
        item[i : i + n], text[j : j + n] = ["<marked>"] * n, ["<used>"] * n
        tiles.append((j, n))


def test_benchmark_overlap_matches_brute_force_tiling(spark, sample_dir):
    items = [
        (key, item_words := words_of(text), get_ngrams(item_words, 4))
        for key, text in read_texts(sample_dir, "benchmark").items()
    ]
    expected = []
    for doc_id, text in read_texts(sample_dir, "documents").items():
        words, spans, matches = words_of(text), list(WORD_PATTERN.finditer(text)), []
        doc_ngrams = set(get_ngrams(words, 4))
        for item_id, item, ngrams in (
            entry for entry in items if not doc_ngrams.isdisjoint(entry[2])
        ):
            candidate_indices = {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram in doc_ngrams
                for offset in range(4)
            }
            tiles = (
                reference_greedy_tiles(item, words)
                if 2 * len(candidate_indices) >= len(item)
                else []
            )
            if (coverage := sum(n for _, n in tiles) / len(item)) >= 0.5:
                char_spans = sorted(
                    (spans[i].start(), spans[i + n - 1].end()) for i, n in tiles
                )
                matches.append(
                    (
                        coverage,
                        item_id,
                        ",".join(f"{start}:{end}" for start, end in char_spans),
                    )
                )
        best = max(matches, key=lambda match: match[0], default=(0, None, None))
        expected.append((doc_id, bool(matches), len(matches), *best))
    assert (
        any(row[1] for row in expected)
        and collect_sorted_rows(queries.benchmark_overlap(spark, sample_dir))
        == expected
    )


class VisibleTextParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.lines, self.hidden_by = [""], None
        self.feed(html)
        self.close()
        self.text = "\n".join(
            " ".join(line.split()) for line in self.lines if line.split()
        )

    def handle_starttag(self, tag, attrs):
        if not self.hidden_by and tag in (
            "script",
            "style",
            "title",
            "template",
            "noscript",
        ):
            self.hidden_by = tag
        elif not self.hidden_by and tag in BLOCK_TAGS:
            self.lines.append("")

    def handle_endtag(self, tag):
        if tag == self.hidden_by:
            self.hidden_by = None
        elif not self.hidden_by and tag in BLOCK_TAGS:
            self.lines.append("")

    def handle_data(self, data):
        if not self.hidden_by:
            self.lines[-1] += data


def test_extracted_text_matches_stdlib_html_parser(spark, sample_dir):
    pages = list(read_texts(sample_dir, "pages", "html").values())
    # The response headers are synthetic.
    derived_df = build_derivatives(
        table(
            spark, [response(html.encode(), number=n) for n, html in enumerate(pages)]
        )
    )
    rows = collect_sorted_rows(
        derived_df.where("warc_type = 'conversion'"),
        "number",
        "refers_to",
        "source_payload_digest",
        "record",
    )
    expected = [
        (n, f"<urn:test:{n}>", sha1(html.encode()), VisibleTextParser(html).text)
        for n, html in enumerate(pages)
    ]
    assert (
        pages
        and [(*row, parse(record)[1].decode()) for *row, record in rows] == expected
    )
