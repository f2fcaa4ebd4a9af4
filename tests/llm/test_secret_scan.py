"""Secret scanner tests. All credentials in this file are fake."""

import hashlib
import re
import time
from random import Random

import pyarrow.parquet as pq
import pytest

from foldwise.llm import assignments, queries
from foldwise.llm.secret_scan import LITERAL, SecretScanner, find_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        spans, key=lambda span: (span[1], list(REFERENCE_PATTERNS).index(span[0]))
    )


def find_literal_matches(
    text: str, scanner: SecretScanner = SecretScanner()
) -> list[str]:
    return [
        text[start:end]
        for kind, start, end, *_ in scanner.scan(text)
        if kind == LITERAL
    ]


@pytest.mark.parametrize(
    "code",
    [
        'dbPassword = "Zq7!vx#2k"',
        "self.api_key: str = 'Zq7!vx#2k'",
        'var clientSecret string = "Zq7!vx#2k"',
        'char passwd[] = "Zq7!vx#2k";',
        'config["AUTH_TOKEN"] = "Zq7!vx#2k"',
        '{"user": "ann", "private-key": "Zq7!vx#2k"}',
        r'body = "{\"password\": \"Zq7!vx#2k\"}"',
        "database:\n  password: Zq7!vx#2k  # rotate yearly",
        "export MYSQL_PWD=Zq7!vx#2k",
        "'secret' => 'Zq7!vx#2k',",
        "<server><password>Zq7!vx#2k</password></server>",
        '<add key="ApiKey" value="Zq7!vx#2k" />',
        "- name: DB_PASSWORD\n  value: Zq7!vx#2k",
        '#define WIFI_PASSWORD "Zq7!vx#2k"',
        "ENV SECRET_KEY Zq7!vx#2k",
        'source.setPassword("Zq7!vx#2k");',
        'os.getenv("ADMIN_PASSWORD", "Zq7!vx#2k")',
        'connect(user="ann", password="Zq7!vx#2k")',
        'dsn = "Server=db;Password=Zq7!vx#2k;User Id=ann"',
        "url: jdbc:mysql://db/shop?password=Zq7!vx#2k&ssl=true",
        "It's old, isn't it: // passphrase := `Zq7!vx#2k`",
    ],
)
def test_detects_hardcoded_secrets_across_syntaxes(code):
    assert find_literal_matches(
        f"{generate_text(1, 20)}\n{code}\n{generate_text(2, 20)}"
    ) == ["Zq7!vx#2k"]


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        ('a = "Zq7!vx#2k"\nb = a\nother = "Lm3$pw9r"\npassword = b', ["Zq7!vx#2k"]),
        (
            'head = "Zq7"; tail = "x#2"\nsecret = head + "!v" +\n  tail',
            ["Zq7", "x#2", "!v"],
        ),
        ('$a = "Zq7!v";\n$password = $a . "x#2k";', ["Zq7!v", "x#2k"]),
        ('key = "Zq7!"\nkey += "vx#2k"\nlogin(token=key)', ["Zq7!", "vx#2k"]),
        (
            'raw = "Zq7!vx#2k"\nheaders = {"Authorization": f"Bearer {raw}"}',
            ["Zq7!vx#2k", "Bearer "],
        ),
        ("password=${LATER}\nLATER=Zq7vx2kLm", ["Zq7vx2kLm"]),
        ('a = "Zq7!vx#2k"\na = input()\npassword = a', []),
        (
            'a = "Lm3!pw9r"\na = "Zq7!vx#2k"\npassword = a\na = "Rt5!uu8e"',
            ["Zq7!vx#2k"],
        ),
        ("a = b\nb = a\npassword = a", []),
    ],
)
def test_propagates_constants_to_sensitive_names(code, expected):
    assert find_literal_matches(code) == expected


@pytest.mark.parametrize(
    "code",
    [
        'password = os.environ["DB_PASSWORD"]',
        "password = read_vault2()",
        'if password == "Zq7!vx#2k":',
        'password_file = "/run/keys/db01"',
        'tokenizer = "byte-level-50k"',
        'api_key = "<your key here>"',
        'secret = "changeme123"',
        'password: "${DB_PASSWORD}"',
        'password = "Enter it again, please"',
        'token = "aaaaaaaaaaaaaaaa"',
        "The secret: nobody knows.",
    ],
)
def test_benign_code_and_prose_have_no_literal_matches(code):
    assert find_literal_matches(code) == []


def test_sensitive_names_and_threshold_are_configurable():
    code = 'door_pin = "73194"'
    assert find_literal_matches(code) == [] and find_literal_matches(
        code, SecretScanner({"pin": 1}, 0.4)
    ) == ["73194"]


def test_spans_match_reference_patterns_and_stay_in_bounds():
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "secret",
        "AKIA",
        "A" * 13,
        "abcdef01",
        "\U0001f600",
    ]
    fragments += "=:\"' \n\\<>(),+${}`"
    rng, scanner = Random(0), SecretScanner()
    for _ in range(3000):
        spans = scanner.scan(
            text := "".join(
                rng.choices(fragments, [9] * 9 + [1] * (len(fragments) - 9), k=30)
            )
        )
        assert [
            span[:3] for span in spans if span[0] != LITERAL
        ] == reference_secret_spans(text)
        assert all(0 <= start < end <= len(text) for _, start, end, *_ in spans)


@pytest.mark.parametrize(
    "scanner",
    [
        SecretScanner(),
        SecretScanner(min_score=0),
        SecretScanner({"door pin": 1, "c++": 1}, 0.4),
        SecretScanner({}),
    ],
)
def test_prefilter_has_no_false_negatives(scanner):
    names = [*scanner.names, "api key", "token", "door pin", "monkey", "colour"]
    separators = ["", "_", "-", " ", ".2.", "\n", "ſ", "\u212a", "é"]
    name_variants = [
        sep.join(map(case, name.split()))
        for name in names
        for sep in separators
        for case in (str.upper, str.title)
    ]
    texts = [
        f'{quote}{name}{quote} = "Zq7vx2kLm3pw9r"'
        for name in name_variants
        for quote in ("", '"', '"""')
    ]
    texts += [
        "",
        "\0",
        *(
            f"\U0001f600 {fragment}"
            for n in range(12, 18)
            for fragment in ("AKIA" + "Z" * n, "c" * n)
        ),
    ]
    assert scanner.scan_all(texts) == list(map(scanner.scan, texts))
    assert scanner.scan_all([]) == []


def test_scans_only_texts_that_pass_prefilter(spark):
    class StubScanner(SecretScanner):
        def scan(self, text):
            return [("scanned", 0, 0, None, None)]

    texts = [
        None,
        "",
        "The monkey passed the keyboard.",
        "Private-Key",
        "0123456789abcdef",
    ]
    scanned = find_secrets(
        documents(spark, [*enumerate(texts)] * 2), StubScanner()
    ).filter("size(secrets) > 0")
    assert sorted(row.doc_id for row in scanned.collect()) == [3, 3, 4, 4]


def test_plain_words_are_not_parsed_as_assignment_targets(monkeypatch):
    calls = []
    original_target = assignments._AssignmentParser._target
    monkeypatch.setattr(
        assignments._AssignmentParser,
        "_target",
        lambda parser, pos: calls.append(pos) or original_target(parser, pos),
    )
    assert find_literal_matches(
        "plain words " * 500 + "\nENV SECRET Zq7!vx#2k\ntoken = 'Lm3!pw9r'"
    ) == ["Zq7!vx#2k", "Lm3!pw9r"]
    assert len(calls) == 2


@pytest.mark.parametrize(
    "piece",
    [
        "token=",
        "a:(",
        '\\"',
        "'x' ",
        "a+",
        ")",
        "password",
        "a = a + a\n",
        'secret += "k9"\n',
        "A",
        "=${a",
    ],
)
def test_scans_long_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    SecretScanner().scan(f'a = "x1"\npassword={piece * 30_000}=a')
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    text_with_secret = (
        f'\U0001f600 a = "Zq7!vx#2k"\n{generate_text(5, 30_000)}\npassword = a'
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (7, text_with_secret), (7, text_with_secret)]
    )
    rows = collect_and_check_columns(
        find_secrets(with_conflicting_columns(docs, "secrets"))
    )
    findings = [(row.doc_id, *secret[:4]) for row in rows for secret in row.secrets]
    assert (
        len(rows) == len(EDGE_CASE_ROWS) + 2
        and findings == [(7, LITERAL, 7, 16, "password")] * 2
    )
    assert find_secrets(docs.filter("false")).count() == 0


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_literals for row in rows)
    for row in rows:
        expected = [
            ":".join(map(str, span))
            for span in reference_secret_spans(texts[row.doc_id] or "")
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith(LITERAL)
        ] == expected
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            ",".join(expected).count(kind) for kind in REFERENCE_PATTERNS
        ]
