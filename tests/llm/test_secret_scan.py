"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import hashlib
import random
import re
import time

import pytest

from kinfold.llm import jobs
from kinfold.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)


def literals(text):
    return [
        (text[finding.start : finding.end], finding.name)
        for finding in find_secrets(text)
        if finding.kind == "literal"
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pwd = "t0p!Made-up9"', [("t0p!Made-up9", "db_pwd")]),
        ('{"clientSecret": "made up: 7&x"}', [("made up: 7&x", "clientSecret")]),
        ("export SIGNING_KEY=mAde9up7Qz", [("mAde9up7Qz", "SIGNING_KEY")]),
        ("<passphrase>mAde9up7Qz</passphrase>", [("mAde9up7Qz", "passphrase")]),
        (
            "a = 'mAde9'\nb = a + 'up7Qz'\nuser = 'guest77'\npwd: str = b",
            [("mAde9", "pwd"), ("up7Qz", "pwd")],
        ),
        ('K=mAde9up7Qz\nAUTH_TOKEN="${K}"', [("mAde9up7Qz", "AUTH_TOKEN")]),
        (
            "a = 'old9Made7up'\na = 'new9Made7up'\nsecret = a",
            [("new9Made7up", "secret")],
        ),
        (
            r'{"body": "{\"pwd\": \"mAde9up7Qz\", \"user\": \"guest77\"}"}',
            [("mAde9up7Qz", "pwd")],
        ),
        (r'pwd = "mAde\"9up7Qz" # "remark"', [(r"mAde\"9up7Qz", "pwd")]),
        ('user="guest77"+pwd="mAde9"+"up7Qz"', [("mAde9", "pwd"), ("up7Qz", "pwd")]),
        ('password = ("mAde9up7Qz")', [("mAde9up7Qz", "password")]),
        (
            'pwd = (\n  "mAde9"  # first half\n  "up7Qz"\n)\n"guest77"',
            [("mAde9", "pwd"), ("up7Qz", "pwd")],
        ),
        ('pwd = \\\n  "mAde9"\n  + "up7Qz";', [("mAde9", "pwd"), ("up7Qz", "pwd")]),
        (
            'secret = ["mAde9up7Qz",\n  "made7Up9z"], "x"',
            [("mAde9up7Qz", "secret"), ("made7Up9z", "secret")],
        ),
        ('a, password = "guest77", "mAde9up7Qz"', [("mAde9up7Qz", "password")]),
        ('const [pwd, a] = ["mAde9up7Qz", "guest77"]', [("mAde9up7Qz", "pwd")]),
        ('connect(host, pwd="mAde9up7Qz", port=54321)', [("mAde9up7Qz", "pwd")]),
        ('Hello, pwd = "mAde9up7Qz", thanks', [("mAde9up7Qz", "pwd")]),
        ('#define PASSWORD "mAde9up7Qz"', [("mAde9up7Qz", "PASSWORD")]),
        ("define('DB_PASSWORD', 'mAde9up7Qz');", [("mAde9up7Qz", "DB_PASSWORD")]),
        ('var password string = "mAde9up7Qz"', [("mAde9up7Qz", "password")]),
        ('const string pwd = "mAde9up7Qz";', [("mAde9up7Qz", "pwd")]),
        ('char secret[] = "mAde9up7Qz";', [("mAde9up7Qz", "secret")]),
        ('pwd = os.environ.get("DB_PASS", "mAde9up7Qz")', [("mAde9up7Qz", "pwd")]),
        (
            "db:\n  password:\n    CorrectHorseBattery\n  user: guest77",
            [("CorrectHorseBattery", "password")],
        ),
        (
            "api_key: |-\n  mAde9 up\n\n  7Qz=\nuser: guest77",
            [("mAde9 up", "api_key"), ("7Qz=", "api_key")],
        ),
        (
            "token:\n- mAde9up7Qz\n- 'made7Up9z'",
            [("mAde9up7Qz", "token"), ("made7Up9z", "token")],
        ),
        ("db_pwd=CorrectHorseBattery", [("CorrectHorseBattery", "db_pwd")]),
        (
            'def login():\n    password = KEY\nKEY = "mAde9up7Qz"',
            [("mAde9up7Qz", "password")],
        ),
        ("a = 'mAde9'\na += 'up7Qz'\npwd = a", [("mAde9", "pwd"), ("up7Qz", "pwd")]),
        (
            "a = b\nb = a + pwd\npwd = a\nf(secret=secret, token=userInput)\nauth=required\npwd=user_input",
            [],
        ),
        (
            "credentials:\n  user: guest77x\npwd = getenv('DB_PASS_2')\nThe secret:\n      Nobody knows it",
            [],
        ),
        (
            "password = input()\ntoken_url = 'https://auth.example/v1'\nsecret = 'changeme'",
            [],
        ),
        ("if password == 'mAde9up7Qz': the secret: nobody knows", []),
    ],
)
def test_traces_literals_to_sensitive_names(text, expected):
    assert literals(text) == expected


def test_patterns_enforce_min_lengths_and_use_code_point_offsets():
    text = f"😀 Token: abcdef token=abcde AKIA{'X' * 16} AKIA{'X' * 15} {'a' * 24} {'a' * 23}"
    assert [finding[:3] for finding in find_secrets(text)] == [
        ("assign", 2, 15),
        ("access", 28, 48),
        ("hex", 69, 93),
    ]


def test_assignment_span_covers_name_and_value():
    text = f"{'b' * 24} apikey = 'abcdef' SECRET=AKIA{'X' * 16}"
    actual = [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text)
        if finding.kind != "literal"
    ]
    assert actual == [
        ("hex", "b" * 24),
        ("assign", "apikey = 'abcdef"),
        ("assign", text[-27:]),
        ("access", text[-20:]),
    ]


@pytest.mark.parametrize(
    "unit", [r"<a href=\"x\"> ", r"a=\\\"x\\\" ", 'a="x"+', "a='", "a=wide "]
)
def test_repeated_assignments_scan_in_linear_time(unit):
    cjk_chars = "".join(map(chr, range(0x4E00, 0x9FFF)))
    text = f'wide = "{cjk_chars}"\n"{unit * 30_000}"\n; pwd = "mAde9up7Qz"'
    start_time = time.process_time()
    assert literals(text) == [("mAde9up7Qz", "pwd")]
    # Rescanning the remaining text for each assignment would take many minutes.
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "unit",
    [
        r"pwd=\"x\" ",
        'pwd="x"+',
        "pwd='",
        "pwd=(",
        "pwd=(#",
        "pwd, ",
        "pwd=pwd ",
        "pwd: |\n ",
        'pwd=("pwd=(", ',
    ],
)
def test_repeated_sensitive_assignments_scan_in_linear_time(unit):
    start_time = time.process_time()
    assert literals(f'secret = "mAde9up7Qz";\n{unit * 30_000}')[0] == (
        "mAde9up7Qz",
        "secret",
    )
    assert time.process_time() - start_time < 10


def test_findings_match_simulated_execution_of_random_programs():
    rng = random.Random(0)
    templates = [
        "{} = {}",
        "{} = (\n  {}\n)",
        "var {} string = {}",
        "#define {} {}",
        "n, {} = 1, {}",
        "{} := \\\n {};",
    ]
    for _ in range(300):
        lines, values, exposed = [], {}, set()
        for line_no in range(8):
            name = rng.choice(["a", "b", "c", "password"])
            parts = [
                rng.choice([*values, f'"mAde{line_no}up{part}Qzx"'])
                for part in range(rng.randint(1, 3))
            ]
            values[name] = set().union(
                *(values.get(part, {part.strip('"')}) for part in parts)
            )
            exposed |= values[name] if name == "password" else set()
            lines.append(rng.choice(templates).format(name, " + ".join(parts)))
        assert sorted(literals("\n".join(lines))) == [
            (literal, "password") for literal in sorted(exposed)
        ]


def test_handles_edge_case_duplicate_and_long_texts(spark):
    chain = (
        "v0 = 'mAde9up7Qz'\n"
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(20_000))
        + "pwd = v20000"
    )
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(100_000)} a='", chain, chain]
    rows = (
        scan_secrets(with_conflicting_columns(documents(spark, texts), "secrets"))
        .orderBy("doc_id")
        .collect()
    )
    assert_conflicting_columns_preserved(rows)
    expected = [[]] * (len(texts) - 2) + [[("literal", 6, 16, "pwd", 0.9)]] * 2
    assert [row.secrets for row in rows] == expected
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_job_matches_reference_regexes(spark, medium_data):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    rows = jobs.secret_spans(spark, medium_data).collect()
    texts = load_texts(medium_data)
    for row in rows:
        findings = [
            (kind, *match.span())
            for kind, pattern, min_length in patterns
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        spans = [
            ":".join(map(str, span))
            for span in sorted(findings, key=lambda span: span[1])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert 0 < sum(bool(row.spans) for row in rows) < len(rows) / 5
