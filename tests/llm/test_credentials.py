"""Tests for secret detection. All credentials in this module are fake."""

import hashlib
import random
import re

from firstbill.llm import credentials, jobs
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import documents, generate_text

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/ForThisTest+0123456789abcdefGHIJK"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
HIGH_CONFIDENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def find_high_confidence_spans(text):
    matches = [
        (match.start(group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def collect_detected_secrets(spark, texts, **options):
    rows = sorted(
        credentials.find_secrets(
            documents(spark, enumerate(texts)), **options
        ).collect()
    )
    return [
        [(secret.kind, texts[doc_id][secret.start : secret.end]) for secret in secrets]
        for doc_id, secrets in rows
    ]


def test_high_confidence_spans_match_reference_scan(spark, tmp_path, capsys):
    rng = random.Random(1)
    fragments = [
        "token",
        "TOKEN",
        "Api_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\n\n",
    ]
    fragments += ["AKIA", FAKE_ACCESS_KEY_ID, FAKE_HEX_TOKEN, FAKE_HEX_TOKEN[:23], "😀"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(300)]
    rows += [
        (1, f"token={FAKE_HEX_TOKEN}"),
        (1, f"token={FAKE_HEX_TOKEN}"),
        (None, FAKE_ACCESS_KEY_ID),
        (None, None),
        (-1, ""),
    ]
    rows += [
        (-2, "token=token: abcdefg"),
        (-3, generate_text(50_000, 1) + f" é {FAKE_HEX_TOKEN}" * 3000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.scan_secrets(spark, str(tmp_path))

    def build_expected_row(doc_id, spans):
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind, *_ in HIGH_CONFIDENCE_RULES
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            ",".join(spans),
        )

    actual = [
        (*row[:5], ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)))
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            build_expected_row(doc_id, find_high_confidence_spans(text))
            for doc_id, text in rows
        ],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df, capsys)
    )


def test_assignment_match_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    cases = {
        f'😀 token = "{FAKE_HEX_TOKEN}"': "assign:11:43,hex:11:43",
        "password = abcde": "",
        "login: bob\npassword: hunter22": "login:7:10,assign:21:29",
        "user=token=abcdefg": "login:5:18,assign:11:18",
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(jobs.scan_secrets(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(cases.values())
    assert rows[2].base_sha256 == hashlib.sha256(b"assign:21:29").hexdigest()
    detections = sorted(
        credentials.find_secrets(documents(spark, enumerate(cases))).collect()
    )
    matches = [
        [
            (secret.match_start, secret.end)
            for secret in row.secrets
            if secret.kind == "assign"
        ]
        for row in detections
    ]
    assert matches == [[(2, 43)], [], [(11, 29)], [(5, 18)]]


def test_assigned_key_is_reported_as_both_kinds_with_assignment_first(spark, tmp_path):
    cases = {
        f"token={FAKE_HEX_TOKEN}": "assign:6:38,hex:6:38",
        f"API_KEY: '{FAKE_ACCESS_KEY_ID}.x'": "assign:10:32,access:10:30",
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(jobs.scan_secrets(spark, str(tmp_path)).collect())
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
    assert [(row.spans, row.base_sha256) for row in rows] == expected


def test_text_is_hashed_once_per_document_not_per_match(spark, capsys):
    credentials._find_candidates(
        documents(spark, [(1, f"token={FAKE_HEX_TOKEN}")]), credentials.STRONG_DETECTORS
    ).explain()
    per_match_plan, _, per_document_plan = capsys.readouterr().out.partition(
        "Generate inline"
    )
    assert "xxhash64" in per_document_plan and "text#" not in per_match_plan


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    cases = {
        f"a lone {FAKE_SECRET_KEY} here": [],
        "user = alice\nhost: db.example.com": [],
        f"pwd=abc {FAKE_SECRET_KEY}": [],
        f"access_key_id = {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        "Server=db.example;Uid=sa;Pwd=abc!1": [
            ("host", "db.example"),
            ("login", "sa"),
            ("passphrase", "abc!1"),
        ],
        "see pg://bob:s3c@db.example.com:5432/x": [
            ("url_user", "bob"),
            ("url_password", "s3c"),
            ("url_host", "db.example.com:5432"),
        ],
        "login: bob\npassword: hunter22": [("login", "bob"), ("assign", "hunter22")],
        "login: bob\n \r\npassword: hunter22": [("assign", "hunter22")],
        "[one]\nuser=bob\n[two]\npwd=abc": [],
        "user=bob\n---\npwd=abc": [],
        f"account={FAKE_HEX_TOKEN}": [("hex", FAKE_HEX_TOKEN)],
    }
    assert collect_detected_secrets(spark, list(cases)) == list(cases.values())


def test_max_distance_is_exact_across_bucket_boundaries(spark):
    cases = [
        (padding, gap, order)
        for padding in range(0, 24, 3)
        for gap in (19, 20, 21)
        for order in (1, -1)
    ]
    # The gap is measured between values, so it includes the second assignment's four-character prefix.
    assignments = ["uid=bob", "pwd=" + "x" * 50]
    texts = [
        " " * padding + (" " * (gap - 4)).join(assignments[::order])
        for padding, gap, order in cases
    ]
    assert [
        len(secrets) for secrets in collect_detected_secrets(spark, texts, reach=20)
    ] == [2 * (gap <= 20) for _, gap, _ in cases]


def test_empty_input_returns_no_rows(spark):
    assert collect_detected_secrets(spark, []) == []
