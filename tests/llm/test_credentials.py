"""Test credential detection and redaction. All credentials, hosts and users here are fake."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sigatlas.llm.credentials import DETECTORS, find_credentials, redact_credentials
from sigatlas.llm.queries import secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    create_docs_df,
    uses_python_udf,
    with_clashes,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000000000"
FAKE_SECRET = "madeUp0/ForTheTests1madeUp0/ForTheTests1"
LINK_CASES = {
    "password = tiny": [],
    "user = alice\nhost = db.example.com": [],
    FAKE_SECRET: [],
    "user = alice\npassword = tiny": [("user", "alice"), ("password", "tiny")],
    "user = alice\n\npassword = tiny": [],
    "user = alice\r\n[other]\r\npassword = tiny": [],
    "user = alice\n---\npassword = tiny": [],
    f"user=alice{' ' * 196}pwd=tiny": [("user", "alice"), ("password", "tiny")],
    f"user=alice{' ' * 197}pwd=tiny": [],
    f"😀 {FAKE_ACCESS_KEY},{FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    "pg://bob:tiny@db.example.com:5432/x": [
        ("url_user", "bob"),
        ("url_password", "tiny"),
        ("url_host", "db.example.com:5432"),
    ],
    "192.0.2.1:22 Secret: 'made-up-value'": [
        ("socket", "192.0.2.1:22"),
        ("assign", "made-up-value"),
    ],
}


def base_spans(text):
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", re.compile(assign_regex, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def test_strong_parts_match_brute_force(spark, tmp_path):
    fragments = 'Token|API_KEY|passwd|=|: |" = "|0123abcd|0123abcd4567ef|AKIA|AKIAMADEUP123|😀|\n| '
    fragments, rng = [
        *fragments.split("|"),
        "toKen=",
        "user=",
        "token=",
    ], random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "user=me0 token=0123456789abcdef " * 5000,
        "a" * 300_000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = secret_scan(spark, str(tmp_path))

    rows = sorted(result.collect())
    assert len(rows) == len(texts) and not uses_python_udf(result)
    for row, text in zip(rows, texts):
        spans = base_spans(text or "")
        kind_counts = Counter(span.split(":")[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ["😀 Token = '0123456789abcdef'"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = secret_scan(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:27,hex:11:27"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_weak_parts_require_nearby_complementary_part_in_same_scope(spark):
    rows = find_credentials(documents(spark, LINK_CASES)).collect()
    actual = {
        row.text: [(p.kind, row.text[p.start : p.end]) for p in row.parts]
        for row in rows
    }
    assert actual == LINK_CASES


def test_redaction_masks_secrets_and_preserves_other_rows(spark, without_broadcasts):
    leaked = '😀 login: alice, token = "0123456789abcdef0123" end'
    rows = [
        (1, leaked),
        (1, leaked),
        (None, leaked),
        (1, "password = tiny"),
        (2, None),
        (3, ""),
    ]
    docs = with_clashes(
        create_docs_df(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    )
    redacted = redact_credentials(docs)

    masked = '😀 login: alice, token = "[REDACTED]" end'
    expected = [(i, masked, len(masked)) for i in (1, 1, None)] + [
        (*row, -1) for row in rows[3:]
    ]
    assert redacted.dtypes == docs.dtypes and preserves_colliding_columns(
        actual := redacted.collect()
    )
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert find_credentials(redacted).filter(F.size("parts") > 0).isEmpty()


def test_redacts_every_secret_in_long_text(spark):
    [row] = redact_credentials(
        documents(spark, ["key 0123456789abcdef é " * 100_000])
    ).collect()
    assert row.text == "key [REDACTED] é " * 100_000


def test_empty_input_returns_no_rows(spark):
    assert redact_credentials(documents(spark, [])).isEmpty()


def test_redacts_secrets_without_false_positives(spark):
    digest = "0123456789abcdef0123"
    clean = [
        "Pi is 3.14159265358979323846, see https://example.org/wiki/Pi",
        f"Fixed in https://example.org/team/tool/commit/{digest}",
        "Use Base64UrlEncoderFactoryBean, as https://example.org says.",
    ]
    leaks = {
        f"Authorization: Bearer {digest}": "Authorization: Bearer [REDACTED]",
        f"client_id=tool {digest}": "client_id=tool [REDACTED]",
        f"{FAKE_ACCESS_KEY},{FAKE_SECRET}": "[REDACTED],[REDACTED]",
        "pg://bob:tiny@db.example.com/x": "pg://bob:[REDACTED]@db.example.com/x",
    }
    rows = sorted(redact_credentials(documents(spark, [*clean, *leaks])).collect())
    assert [row.text for row in rows] == [*clean, *leaks.values()]


def reference_parts(text, reach):
    """Yield the expected credential parts by comparing all pairs. Only blank lines end a scope."""
    matches = sorted(
        (match.start(detector.group), rank, match.end(detector.group), detector)
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    )
    parts = []
    for start, _, end, detector in matches:
        if not (
            detector.weak
            and any(
                prev.role == detector.role and end <= prev_end
                for _, prev_end, prev in parts
            )
        ):
            parts.append((start, end, detector))
    for start, end, detector in parts:
        linked = any(
            (detector.role == "secret") != (other.role == "secret")
            and 0 <= max(other_start - end, start - other_end) <= reach
            and "\n\n" not in text[min(start, other_start) : max(start, other_start)]
            for other_start, other_end, other in parts
        )
        if linked or not detector.weak:
            yield start, end, detector.kind, linked


def test_links_match_all_pairs_reference(spark):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        "user=alice",
        "pwd=tiny",
        "host=db.example",
        "192.0.2.1:22",
        "\n\n",
    ]
    fragments += [
        "pg://bob:tiny@db.example",
        "0123456789abcdef",
        "é" * 15,
        "é" * 29,
        "😀",
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(300)]
    for row in find_credentials(documents(spark, texts), reach=30).collect():
        actual = [(part.start, part.end, part.kind, part.linked) for part in row.parts]
        assert actual == list(reference_parts(row.text, reach=30))
