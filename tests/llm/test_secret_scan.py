"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq

from riskloom.llm import queries
from riskloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, BlobLedger, SecretRule
from riskloom.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import column, collect_records

HEX_SECRET = "0123456789abcdef" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_finding_spans(row):
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["findings"]
    ]


def count_scanned_pairs(ledger):
    return ledger.entries().selectExpr("explode(rules)").count()


def test_findings_match_reference_regex_search(spark, either_limits, tmp_path):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "😀",
        "é",
        HEX_SECRET[:12],
        "AKIA",
        "X" * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        HEX_SECRET,
        f"é {HEX_SECRET} " * 20_000,
        *[f"password: {HEX_SECRET}"] * 150,
    ]
    actual = collect_records(
        BlobLedger(spark, str(tmp_path), BASE_RULES).scan(make_documents(spark, texts)),
        "doc_id",
    )
    assert [get_finding_spans(row) for row in actual] == [
        reference_spans(text) for text in texts
    ]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    schema = "path string, revision int, text string"
    keys = ["path", "revision"]
    history = [
        ("a", 1, f"x {HEX_SECRET}"),
        ("b", 1, f"x {HEX_SECRET}"),
        ("a", 2, "pin 1234"),
        (None, None, None),
    ]
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    first_scan = collect_records(
        ledger.scan(create_small_dataframe(spark, history, schema), keys), *keys
    )
    assert [get_finding_spans(row) for row in first_scan] == [
        [("hex", 2, 34)],
        [],
        [("hex", 2, 34)],
        [],
    ]
    assert (
        collect_records(
            ledger.scan(create_small_dataframe(spark, history, schema), keys), *keys
        )
        == first_scan
    )
    assert (count_scanned_pairs(ledger), len(list(tmp_path.glob("scan=*")))) == (
        3 * 3,
        1,
    )

    history += [("a", 3, f"x {HEX_SECRET}"), ("b", 2, "new")]
    ledger.scan(create_small_dataframe(spark, history, schema), keys)
    assert count_scanned_pairs(ledger) == 4 * 3

    rules = [
        *BASE_RULES[:2],
        replace(BASE_RULES[2], min_length=40),
        SecretRule("pin", r"pin \d{4}"),
    ]
    actual = collect_records(
        BlobLedger(spark, str(tmp_path), rules).scan(
            create_small_dataframe(spark, history, schema), keys
        ),
        *keys,
    )
    assert [get_finding_spans(row) for row in actual] == [
        [],
        [("pin", 0, 8)],
        [],
        [],
        [],
        [],
    ]
    assert count_scanned_pairs(ledger) == 4 * 3 + 4 * 2


def test_reruns_scan_with_missing_success_marker(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    docs_df = make_documents(spark, [HEX_SECRET])
    first_scan = collect_records(ledger.scan(docs_df))
    next(tmp_path.glob("scan=*/_SUCCESS")).unlink()
    assert count_scanned_pairs(ledger) == 0
    assert collect_records(ledger.scan(docs_df)) == first_scan and count_scanned_pairs(
        ledger
    ) == len(DEFAULT_RULES)


def test_redacts_secrets_and_preserves_surrounding_text(spark, either_limits, tmp_path):
    cases = {
        f'😀 token = "{HEX_SECRET}"\ufeff é': '😀 token = "#"\ufeff é',
        f"{HEX_SECRET}\ufeff{HEX_SECRET}": "#\ufeff#",
        f"secret=x.{HEX_SECRET}.{HEX_SECRET}.y, {HEX_SECRET}AKIA{'X' * 16}.": "secret=#, #.",
        f"-----BEGIN PRIVATE KEY-----\n{'Q' * 64}\n-----END": "-----BEGIN PRIVATE KEY-----\n#-----END",
        f"ghp_{'X' * 36} xoxb-{'X' * 12} eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 9}": "# # #",
        "ftp://me:madeup@host:21/": "ftp://me:#@host:21/",
        f"é {HEX_SECRET} " * 20_000: "é # " * 20_000,
    } | dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))
    docs_df = with_conflicting_columns(
        make_documents(spark, list(cases)), "findings", "blob_id"
    )
    redacted_df = BlobLedger(spark, str(tmp_path)).redact(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    assert column(redacted_df, "text", "doc_id") == list(cases.values())


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    docs_df = make_documents(spark, [HEX_SECRET] * 3, [1, 1, None])
    assert (
        ledger.scan(docs_df.limit(0)).count()
        == ledger.redact(docs_df.limit(0)).count()
        == 0
    )
    actual = collect_records(
        ledger.scan(with_conflicting_columns(docs_df, "blob_id", "rules"))
    )
    assert [get_finding_spans(row) for row in actual] == [[("hex", 0, 32)]] * 3


def test_secret_findings_query_hashes_base_rule_findings(spark, medium_tables):
    texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts,
        collect_records(queries.secret_findings(spark, medium_tables), "doc_id"),
        strict=True,
    ):
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))
