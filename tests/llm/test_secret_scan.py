"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm.queries import secret_spans
from tallyline.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tallyline.llm.trigram_index import build_index, search_index, build_trigram_query
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, table_rows

HEX = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "PassWd",
    "secret",
    "=",
    " : ",
    '"',
    "abc",
    "AKIA",
    "MADEUP00",
    HEX[:12],
    HEX,
]
TEXT_FRAGMENTS += [" ", "😀é", "\n"]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmadeup\n-----END RSA PRIVATE KEY-----",
    "web_token": f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}",
    "bearer": f"Bearer {'x' * 30}",
    "url_password": "postgres://user:madeup@host.test",
    "github": f"ghp_{'x' * 36}",
    "slack": f"xoxb-{'x' * 12}",
    "stripe": f"sk_live_{'x' * 20}",
    "google": f"AIza{'x' * 35}",
}


def reference_secret_spans(
    text: str | None, rules=DEFAULT_RULES, match_start_kinds=()
) -> list[tuple]:
    spans = [
        (
            match.start(0 if rule.kind in match_start_kinds else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [
        (rules[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", [{"akia"}]),
        ("(?i)(token|api_?key).*end", [{"token", "apikey", "api_key"}, {"end"}]),
        (r"\bgh[op]_\w+", [{"gho_", "ghp_"}]),
        (r"(abc\d+|\w+defg)+", [{"abc", "defg"}]),
        ("(abc)?x+", []),
        ("abc|x", []),
        ("[0-9a-f]{24,}", []),
        ("[^a]bc", []),
        ("(?!abc)x", []),
        (r"abc\p{L}", []),
        ("[a[b]]cd", []),
    ],
)
def test_trigram_query_extracts_required_literals(pattern, query):
    assert build_trigram_query(pattern) == query


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "cab_", "[ab]", "[^a]", ".", "[a-c]"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=3).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "({}){}".format, children, st.sampled_from(["?", "*", "+", "{2}", "{1,2}"])
        ),
    ),
    max_leaves=6,
)


@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(REGEX_STRATEGY)
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB_x")).lower()
    assert all(
        any(literal in text for literal in clause)
        for clause in build_trigram_query(pattern)
    )


def test_index_prunes_candidates_without_python_udfs(spark, capsys):
    docs_df = documents(spark, ["a TOKEN", "tok oke ken", "tok ken", "akia", "no"])
    candidates_df = search_index(
        build_index(docs_df),
        [build_trigram_query("token"), build_trigram_query("AKIA"), []],
    )
    assert_rows(
        candidates_df.select("satisfied"),
        [([True, False, False],)] * 2 + [([False, True, False],)],
    )
    for df in (candidates_df, redact_secrets(docs_df)):
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(df, capsys))


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_spans_match_full_scan(spark, max_broadcast):
    rng = random.Random(max_broadcast)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *SAMPLE_SECRETS.values(),
        "token:token:abcdefgh",
        f"é {HEX}" * 3000,
        f"token={HEX}",
        f"token={HEX}",
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(None, text) for text in texts]),
        "secrets",
        "text_key",
    )
    result_df = find_secrets(docs_df, max_broadcast=max_broadcast)
    assert_rows(
        result_df.select("text", "secrets").collect(),
        [(text, reference_secret_spans(text)) for text in texts],
    )
    assert_conflicting_columns_preserved(result_df)
    assert all(
        reference_secret_spans(text)[0][0] == kind
        for kind, text in SAMPLE_SECRETS.items()
    )


def test_prebuilt_index_supports_new_rules(spark):
    docs_df = documents(spark, ["my PIN 1234", "pin", None])
    rules = [SecretRule("pin", r"PIN (\d+)", 1)]
    rows = collect_sorted(find_secrets(docs_df, rules, build_index(docs_df)))
    assert [row.secrets for row in rows] == [[("pin", 7, 11)], [], []]
    assert find_secrets(documents(spark, []), DEFAULT_RULES[2:3]).collect() == []


def test_overlapping_secrets_are_redacted_once(spark):
    cases = {
        f'😀 token = "{HEX}" and {HEX}.': '😀 token = "#" and #.',
        f"password=x{HEX}x{HEX}x é": "password=# é",
        f"{HEX}AKIA{'X' * 16}": "#",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    assert [
        row.text
        for row in collect_sorted(redact_secrets(documents(spark, cases), mark="#"))
    ] == list(cases.values())


def test_redacts_only_secrets_in_long_multibyte_text(spark):
    filler = "é語😀 " * 20
    docs_df = documents(
        spark, [f"{filler}token=madeup1 {filler}x://u:mädeup😀@h {HEX} " * 5000]
    )
    assert (
        redact_secrets(docs_df, mark="#").first().text
        == f"{filler}token=# {filler}x://u:#@h # " * 5000
    )
    assert find_secrets(
        documents(spark, [f"😀 {HEX}"]), in_bytes=True
    ).first().secrets == [("hex", 5, 37)]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        (f'😀 token = "{HEX}"', 1, 0, 1, "assign:2:43,hex:11:43"),
        (f"API_KEY:AKIA{'X' * 16}", 1, 1, 0, "assign:0:28,access:8:28"),
        ("password=short passwd=madeup", 1, 0, 0, "assign:15:28"),
        ("token:token:abcdefgh", 0, 0, 0, ""),
        (None, 0, 0, 0, ""),
    ]
    documents(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]
    assert_rows(secret_spans(spark, str(tmp_path)), expected)


def test_sample_corpus_spans_match_reference(spark, small):
    def build_expected_row(doc: dict) -> tuple:
        spans = reference_secret_spans(doc["text"], DEFAULT_RULES, ["assign"])
        base_spans_str = ",".join(
            "{}:{}:{}".format(*span)
            for span in reference_secret_spans(
                doc["text"], DEFAULT_RULES[:3], ["assign"]
            )
        )
        counts = (
            [kind for kind, *_ in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        spans_str = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(base_spans_str.encode()).hexdigest(),
            spans_str,
        )

    assert_rows(
        secret_spans(spark, small),
        map(build_expected_row, table_rows(small, "documents")),
    )
