"""The automaton-based scanner agrees with reference regexes. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cellarbook.llm import queries
from cellarbook.llm.automaton import compile_matcher, compile_start_finder
from cellarbook.llm.secret_scan import RULES, Rule, Scanner, find_secrets, mask_secrets
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_edge_case_documents,
)

SCANNER = Scanner(RULES)
# Maps each base rule to (regex, capture group to measure, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *"token PassWord passwd ſecret Api_Key apikey AKIA = : ' \" é 🙂 - a".split(),
    " ",
    "\n",
    "0123abcd",
    "Z9" * 4,
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "token=", "f" * 23, " " * 300]),
            max_size=60,
        ).map("".join)
    )
)
def test_base_rules_match_reference_regexes(texts):
    for text, spans in zip(
        texts, SCANNER.spans([text.encode() for text in texts]), strict=True
    ):
        assert [
            (kind, start, end)
            for kind, start, _, end in spans
            if kind in REFERENCE_RULES
        ] == find_reference_spans(text)


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", ".", "[^a]", "[b-c]", r"\d", "(?i:A)", "[^1b]"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,3}"])
    ),
    max_leaves=5,
)


@settings(deadline=None)
@given(
    st.lists(REGEX_STRATEGY, min_size=1, max_size=3),
    st.text("abc1", min_size=1, max_size=8),
)
def test_random_patterns_compile_to_equivalent_automata(patterns, text):
    finder = compile_start_finder(patterns)
    is_match_start = finder.accepts[
        finder.states(np.frombuffer(text.encode()[::-1], np.uint8))[::-1]
    ]
    for pattern_index, pattern in enumerate(patterns):
        matcher = compile_matcher(pattern)
        for start in range(len(text)):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:end])
            ]
            assert is_match_start[start, pattern_index] == bool(ends)
            assert matcher.longest_match(text.encode(), start, len(text)) == max(
                ends, default=start
            )


def test_automata_are_minimal():
    assert len(compile_matcher("(a|b)*abb").transitions) == 5
    assert (
        len(compile_matcher("(aa*|a+)(b|b)").transitions)
        == len(compile_matcher("a+b").transitions)
        == 4
    )


@pytest.mark.parametrize("pattern", [r"^a", r"(a)\1", r"a(?=b)", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([Rule("bad", pattern)])


def test_discarded_match_still_consumes_input():
    assert SCANNER.spans([b"token=token = abcdefgh", b"token", b"=abcdefgh"]) == [
        [],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        ),
        ("web_token", "eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.bWFkZXVw"),
        ("service_token", "ghp_" + "MadeUp" * 6),
        ("bearer", "Bearer " + "MadeUp" * 4),
        ("url_password", "://nobody:made-up@"),
    ],
)
def test_detects_additional_secret_formats(kind, text):
    assert [
        (span[0], span[1], span[3])
        for span in SCANNER.spans([f"é {text} é".encode()])[0]
    ] == [(kind, 2, len(text) + 2)]


def test_edge_case_rows(spark):
    secret_rows = [
        (20, f"{LONG_TEXT} é token = '{'ab' * 12}'", None),
        (21, f"AKIA{'X' * 16}{'0' * 24} and passwd:123456", None),
    ]
    df = make_edge_case_documents(spark, [*EDGE_CASE_ROWS, *secret_rows]).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    findings_df = find_secrets(df)
    for row in findings_df.collect():
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["secrets"]
        ] == find_reference_spans(row["text"] or "")
    assert_columns_preserved(findings_df, "secrets")

    masked_df = mask_secrets(df)
    expected_texts = [
        f"{LONG_TEXT} é token = '[SECRET]'",
        "[SECRET] and passwd:[SECRET]",
    ]
    expected = [
        *((row[1], -1) for row in EDGE_CASE_ROWS),
        *((text, len(text)) for text in expected_texts),
    ]
    assert_same_rows(masked_df.select("text", "n_chars"), expected)
    assert masked_df.dtypes == df.dtypes
    assert_columns_preserved(masked_df)
    assert not find_secrets(mask_secrets(make_edge_case_documents(spark, []))).collect()


def test_secret_findings_match_reference_on_sample(spark, sample, sample_texts):
    def summarize_findings(text: str) -> tuple:
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        (doc_id, *summarize_findings(text)) for doc_id, text in sample_texts.items()
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_findings(spark, sample), expected)
