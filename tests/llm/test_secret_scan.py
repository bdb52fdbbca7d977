"""Tests for pattern-based and randomness-based secret detection. All keys here are fake."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from fleetlens.llm import queries
from fleetlens.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
    randomness_p_value,
)
from fleetlens.llm.secret_scan import (
    P_VALUE_LEVELS,
    find_spans,
    fit_cutoffs,
    find_pattern_spans,
    find_lowest_cutoff,
    redact_secrets,
    with_secret_spans,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)


def generate_fake_key(rng, encoding="base62", length=32):
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


FAKE_KEY = generate_fake_key(random.Random(0))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("password=abcdef", [("assign", 0, 15)]),
        ("password=abcde", []),
        ('😀 my_API_Key\' : "a.b-c=d"', [("assign", 5, 24)]),
        ("token\t= abcdef, ſecret=abcdef, toKen=abcdef", []),
        ("secret=token: abcdef", []),
        ("AKIA" + "Z" * 16, [("access", 0, 20)]),
        ("AKIA" + "Z" * 15, []),
        ("x" + "a" * 24 + " " + "a" * 23, [("hex", 1, 25)]),
        ("token=" + "0" * 24, [("assign", 0, 30), ("hex", 6, 30)]),
    ],
)
def test_known_patterns_on_boundary_cases(text, spans):
    assert find_pattern_spans(text) == spans


@pytest.mark.parametrize("length", [20, 40, 200])
@pytest.mark.parametrize("encoding", ["upper_hex", "base32", "base36", "base64"])
def test_random_keys_have_roughly_uniform_p_values(encoding, length):
    rng = random.Random(length)
    keys = (generate_fake_key(rng, encoding, length) for _ in range(500))
    p_values = np.array([randomness_p_value(key, encoding) for key in keys])
    assert np.mean(p_values < P_VALUE_LEVELS[0]) < 0.015
    assert 0.15 < np.mean(p_values < 0.3) < 0.4


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("aA0aA0aA0aA0aA0aA0aA0aA0", "symbols"),
        ("Thequickbrownfxjmpsvlazydg", "kinds"),
        ("AzByCxDwEvFuGtHsIrJqKpLo", "runs"),
        ("0123456789ABCDEFGHIJKLMNOPabcdefghijklmnop", "serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert run_randomness_tests(token, infer_encoding(token))[test] < 0.001


def test_detects_random_keys_and_ignores_identifiers():
    benign_text = "AbstractSingletonProxyFactoryBeanHandler internationalization 12345678901234567890"
    assert find_spans(benign_text, {}) == []
    assert find_spans(f"é {FAKE_KEY}== token={FAKE_KEY}", {}) == [
        ("random", 2, 36),
        ("assign", 37, 75),
    ]


def test_cutoff_increases_only_with_excess_false_positives():
    key_counts = [
        round(10_000 * (stop - start))
        for start, stop in zip(P_VALUE_LEVELS, [*P_VALUE_LEVELS[1:], 1])
    ]
    assert (
        find_lowest_cutoff(key_counts, 0.05)
        == find_lowest_cutoff([1] + [0] * 8, 0.05)
        == P_VALUE_LEVELS[0]
    )
    assert (
        find_lowest_cutoff([n + 2000 * (i < 3) for i, n in enumerate(key_counts)], 0.05)
        == P_VALUE_LEVELS[3]
    )


def test_short_identifiers_do_not_raise_cutoff_for_long_keys(spark):
    rng = random.Random(3)
    parts = "Request Handler Factory User Session Table Index Update Value Config Stream".split()
    identifiers = ["".join(rng.sample(parts, 6))[:22] for _ in range(1500)]
    keys = [generate_fake_key(rng, length=40) for _ in range(300)]
    cutoffs = fit_cutoffs(documents(spark, identifiers + keys))
    assert cutoffs["base62", 20] > cutoffs["base62", 32] == P_VALUE_LEVELS[0]


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    redactions = {
        f"{long_text} {FAKE_KEY}": f"{long_text} [SECRET]",
        "a token=" + "0" * 24 + f" b {FAKE_KEY}.": "a [SECRET] b [SECRET].",
        "ab" * 20_000: "[SECRET]",
    }
    texts = [*EDGE_CASE_TEXTS, *redactions, *redactions]
    docs = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts), n_chars=[None] * len(texts))
    )
    scanned_df = with_secret_spans(docs)
    assert {row.text for row in scanned_df.collect() if row.spans} == set(redactions)
    assert_conflicting_columns_preserved(scanned_df, "spans")
    redacted_df = redact_secrets(docs)
    expected_texts = sorted(redactions.get(text, text) for text in texts[1:])
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [
        (None, None),
        *((t, len(t)) for t in expected_texts),
    ]
    assert redacted_df.columns == docs.columns
    assert redact_secrets(documents(spark, [])).collect() == []


def test_report_lists_all_spans_and_hashes_pattern_spans(spark, tmp_path):
    texts = [f"{FAKE_KEY} token=" + "0" * 24, None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:33:63,hex:39:63"
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"random:0:32,{pattern_spans}",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def reference_scan(texts: list[str]) -> tuple[dict, list[list[tuple]]]:
    """Compute the cutoffs and each text's spans from all p-values, without prefiltering."""
    rules = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
            6,
        ),
        "access": ("", 20),
        "hex": ("", 24),
    }
    value_patterns = {
        "assign": "[A-Za-z0-9+/_.=-]+",
        "access": "AKIA[A-Z0-9]+",
        "hex": "[0-9a-f]+",
    }
    spans = [[] for _ in texts]
    strata = defaultdict(list)
    cutoffs = {}
    for text, doc_spans in zip(texts, spans):
        for kind, (prefix, min_length) in rules.items():
            matches = re.finditer(f"{prefix}({value_patterns[kind]})", text)
            doc_spans += [
                (kind, *match.span())
                for match in matches
                if len(match[1]) >= min_length
            ]
        for match in re.finditer(r"(?a)([\w+/-]{20,})=?=?", text):
            is_covered = any(
                start <= match.start() and match.end(1) <= end
                for _, start, end in doc_spans
            )
            if not is_covered and (encoding := infer_encoding(match[1])):
                length_bucket = max(
                    n for n in (20, 24, 32, 48, 64, 128) if n <= len(match[1])
                )
                strata[encoding, length_bucket].append(
                    (randomness_p_value(match[1], encoding), match, doc_spans)
                )
    for stratum, candidates in strata.items():
        tail_counts = {
            level: sum(p >= level for p, *_ in candidates) for level in P_VALUE_LEVELS
        }
        estimated_keys = (tail_counts[0.3] + 2 * math.sqrt(tail_counts[0.3]) + 2) / 0.7
        valid_levels = [
            level
            for level in P_VALUE_LEVELS
            if estimated_keys * (1 - level) >= 0.95 * tail_counts[level]
        ]
        if tail_counts[P_VALUE_LEVELS[0]]:
            cutoffs[stratum] = min(valid_levels, default=0.3)
            for p, match, doc_spans in candidates:
                doc_spans += [("random", *match.span())] * (p >= cutoffs[stratum])
    return cutoffs, [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]


def test_spans_and_cutoffs_match_reference(spark):
    rng = random.Random(7)
    parts = ["Get", "V2", "Xml", "Id", "Http", "Tmp3", "Db", "Qz8"]
    token_factories = [
        lambda: generate_fake_key(
            rng, rng.choice(list(ENCODINGS)), rng.randrange(17, 70)
        ),
        lambda: "".join(rng.choices(parts, k=8)),
        lambda: "AKIA" + generate_fake_key(rng, "upper_base36", rng.randrange(14, 19)),
        lambda: rng.choice(["Api_Key' : ", "passwd=", "é😀 plain words", "TOKEN:ab"]),
    ]
    separators = [" ", " ", "\n", "=", ""]
    texts = [
        "".join(
            rng.choice(token_factories)() + rng.choice(separators) for _ in range(n)
        )
        for n in range(60)
    ]
    cutoffs, spans = reference_scan(texts)
    docs = documents(spark, texts)
    assert fit_cutoffs(docs) == cutoffs and len(set(cutoffs.values())) > 1
    assert collect_sorted_rows(with_secret_spans(docs), "doc_id", "spans") == list(
        enumerate(spans)
    )
