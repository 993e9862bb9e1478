"""Test secret detection rules against reference regexes, and inferred formats on unseen credentials.

All credentials in this module are fake.
"""

import hashlib
import re
import string
from itertools import combinations

import pyarrow as pa
import pytest

from addressflow.llm import queries
from addressflow.llm.automata import Automaton
from addressflow.llm.secret_scan import MIN_BITS, SecretScanner
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_clashing_columns,
)

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def rule_spans(text, with_names=False):
    assignments = [
        m for m in re.finditer(ASSIGNMENT, text, re.I | re.A) if len(m[2]) >= 12
    ]
    spans = [("assign", *m.span(0 if with_names else 2)) for m in assignments]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text)]
    min_lengths = {"assign": 12, "access": 18, "hex": 16}
    return sorted(
        (s for s in spans if s[2] - s[1] >= min_lengths[s[0]]), key=lambda span: span[1]
    )


def report(text):
    spans = rule_spans(text or "", with_names=True)
    serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
    counts = (
        [span[0] for span in spans].count(kind) for kind in ("assign", "access", "hex")
    )
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def made_up_key(rng):
    return "demo_" + "".join(rng.choices(string.ascii_letters + string.digits, k=30))


def made_up_serial(rng):
    return "-".join(
        "".join(rng.choices("0123456789ABCDEF", k=size)) for size in (8, 4, 4, 12)
    )


def scan_spans(spark, scanner, texts):
    rows_by_id = collect_by_id(
        documents(spark, texts).select("doc_id", scanner.spans().alias("spans"))
    )
    return [list(map(tuple, rows_by_id[doc_id].spans)) for doc_id in range(len(texts))]


def test_query_reports_rule_based_spans(spark, data_dir):
    expected = [
        (doc_id, *report(text)) for doc_id, text in read_sample_texts(data_dir).items()
    ]
    assert rows_of(queries.secret_scan(spark, data_dir).drop("spans")) == expected


def test_rules_handle_boundary_cases(spark, rng, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é API_KEY':  'AKIA00000000000000' apikey=0123456789abcdef",
        "token=12345678901 token=123456789012 toKen=123456789012 token\t=123456789012",
        "token=token = notreachedbyanymatch",
        "AKIA0000000000000 0123456789abcde 0123456789ABCDEF",
        f"{prose(rng, 300_000)} passwd:{'x' * 50_000}",
    ]
    rows = [*enumerate(texts), (None, texts[-4]), (None, texts[-4])]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "found", "spans", "kind", "secret"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert rows_of(result_df.drop("spans")) == [
        (n, *report(text)) for n, text in rows[-2:] + rows[:-2]
    ]
    spans = result_df.filter(f"doc_id = {len(EDGE_CASE_TEXTS)}").first().spans
    assert spans == "assign:3:33,access:15:33,assign:35:58,hex:42:58"


def test_assignment_span_can_include_name_but_detection_depends_on_value(spark):
    scanner = SecretScanner.fit(documents(spark, []))
    texts = pa.array(["é SeCrEt = 'madeupforthetest'", "password = tooshort"])
    assert scanner.scan(texts) == [[("assign", 12, 28)], []]
    assert scanner.scan(texts, with_names=True) == [[("assign", 2, 28)], []]


def test_inferred_formats_detect_unseen_credentials_outside_assignments(spark, rng):
    corpus = [f"{prose(rng, 200, 'ol')} secret: {made_up_key(rng)}" for _ in range(80)]
    corpus += [prose(rng, 300, "ol").upper()]
    serials = [(made_up_serial(rng),) for _ in range(200)] + [(None,)]
    scanner = SecretScanner.fit(
        documents(spark, corpus), frame(spark, "secret STRING", serials)
    )
    assert sorted(fmt.prefix for fmt in scanner.formats) == ["", "demo_"]

    unseen_secrets = [
        factory(rng) for factory in (made_up_key, made_up_serial) for _ in range(50)
    ]
    actual_spans = scan_spans(
        spark, scanner, [f"süß {secret}." for secret in unseen_secrets]
    )
    assert (
        sum(
            spans == [("format", 4, 4 + len(s))]
            for s, spans in zip(unseen_secrets, actual_spans)
        )
        >= 97
    )
    clean_texts = [
        prose(rng, 500, "ol"),
        "undscheinachungverten BERUNDSCHEINACHUNG well-known-phrase",
    ]
    assert scan_spans(spark, scanner, clean_texts) == [[], []]


def brute_force_spans(scanner, text):
    """Return the spans added by the inferred formats, checking every substring."""
    boundaries = [
        n
        for n, char in enumerate(f"{text} ")
        if not (char.isascii() and char.isalnum())
    ]
    candidates, selected = [], []
    for start, end in combinations(range(len(text) + 1), 2):
        for fmt in scanner.formats if end in boundaries else ():
            has_earlier_end = any(
                start + fmt.lengths.start <= boundary < end for boundary in boundaries
            )
            is_valid_length = end - start in fmt.lengths or (
                end - start > fmt.lengths[-1] and not has_earlier_end
            )
            if is_valid_length and (fmt.prefix or start - 1 in [-1, *boundaries]):
                log_prob = fmt.log_probability(token := text[start:end])
                candidates.append((scanner.ordinary_bits(token) - log_prob, start, end))
    for neg_score, start, end in sorted(candidates):
        covered = any(
            rule_start <= start and end <= rule_end
            for _, rule_start, rule_end in rule_spans(text)
        )
        if (
            -neg_score >= MIN_BITS
            and not covered
            and all(end <= a or b <= start for _, a, b in selected)
        ):
            selected.append(("format", start, end))
    return selected


def test_detects_formats_of_any_length_in_urls_and_identifiers(spark, rng):
    def make_secret(prefix, *sizes):
        parts = (
            "".join(rng.choices(string.ascii_letters + string.digits, k=n))
            for n in sizes
        )
        return prefix + ".".join(parts)

    format_specs = [("", 14), ("long-", 260), ("dot", 8, 12, 6)]
    examples_df = frame(
        spark, "secret STRING", [(make_secret(*spec),) for spec in format_specs * 100]
    )
    scanner = SecretScanner.fit(documents(spark, [prose(rng, 5_000)]), examples_df)
    templates = ["see {}.", "https://host.example/v1/{}/items", "KEY_{}"]
    cases = [
        (template, make_secret(*spec))
        for template in templates
        for spec in format_specs * 10
    ]
    texts = [template.format(secret) for template, secret in cases]
    texts += [
        prose(rng, 30),
        f"token={make_secret('', 14)} {make_secret('x', 40)}",
        "dot.dot",
    ]
    actual_spans = scan_spans(spark, scanner, texts)
    expected_spans = [
        [("format", start := s.index("{"), start + len(secret))] for s, secret in cases
    ]
    assert sum(
        actual == expected for actual, expected in zip(actual_spans, expected_spans)
    ) >= 0.95 * len(cases)
    for text, spans in [*zip(texts, actual_spans)][::7] + [*zip(texts, actual_spans)][
        -3:
    ]:
        assert sorted(spans) == sorted(
            rule_spans(text) + brute_force_spans(scanner, text)
        )


def test_corpus_credentials_do_not_displace_provided_examples(spark, rng):
    docs = documents(
        spark, [f"{prose(rng, 9)} token={made_up_key(rng)}" for _ in range(20_000)]
    )
    examples_df = frame(
        spark, "secret STRING", [(made_up_serial(rng),) for _ in range(100)]
    )
    scanner = SecretScanner.fit(docs, examples_df, max_examples=100)
    actual_spans = scan_spans(spark, scanner, [made_up_serial(rng) for _ in range(50)])
    assert actual_spans.count([("format", 0, 31)]) >= 47


def test_state_merging_recovers_generating_automaton(rng):
    samples = ["ab" * int(rng.expovariate(0.7)) + "c" for _ in range(2_000)]
    automaton = Automaton(samples)
    assert len(automaton.arcs) == 3
    assert automaton.log_probability("ab" * 30 + "c") == pytest.approx(-31, abs=2)
    assert (
        automaton.log_probability("aac")
        == automaton.log_probability("ab")
        == float("-inf")
    )


def test_empty_training_set_falls_back_to_rules(spark):
    scanner = SecretScanner.fit(documents(spark, []))
    assert scan_spans(spark, scanner, []) == [] and scan_spans(
        spark, scanner, [None]
    ) == [[]]
    assert scan_spans(spark, scanner, ["0" * 16, "Z" * 16]) == [[("hex", 0, 16)], []]
