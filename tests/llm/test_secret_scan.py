"""The secret scanner against plain regular expressions; all secrets here are made up for the tests."""

import random
import re

import pytest

from farebox.llm import jobs, secret_scan
from farebox.llm.secret_scan import RULES, Rule, Scanner, find_secrets

PLAIN = [
    (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 12),
    (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    (re.compile("[0-9a-f]+"), 0, 16),
]


def plain_spans(text):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(PLAIN)
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def test_scanner_equals_regular_expressions_on_random_texts():
    rng, scanner = random.Random(1), Scanner(secret_scan.BASE_RULES)
    pieces = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "api", " ", "  ", ":", "=", "'", '"', "AKIA", "A1B2C3D4",
              "0123456789abcdef", "deadbeef", "x", "\n", "_", ".", "-", "abcdefghijkl", "ſecret", "K"]
    for _ in range(5000):
        data = "".join(rng.choice(pieces) for _ in range(rng.randrange(25))).encode()
        assert scanner.spans(data) == plain_spans(data.decode("latin-1")), data


def test_a_passed_over_match_still_takes_its_text():
    scanner = Scanner(secret_scan.BASE_RULES)
    assert scanner.spans(b"token=secret:abcdefghijklmnop") == []  # "secret" is the short value of token
    assert scanner.spans(b"token=abc secret:abcdefghijklmnop") == [(10, 0, 33)]


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "x{3}y", "x{2,}", "x{1,3}z", r"\x41\+[^-]?".replace("[^-]?", "[a-c-]"), "(ab|a)(c|bcd)"])
def test_pattern_language(pattern):
    rng, scanner = random.Random(2), Scanner((Rule("r", pattern),))
    for _ in range(500):
        text = "".join(rng.choice("abcdexyzA+-") for _ in range(12))
        # The longest match from each start; Python's own may stop at the first alternative that fits.
        expected, at = [], 0
        while at < len(text):
            ends = [end for end in range(at + 1, len(text) + 1) if re.fullmatch(pattern, text[at:end])]
            if ends:
                expected.append((at, 0, max(ends)))
            at = max(ends, default=at + 1)
        assert scanner.spans(text.encode()) == expected, text


@pytest.mark.parametrize("pattern", ["a*", "(a", "a)", "[a", "é", "a{2", ""])
def test_patterns_that_make_no_sense_are_refused(pattern):
    with pytest.raises(ValueError):
        Scanner((Rule("r", pattern),))


def test_issuer_keys():
    texts = {"github": "ghp_" + "a1B2" * 9, "slack": "xoxb-123456789012-abc", "google": "AIza" + "Zz9_-" * 7, "stripe": "sk_live_" + "4eC3" * 6,
             "jwt": "eyJhbGci.eyJzdWIi.c2ln_-", "pem": "-----BEGIN RSA PRIVATE KEY-----"}
    scanner = Scanner()
    for kind, text in texts.items():
        found = [(s, scanner.kinds[rule], e) for s, rule, e in scanner.spans(f"see {text}, ok".encode())]
        assert (4, kind, 4 + len(text)) in found
    assert not scanner.spans(b"ghp_short AIza eyJ.eyJ.x -----BEGIN PRIVATE KEY")


def test_find_secrets_on_odd_rows(spark):
    long = "x " * 300_000 + "password: Abcdefghij12"
    texts = [None, "", "é中 token='abcdefghijkl' é", long, "no secret", "no secret"]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)] + [(2, "deadbeef" * 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = find_secrets(docs)
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in out.collect()), key=str)
    assert got == sorted([(None, []), (1, []), (2, [("assign", 3, 22)]), (3, [("assign", 600_000, 600_022)]), (4, []), (5, []),
                          (2, [("hex", 0, 16)])], key=str)
    assert find_secrets(docs.limit(0)).count() == 0 and len(RULES) == len({r.kind for r in RULES})


def test_secrets_job(spark, tiny):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = jobs.secrets(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = plain_spans(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for _, k, _ in plain) for kind in range(3)]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in plain)
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
