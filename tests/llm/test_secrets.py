"""Secrets: the automaton against backtracking expressions, on made-up credentials."""

import random
import re

from coursepulse.llm.secrets import BASE_RULES, SecretScanner, find_secrets

PATTERNS = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def by_expressions(text):
    found = []
    for k, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), k, kind, m.end()) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_rules_match_backtracking_on_random_texts():
    # Fragments made up for the test, joined at random to reach overlaps and near misses.
    parts = ["password", "PassWd", "token", "api_key", "apikey", "secret", "=", ":", " ", "  ", '"', "'", "abc", "12345678", "é",
             "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "0123456789abcdef", "_", ".", "\n", "Z"]
    rng, scanner = random.Random(3), SecretScanner(BASE_RULES)
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert scanner.find(text) == by_expressions(text), text


def test_prefixed_tokens_and_keys():
    scanner = SecretScanner()
    # Invented tokens in the shape of real ones.
    text = "ü ghp_" + "a1B2" * 9 + " -----BEGIN RSA PRIVATE KEY----- xoxb-1234567890-abcdefgh"
    assert [(k, text[s:e][:5]) for k, s, e in scanner.find(text)] == [("github", "ghp_a"), ("private_key", "-----"), ("slack", "xoxb-")]


def test_odd_rows_in_a_table(spark):
    rows = [(1, None, 1), (2, "", 2), (2, "", 2), (3, "x" * 300_000 + " token=abcdefgh9", 3), (None, "secret: 'short'", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {(r.doc_id, len(r.spans)) for r in find_secrets(docs).collect()}
    assert found == {(1, 0), (2, 0), (3, 1), (None, 0)}
    assert find_secrets(docs.limit(0)).count() == 0
