"""Secrets in texts: one automaton for all rules finds where matches can start.

The rules' expressions are reversed and compiled into a single minimal automaton.
Reading a text once from its end, it reports each position where a match of a rule
starts.  From the leftmost of those, the rule's own small automaton runs forward to
the end of the longest match, so every match is found in time linear in the text.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from coursepulse.llm.automata import compile_automaton, parse, reverse
from coursepulse.llm.corpus import map_rows, read_corpus_table

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """``least`` is the shortest length that counts, of the match or, with ``value``, of what is assigned."""

    kind: str
    pattern: str
    least: int = 1
    value: bool = False
    ignore_case: bool = False


BASE_RULES = (
    Rule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]+""",
        least=8, value=True, ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)
#: Tokens with a fixed prefix, private key headers and signed web tokens.
MORE_RULES = (
    Rule("github", r"gh[opsru]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9\-]+", least=20),
    Rule("google", r"AIza[A-Za-z0-9_\-]+", least=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", least=40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES
_ASSIGNED = re.compile(rb"""[^:=]*[:=]\x20*["']?""")


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        trees = [parse(r.pattern, r.ignore_case) for r in rules]
        self.rules = rules
        self.starts = compile_automaton([reverse(t) for t in trees], anywhere=True)
        self.matches = [compile_automaton([t], anywhere=False) for t in trees]

    def _match_end(self, rule: int, data: bytes, start: int) -> int:
        found = self.matches[rule]
        rows, state, end = found.rows, found.start, start
        for at in range(start, len(data)):
            state = rows[state][data[at]]
            if state >= found.accepting:
                end = at + 1
            elif state == found.dead:
                break
        return end

    def find(self, text: str | None) -> list[Span]:
        """Leftmost non-overlapping matches per rule as (kind, start, end) in code points, by start and rule."""
        data = (text or "").encode()
        rows, state, accepting = self.starts.rows, self.starts.start, self.starts.accepting
        reported, place = [], len(data)
        for byte in reversed(data):
            place -= 1
            state = rows[state][byte]
            if state >= accepting:
                reported.append((place, state))
        found, ends = [], [0] * len(self.rules)
        for start, state in reversed(reported):
            for k in self.starts.accepts[state]:
                if start >= ends[k]:
                    ends[k] = self._match_end(k, data, start)
                    length = ends[k] - start
                    if self.rules[k].value:
                        length -= _ASSIGNED.match(data, start).end() - start
                    if length >= self.rules[k].least:
                        found.append((start, k, ends[k]))
        if found and len(data) != len(text):
            points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            found = [(int(points[s]) - 1, k, int(points[e - 1])) for s, k, e in found]
        return [(self.rules[k].kind, s, e) for s, k, e in sorted(found)]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, spans): an array of (kind, start, end) per row, empty for null texts."""
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    def scan(rows: dict) -> dict:
        found = [scanner.value.find(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "spans": [[dict(zip(("kind", "start", "end"), s)) for s in f] for f in found]}

    return map_rows(docs.select("doc_id", "text"), scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of the base rules it holds, their digest, and all spans as text."""
    kinds = [r.kind for r in BASE_RULES]

    def digest(rows: dict) -> dict:
        based = [[s for s in spans if s["kind"] in kinds] for spans in rows["spans"]]
        line = lambda spans: ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)
        return {
            "doc_id": rows["doc_id"],
            **{f"n_{k}": [sum(s["kind"] == k for s in spans) for spans in based] for k in kinds},
            "base_sha256": [hashlib.sha256(line(spans).encode()).hexdigest() for spans in based],
            "spans": [line(spans) for spans in rows["spans"]],
        }

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_rows(find_secrets(read_corpus_table(spark, base, "documents")), digest, schema)
