"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns with checks (octet range, Luhn digit, digit counts) find the regular
forms.  A character tagger, trained on spans that those patterns label in a bounded
sample of the corpus, adds irregular ones such as phone numbers without a plus sign.

Each of the four kinds holds a digit or an at sign, so the tagger reads the
stretches around those characters and nothing else can be missed by skipping the
rest.  A stretch is covered by overlapping windows; their scores are averaged,
weighted toward the middle of each window, and one best tag path is found per
stretch.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.char_tagger import CharTagger, char_ids
from coursepulse.llm.corpus import map_rows, read_corpus_table

KINDS = ("email", "ip", "card", "phone")
LOCAL, DOMAIN = re.compile(r"[A-Za-z0-9._%+-]"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
MARGIN, WINDOW, STRIDE = 24, 64, 32

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(c), 10)) for c in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses found from their at signs, so that long runs of letters are read once."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, last))
        at = text.find("@", last)
    return found


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of regular forms, ordered by start and kind."""
    found = _emails(text)
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of ``text`` within ``MARGIN`` characters of a digit or an at sign."""
    merged: list[tuple[int, int]] = []
    for m in SIGN.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
        else:
            merged.append((start, end))
    return merged


def _windows(length: int) -> list[int]:
    return [*range(0, max(1, length - WINDOW), STRIDE), max(0, length - WINDOW)]


def _examples(text: str) -> list[tuple[str, str]]:
    """(window, tags) with a tag digit per character: 0 outside, else the kind's number."""
    tags = ["0"] * len(text)
    for kind, start, end in pattern_spans(text):
        tags[start:end] = str(KINDS.index(kind) + 1) * (end - start)
    return [
        (text[i : i + WINDOW], "".join(tags[i : i + WINDOW]))
        for start, end in stretches(text)
        for i in (start + w for w in _windows(end - start))
    ]


def training_windows(docs: DataFrame, sample: int) -> list[tuple[str, str]]:
    """Up to ``sample`` distinct labelled windows, chosen by hash over the whole corpus."""
    def label(rows: dict) -> dict:
        found = sorted({x for t in rows["text"] if t for x in _examples(t)})
        return {"rank": [zlib.crc32(x.encode()) for x, _ in found], "window": [x for x, _ in found], "tags": [y for _, y in found]}

    windows = map_rows(docs.select("text"), label, "rank bigint, window string, tags string").distinct()
    return [(r.window, r.tags) for r in windows.orderBy("rank", "window", "tags").limit(sample).collect()]


def train_tagger(examples: list[tuple[str, str]]) -> CharTagger | None:
    """Fit the tagger; half of the phone numbers lose their plus sign to teach irregular forms."""
    if not examples:
        return None
    texts, tags = [], []
    for k, (text, marks) in enumerate(examples):
        if k % 2:
            plus = [i for i, c in enumerate(text) if c == "+" and marks[i] == "4"]
            text = "".join(" " if i in plus else c for i, c in enumerate(text))
            marks = "".join("0" if i in plus else c for i, c in enumerate(marks))
        texts.append(char_ids(text.ljust(WINDOW)))
        tags.append([int(c) for c in marks.ljust(WINDOW, "0")])
    return CharTagger(len(KINDS) + 1).fit(np.array(texts), np.array(tags))


def tagger_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans tagged in each text that hold what their kind needs and end at word edges."""
    parts = [(k, start, end) for k, text in enumerate(texts) for start, end in stretches(text)]
    places = [(p, i) for p, (_, start, end) in enumerate(parts) for i in _windows(end - start)]
    total = [np.zeros((end - start, len(KINDS) + 1)) for _, start, end in parts]
    weight = [np.zeros((end - start, 1)) for _, start, end in parts]
    shape = np.minimum(np.arange(WINDOW) + 1, np.arange(WINDOW, 0, -1))[:, None]
    for first in range(0, len(places), 1024):
        chosen = places[first : first + 1024]
        ids = [char_ids(texts[parts[p][0]][parts[p][1] + i : min(parts[p][1] + i + WINDOW, parts[p][2])].ljust(WINDOW)) for p, i in chosen]
        for (p, i), scores in zip(chosen, tagger.emissions(np.array(ids))):
            size = min(WINDOW, len(total[p]) - i)
            total[p][i : i + size] += (scores * shape)[:size]
            weight[p][i : i + size] += shape[:size]
    found: list[list[Span]] = [[] for _ in texts]
    for (k, start, _), scores, count in zip(parts, total, weight):
        tags = tagger.decode(scores / count)
        edges = [0, *(np.flatnonzero(np.diff(tags)) + 1), len(tags)]
        for a, b in zip(edges, edges[1:]):
            if tags[a] and (span := _checked(texts[k], KINDS[tags[a] - 1], start + int(a), start + int(b))):
                found[k].append(span)
    return found


def _checked(text: str, kind: str, start: int, end: int) -> Span | None:
    """The span without outer blanks, if it is of its kind and no part of a longer word."""
    while start < end and text[start] in " (":
        start += 1
    while start < end and text[end - 1] in " (.,":
        end -= 1
    body = text[start:end]
    whole = not (text[start - 1 : start].isalnum() and start or text[end : end + 1].isalnum())
    if kind == "email":
        good = bool(re.fullmatch(r"\S+@\S+", body))
    elif kind == "ip":
        good = bool(re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", body)) and _valid(kind, body)
    else:
        good = bool(re.fullmatch(r"\+?[\x20().0-9-]+", body)) and _valid(kind, body)
    return (kind, start, end) if whole and good else None


def _all_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the spans of the patterns, and those together with the tagger's others."""
    based = [pattern_spans(t) for t in texts]
    tagged = tagger_spans(texts, tagger) if tagger else [[] for _ in texts]
    both = []
    for base, more in zip(based, tagged):
        new = [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        both.append((base, sorted([*base, *new], key=lambda s: (s[1], KINDS.index(s[0])))))
    return both


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact_documents(docs: DataFrame, sample: int = 3000) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null texts stay null.

    ``sample`` bounds the labelled windows that the tagger learns from.
    """
    tagger = train_tagger(training_windows(docs, sample))
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def clean(rows: dict) -> dict:
        spans = _all_spans([t or "" for t in rows["text"]], model.value)
        rows["text"] = [t if t is None else redact(t, found) for t, (_, found) in zip(rows["text"], spans)]
        return rows

    return map_rows(docs, clean)


def find_personal_data(docs: DataFrame, sample: int = 3000) -> DataFrame:
    """Per row of ``docs``: counts and digest of pattern spans, and all spans as ``kind:start:end``.

    Positions count code points, ends are exclusive, a null text has no spans.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_tagger(training_windows(docs, sample)))

    def scan(rows: dict) -> dict:
        spans = _all_spans([t or "" for t in rows["text"]], model.value)
        counts = {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in spans] for k in KINDS}
        return {
            "doc_id": rows["doc_id"], **counts,
            "base_sha256": [hashlib.sha256(span_text(base).encode()).hexdigest() for base, _ in spans],
            "spans": [span_text(found) for _, found in spans],
        }

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return map_rows(docs.select("doc_id", "text"), scan, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Find personal data in every document of the corpus."""
    return find_personal_data(read_corpus_table(spark, base, "documents"))
