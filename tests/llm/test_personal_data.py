"""Personal data: patterns against plain expressions, and the tagger on held-out windows.  All data are invented."""

import random
import re

import numpy as np

from coursepulse.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 12 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }[kind]
            found += [(m.start(), k, (kind, *m.span()))] if good else []
    return [s for _, _, s in sorted(found)]


def sentence(rng):
    """A few invented words around one invented piece of personal data, or a harmless number."""
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 9)))
    card = n(15)
    card += next(c for c in "0123456789" if pd.luhn(card + c))
    made = [f"{word()}.{n(2)}@{word().replace('é', 'e')}.example.com", f"{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}.9",
            card, f"+1 ({n(3)}) 555-{n(4)}", n(5), f"v{n(1)}.{n(1)}"]
    return " ".join([*(word() for _ in range(rng.randint(0, 12))), rng.choice(made), *(word() for _ in range(rng.randint(0, 12)))])


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    parts = ["a@b.co", "@", ".", "1", "12.3.4.5", "256", "+1 ", "(", ")", "-", " ", "4111111111111111", "é", "x", "%", "00", "\n", "555"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pd.pattern_spans(text) == plain_spans(text), repr(text)


def test_tagger_on_held_out_windows():
    rng = random.Random(2)
    windows = [x for _ in range(1500) for x in pd._examples(sentence(rng))]
    tagger, held = pd.train_tagger(windows[:-300]), windows[-300:]
    scores = tagger.emissions(np.array([pd.char_ids(t.ljust(pd.WINDOW)) for t, _ in held]))
    right = [(tagger.decode(s) == [int(c) for c in tags.ljust(pd.WINDOW, "0")]).mean() for s, (_, tags) in zip(scores, held)]
    assert np.mean(right) > 0.97


def test_whole_tables(spark):
    rng = random.Random(3)
    texts = [None, "", "no data", "long " * 40_000 + "bob@mail.example.com"] + [sentence(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        base = plain_spans(text or "")
        assert found[i].n_email == sum(s[0] == "email" for s in base)
        assert set(pd.span_text(base).split(",")) <= set(found[i].spans.split(",")) | {""}
    clean = {r.doc_id: r.text for r in pd.redact_documents(docs).collect()}
    assert clean[0] is None and clean[2] == "no data" and clean[3].endswith("long [EMAIL]")
    assert not any(plain_spans(t or "") for t in clean.values())
    assert pd.find_personal_data(docs.limit(0)).count() == 0
