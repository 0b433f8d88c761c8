"""Repeated passages: remove every byte covered by a 400-byte string that starts elsewhere too.

Comparing all 400-byte strings of a corpus would shuffle many times its size.  Instead
each string is known by its anchor, the least hash among the 280-byte strings inside it;
equal strings have equal anchors at equal places.  Neighbouring strings mostly share
their anchor and form a run, so a corpus has one run for every sixty bytes or so.

1. Anchors that occur once rule their runs out.  A bitmap of bounded size holds the others.
2. A run whose whole context occurs twice is repeated as a whole.
3. Where an anchor has different contexts, as at the edges of a shared passage, one
   run per context is compared string by string.

Every step counts hashes of 64 bits by grouped aggregation, so a passage that a third
of the corpus shares is never gathered, and the result is the same as from comparing all strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.corpus import map_rows, read_corpus_table
from coursepulse.llm.hashing import mix
from coursepulse.session import materialize

Result = Callable[[list, list, list], dict]

LENGTH, ANCHOR = 400, 280
_SPAN = LENGTH - ANCHOR + 1
#: Bytes of text handled at once; longer texts are cut into overlapping pieces.
SEGMENT = 1 << 20
#: Bits of the bitmap of repeated anchors, 16 MB.  When it fills up, more runs go through the exact steps.
BITS = 1 << 27
_U = np.uint64
_TABLE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=_U)
_BASE = 0x5851F42D4C957F2D
_PLACE = _U(2**24 - 1)


def _powers(base: int) -> np.ndarray:
    return np.concatenate([[_U(1)], np.multiply.accumulate(np.full(SEGMENT, base, _U))])


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


class Runs:
    """Runs of neighbouring strings with one anchor, over pieces of texts given as (text number, offset, bytes).

    Each run has its text ``owner``, the start ``begin`` of its first string in that text, and its ``size`` in strings.
    """

    def __init__(self, pieces: list[tuple[int, int, bytes]]):
        data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
        ends = np.cumsum([len(p) for _, _, p in pieces])
        self._sums = np.concatenate([[_U(0)], np.cumsum(_TABLE[data] * _UP[: len(data)], dtype=_U)])
        hashes = self._between(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
        keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=_U)
        blocks = np.append(keys, np.full(-len(keys) % _SPAN, 2**64 - 1, _U)).reshape(-1, _SPAN)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        places = (np.minimum(behind[: len(keys) - _SPAN + 1], ahead[_SPAN - 1 : len(keys)]) & _PLACE).astype(np.int64)
        for end in ends[:-1]:  # strings that would reach into the next piece
            places[end - LENGTH + 1 : end] = -1
        edges = np.flatnonzero(np.diff(places)) + 1
        first, last = np.append(0, edges), np.append(edges, len(places))
        inside = places[first] >= 0
        self._first, self.size = first[inside], (last - first)[inside]
        place, piece = places[self._first], np.searchsorted(ends, self._first, "right")
        self.owner = np.array([k for k, _, _ in pieces])[piece]
        shift = np.array([o for _, o, _ in pieces]) - np.append(0, ends[:-1])
        self.begin = self._first + shift[piece]
        self.anchors = hashes[place]
        shape = ((place - self._first) * LENGTH + self.size).astype(_U)
        self.contexts = mix(self._between(self._first, self._first + self.size + LENGTH - 1) + shape).view(np.int64)

    def _between(self, start, end) -> np.ndarray:
        """Hashes of the bytes from each start to its end, the same wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * _DOWN[start])

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all strings of the chosen runs: their run, their number in it and their hash."""
        sizes = self.size[chosen]
        run = np.repeat(chosen, sizes)
        number = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = self._first[run] + number
        return run, number, self._between(start, start + LENGTH).view(np.int64)


def runs_of(texts: list[str | None]) -> Iterator[Runs]:
    """The runs of ``texts``, several texts or a piece of a long one at a time."""
    pieces, total = [], 0
    for k, text in enumerate(texts):
        data = (text or "").encode()
        for start in range(0, len(data) - LENGTH + 1, SEGMENT - LENGTH + 1):
            piece = data[start : start + SEGMENT]
            if total + len(piece) > SEGMENT:
                yield Runs(pieces)
                pieces, total = [], 0
            pieces.append((k, start, piece))
            total += len(piece)
    if pieces:
        yield Runs(pieces)


def _text_key(text: str | None) -> int:
    return int.from_bytes(hashlib.blake2b((text or "").encode(), digest_size=8).digest(), "big", signed=True)


def _slots(anchors: np.ndarray) -> list[np.ndarray]:
    return [((anchors >> _U(shift)) % _U(BITS)).astype(np.int64) for shift in (0, 32)]


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap in which the two bits of every anchor that occurs twice or more are set."""
    def scan(rows: dict) -> dict:
        found = [r.anchors for r in runs_of(rows["text"])]
        anchors, n = np.unique(np.concatenate(found or [np.zeros(0, _U)]), return_counts=True)
        return {"anchor": anchors.view(np.int64), "n": n}

    counts = map_rows(docs.select("text"), scan, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))

    def place(rows: dict) -> dict:
        return {"slot": np.concatenate(_slots(np.array(rows["anchor"], np.int64).view(_U)))}

    slots = map_rows(counts.where("n > 1").select("anchor"), place, "slot bigint")
    parts = slots.groupBy(F.expr("slot div 32768").alias("part")).agg(F.expr("bitmap_construct_agg(slot % 32768)").alias("bits"))
    bitmap = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in parts.collect():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _possible(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    first, second = ((bitmap[s >> 3] >> (s & 7).astype(np.uint8)) & 1 for s in _slots(anchors))
    return (first & second).astype(bool)


def _possible_texts(docs: DataFrame, bitmap, wanted: bool, result: Result, schema: str) -> DataFrame:
    """``result`` of the rows whose text has, or with ``wanted`` false has not, an anchor that may be repeated."""
    def pick(rows: dict) -> dict:
        kept = np.zeros(len(rows["text"]), bool)
        for runs in runs_of(rows["text"]):
            kept[runs.owner[_possible(bitmap.value, runs.anchors)]] = True
        ids, texts = ([v for v, k in zip(rows[c], kept) if k == wanted] for c in ("doc_id", "text"))
        return result(ids, texts, [[]] * len(texts))

    return map_rows(docs, pick, schema)


def repeated_runs(texts: DataFrame, bitmap) -> DataFrame:
    """(key, runs): for each of ``texts`` (key, text), the contexts of its repeated runs.

    ``runs`` is an array of (context, starts); null ``starts`` mean that all strings of the run are repeated.
    """
    def scan(rows: dict) -> dict:
        keys, out = np.array(rows["key"], np.int64), []
        for runs in runs_of(rows["text"]):
            kept = _possible(bitmap.value, runs.anchors)
            out.append((keys[runs.owner[kept]], runs.anchors[kept].view(np.int64), runs.contexts[kept]))
        return dict(zip(("key", "anchor", "context"), map(np.concatenate, zip(*out)) if out else ([], [], [])))

    seen = materialize(map_rows(texts, scan, "key bigint, anchor bigint, context bigint"), "possible-runs")
    contexts = materialize(seen.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key")), "run-contexts")
    edges = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    compared = contexts.join(edges, "anchor", "left_semi").groupBy("key").agg(F.collect_list("context").alias("contexts"))

    def strings(rows: dict) -> dict:
        wanted, out = np.array([c for found in rows["contexts"] for c in found], np.int64), []
        for runs in runs_of(rows["text"]):
            run, number, hashes = runs.strings(np.flatnonzero(np.isin(runs.contexts, wanted)))
            out.append((hashes, runs.contexts[run], number.astype(np.int16)))
        return dict(zip(("string", "context", "start"), map(np.concatenate, zip(*out)) if out else ([], [], [])))

    schema = "string bigint, context bigint, start smallint"
    cells = materialize(map_rows(texts.join(compared, "key").select("text", "contexts"), strings, schema), "edge-strings")
    shared = cells.groupBy("string").agg(F.min("context").alias("a"), F.max("context").alias("b")).where("a <> b").select("string")
    partly = cells.join(shared, "string", "left_semi").groupBy("context").agg(F.collect_set("start").alias("starts"))
    whole = contexts.where("n > 1").select("context", F.lit(None).cast("array<smallint>").alias("starts"))
    some = partly.join(whole.select("context"), "context", "left_anti")
    return seen.select("key", "context").distinct().join(whole.unionByName(some), "context").groupBy("key").agg(
        F.collect_list(F.struct("context", "starts")).alias("runs")
    )


def covered_spans(texts: list[str | None], repeated: list[dict[int, list[int] | None]]) -> list[list[list[int]]]:
    """Per text, the maximal byte ranges [start, end) covered by repeated strings, given its repeated contexts and their starts."""
    spans: list[list[list[int]]] = [[] for _ in texts]
    known = np.array([c for found in repeated for c in found], np.int64)
    for runs in runs_of(texts):
        for run in np.flatnonzero(np.isin(runs.contexts, known)):
            begin, size, own = int(runs.begin[run]), int(runs.size[run]), spans[runs.owner[run]]
            starts = repeated[runs.owner[run]].get(int(runs.contexts[run]), ())
            for first, last in [(0, size - 1)] if starts is None else ((s, s) for s in sorted(starts)):
                if own and begin + first <= own[-1][1]:
                    own[-1][1] = begin + last + LENGTH
                else:
                    own.append([begin + first, begin + last + LENGTH])
    return spans


def _with_spans(ids: list, texts: list, spans: list) -> dict:
    return {"doc_id": ids, "text": texts, "spans": spans}


def find_repeats(
    docs: DataFrame, result: Result = _with_spans, schema: str = "doc_id bigint, text string, spans array<array<bigint>>"
) -> DataFrame:
    """``docs`` (doc_id, text) with ``spans``: the byte ranges of each text that repeat, as arrays [start, end).

    Ranges count UTF-8 bytes and may cut a character.  Texts of under 400 bytes and null texts
    have none; equal texts of 400 bytes or more are covered whole, each of them.  ``result`` turns lists of
    ids, texts and spans into other columns, those of ``schema``.
    """
    docs = docs.select("doc_id", "text")
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))

    def keyed(ids: list, texts: list, _: list) -> dict:
        return {"doc_id": ids, "text": texts, "key": [_text_key(t) for t in texts]}

    possible = materialize(_possible_texts(docs, bitmap, True, keyed, "doc_id bigint, text string, key bigint"), "possible-texts")
    known = repeated_runs(possible.select("key", "text"), bitmap)

    def cover(rows: dict) -> dict:
        found = [{r["context"]: r["starts"] for r in runs or ()} for runs in rows["runs"]]
        return result(rows["doc_id"], rows["text"], covered_spans(rows["text"], found))

    hit = map_rows(possible.join(known, "key", "left").select("doc_id", "text", "runs"), cover, schema)
    return hit.unionByName(_possible_texts(docs, bitmap, False, result, schema))


def without_spans(text: str | None, spans: list[list[int]]) -> bytes:
    """The bytes of ``text`` outside ``spans``."""
    data, last, kept = (text or "").encode(), 0, []
    for start, end in spans:
        kept.append(data[last:start])
        last = end
    return b"".join([*kept, data[last:]])


def _digests(ids: list, texts: list, spans: list) -> dict:
    kept = [without_spans(t, s) for t, s in zip(texts, spans)]
    sizes = [len((t or "").encode()) for t in texts]
    return {
        "doc_id": ids, "n_bytes": sizes, "n_removed": [n - len(k) for n, k in zip(sizes, kept)],
        "n_spans": [len(s) for s in spans], "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
    }


def deduplicated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated, and a digest of the rest."""
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return find_repeats(read_corpus_table(spark, base, "documents"), _digests, schema)
