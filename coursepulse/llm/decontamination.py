"""Benchmark decontamination: find benchmark passages in documents and cut them out.

The benchmark's word windows are kept in a hash set that every task holds.  A
document's words are mapped to the benchmark's vocabulary first; only runs of known
words can hold a window, and only those are looked up, word for word.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.corpus import free_name, map_rows, read_corpus_table
from coursepulse.session import materialize

WINDOW = 10
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every byte that is not part of a word into a space.
_FOLD = bytes(b if WORD.match(bytes([b])) else 32 for b in bytes(range(256)).lower())
#: Bytes of benchmark text held by a task at once; a larger benchmark is scanned in slices.
SLICE_BYTES = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class WindowSet:
    """Windows of benchmark items, as tuples of word numbers, with the items that hold them."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(WINDOW, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                self.windows.setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.sizes = sorted({len(w) for w in self.windows})

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal hit runs [start, end) of word positions, and the items found."""
        ids = np.fromiter((self.numbers.get(w, 0) for w in words), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        hits, items = [], set()
        for size in self.sizes:
            for start in np.flatnonzero(unknown[size:] == unknown[:-size]) if size <= len(words) else ():
                if found := self.windows.get(tuple(ids[start : start + size].tolist())):
                    hits.append((int(start), int(start) + size))
                    items |= found
        return merge_spans(hits), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _slices(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's (item, text) rows in parts of about ``SLICE_BYTES`` each."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / SLICE_BYTES)
    return [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k) for k in range(parts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, hits: str = "hits", items: str = "items") -> DataFrame:
    """Add to each row of ``docs`` its hit word runs and the benchmark items found in it.

    ``hits`` holds [start, end) word positions.  A window is ten consecutive words of
    an item, or a shorter item as a whole; words are compared without case.  Null and
    empty texts have no hits, an empty benchmark finds nothing, and a null item id
    counts as the empty one.
    """
    none = docs.withColumns({hits: F.expr("array(array(0, 0))"), items: F.expr("array('')")})
    found = none.withColumns({hits: F.slice(hits, 1, 0), items: F.slice(items, 1, 0)})
    parts = _slices(benchmark)
    for part in parts:
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()]))

        def scan(rows: dict, windows=windows) -> dict:
            for i, text in enumerate(rows["text"]):
                spans, names = windows.value.find(words_of(text))
                if spans:
                    rows[hits][i] = [list(s) for s in merge_spans([*map(tuple, rows[hits][i]), *spans])]
                    rows[items][i] = sorted({*rows[items][i], *names})
            return rows

        found = map_rows(found, scan)
        if len(parts) > 1:
            found = materialize(found, "benchmark-slice")
    return found


def cut_passages(text: str, hits: list[list[int]]) -> str:
    """``text`` without its hit words and what stands between them."""
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.lower())]
    kept, last = [], 0
    for start, end in hits:
        kept.append(data[last : places[start][0]])
        last = places[end - 1][1]
    return b"".join([*kept, data[last:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out; documents with no word left are dropped.

    Documents without a hit are returned unchanged, including those without words.
    """
    hits, items = free_name(docs, "hits"), free_name(docs, "items")

    def cut(rows: dict) -> dict:
        rows["text"] = [cut_passages(t, h) if h else t for t, h in zip(rows["text"], rows[hits])]
        return rows

    cleaned = map_rows(find_passages(docs, benchmark, hits, items), cut)
    has_word = F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    return cleaned.where((F.size(hits) == 0) | has_word).drop(hits, items)


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, hit words and benchmark items found."""
    docs = read_corpus_table(spark, base, "documents").select("doc_id", "text")
    found = find_passages(docs, read_corpus_table(spark, base, "benchmark"))

    def digest(rows: dict) -> dict:
        hits = [sum(end - start for start, end in spans) for spans in rows["hits"]]
        return {
            "doc_id": rows["doc_id"],
            "n_words": [len(words_of(t)) for t in rows["text"]],
            "n_hit": hits,
            "n_items": [len(x) for x in rows["items"]],
            "items_sha256": [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in rows["items"]],
            "contaminated": [n > 0 for n in hits],
        }

    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    return map_rows(found, digest, schema)
