"""Language-model scores from a weighted backoff automaton over word n-grams.

A state is what the automaton remembers, the last words of a text.  An arc leads from a state over
the next word to a new one; where training has no such arc, a failure arc leads to the state with one
word fewer, down to the word alone.  Weights are smoothed: a state that training
left ``n`` times, ``c`` of them over a word, gives it (c + S * p) / (n + S), where p is what the failure
arc leads to and S is ``STRENGTH``.  So every n-gram of the corpus counts, however rare, and the weights of all
words that can follow a state add up to 1.

The automaton of a large corpus fits no task.  Each block of texts gets the part that its own texts
can reach: it sends the n-grams it holds, and gets back how often training has them.  Only
those are sent whose shorter n-grams also occur in other blocks; the count of any other is known
where it stands.  The block then runs all of its texts through its part, from left to right.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.corpus import map_rows, read_corpus_table
from coursepulse.llm.hashing import batch_word_hashes, mix
from coursepulse.session import materialize, release_shuffles, released_results

END = mix(np.array([1], np.uint64))
FACTOR = np.uint64(0x5851F42D4C957F2D)
FOLDS, HELD_OUT = 5, 1
#: How many occurrences of a state the shorter one's opinion is worth.
STRENGTH = 5.0
#: N-grams that a task merges, on average.
PART = 1_000_000
#: Bytes of text in a block; smaller blocks need less memory, but exchange more n-grams.
BLOCK_BYTES = 4_000_000
BLOCK = "block int, doc_id array<bigint>, ends binary, words binary, places binary"


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % FOLDS == HELD_OUT


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one end after each, and where each text ends."""
    words, last = batch_word_hashes(texts)
    return np.insert(words, last, END[0]), last + np.arange(1, len(last) + 1)


def pack(values: np.ndarray) -> bytes:
    """Bytes of unsigned integers, most significant ones together, so that small values compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _before(values: np.ndarray) -> np.ndarray:
    """Each place's predecessor, 0 at the first one."""
    return np.append(np.zeros(1, values.dtype), values[:-1])[: len(values)]


def _blocks(docs: DataFrame) -> DataFrame:
    """One row for each few megabytes of text: ids, text ends, distinct words in order, and each token's place among them."""
    def scan(rows: dict) -> dict:
        found, ends = tokens(rows["text"])
        words, places = np.unique(found, return_inverse=True)
        return {"doc_id": [rows["doc_id"]], "ends": [ends.astype(np.int64).tobytes()], "words": [pack(np.diff(words, prepend=np.uint64(0)))],
                "places": [zlib.compress(pack(places.astype(np.uint32)), 1)]}

    columns = BLOCK.split(", ", 1)[1]
    return map_rows(docs.select("doc_id", "text"), scan, columns, BLOCK_BYTES).select(F.spark_partition_id().alias("split"), F.monotonically_increasing_id().alias("row"), "*")


def _numbered(blocks: DataFrame) -> DataFrame:
    """The blocks, numbered from 0 without gaps, so that each can have a task of its own."""
    splits = blocks.groupBy("split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("split")) - F.col("n")
    # Written first, this small table has a known size when the join is planned.
    shifts = materialize(splits.select("split", (before - F.col("first")).alias("shift")), "block-numbers")
    return blocks.join(shifts, "split").select((F.col("row") + F.col("shift")).cast("int").alias("block"), *blocks.columns[2:])


class Reached:
    """The part of the automaton that the texts of one block can reach, built from its n-grams' training counts.

    ``counts`` has, for each token and length, how often training has the n-gram that ends there, -1 where the text is
    too short for one.  ``asked`` and ``own`` are the next longer n-grams that also may occur in other blocks.
    """

    def __init__(self, row: dict, totals: list[np.ndarray]):
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.starts = np.append(0, self.ends[:-1])
        words = np.cumsum(unpack(row["words"], np.uint64), dtype=np.uint64)
        places = unpack(zlib.decompress(row["places"]), np.uint32).astype(np.int64)
        trained = np.repeat([not held_out(d) for d in row["doc_id"]], self.ends - self.starts)
        found, names, inside, open_ = words[places], words[places], np.ones(len(places), bool), np.ones(len(places), bool)
        self.counts: list[np.ndarray] = []
        for length in range(len(totals) + 1):
            if length:
                inside = _before(inside) & (_before(found) != END)
                names = np.where(inside, mix(_before(names) * FACTOR + found), np.uint64(0))
                open_ = inside & open_ & _before(open_)
                distinct, places = np.unique(names, return_inverse=True)
            else:
                distinct = words
            own = np.bincount(places[trained], minlength=len(distinct))
            elsewhere = np.zeros(len(distinct), bool)
            elsewhere[places] = open_
            if length == len(totals):
                self.asked, self.own = distinct[elsewhere], own[elsewhere].astype(np.uint64)
                return
            whole, shared = own.copy(), np.zeros(len(distinct), bool)
            whole[elsewhere], shared[elsewhere] = totals[length] >> np.uint64(1), totals[length] & np.uint64(1)
            open_ = shared[places]
            self.counts.append(np.where(inside, whole[places], -1))

    def chances(self, size: float) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability by its own count alone, and by the arc that the automaton takes to it."""
        alone = (self.counts[0] + 0.5) / size
        chance = alone
        for shorter, longer in zip(self.counts, self.counts[1:]):
            chance = np.where(longer >= 0, (longer + STRENGTH * chance) / (_before(shorter) + STRENGTH), chance)
        return alone, chance


def _with_totals(blocks: DataFrame, totals: list[DataFrame]) -> DataFrame:
    for length, found in enumerate(totals):
        blocks = blocks.join(found.withColumnRenamed("totals", f"totals{length}"), "block", "left")
    return blocks


def _per_block(function: Callable[[dict, Reached], dict], lengths: int) -> Callable[[dict], dict]:
    """Apply ``function`` to each row of blocks and the part of the automaton that its totals give."""
    def run(rows: dict) -> dict:
        found: dict[str, list] = {}
        for i in range(len(rows["block"])):
            row = {c: v[i] for c, v in rows.items()}
            totals = [np.concatenate([unpack(t["totals"], np.uint64) for t in row[f"totals{k}"] or []] or [np.zeros(0, np.uint64)]) for k in range(lengths)]
            for c, values in function(row, Reached(row, totals)).items():
                found.setdefault(c, []).extend(values)
        return found

    return run


def training_counts(blocks: DataFrame, shorter: list[DataFrame], parts: int) -> DataFrame:
    """(block, part, totals, tokens, distinct): how often training has each n-gram that a block asks for.

    An answer is twice that number, plus 1 if other blocks hold the n-gram too, in training or not.
    ``shorter`` has the answers for all shorter n-grams.  Names are hashes and split into ``parts`` ranges of equal width.
    """
    edges = np.array([part * 2**64 // parts for part in range(1, parts)], np.uint64)

    def ask(row: dict, reached: Reached) -> dict:
        places = np.append(np.append(0, np.searchsorted(reached.asked, edges)), len(reached.asked))
        sent = [(part, a, b) for part, (a, b) in enumerate(zip(places[:-1].tolist(), places[1:].tolist())) if a < b]
        return {
            "part": [part for part, _, _ in sent], "block": [row["block"]] * len(sent),
            "names": [pack(np.diff(reached.asked[a:b], prepend=np.uint64(0))) for _, a, b in sent],
            "own": [pack(reached.own[a:b]) for _, a, b in sent],
        }

    def merge(rows: dict) -> dict:
        found: dict[str, list] = {c: [] for c in ("block", "part", "totals", "tokens", "distinct")}
        for part, asking in zip(rows["part"], rows["asking"]):
            names = [np.cumsum(unpack(a["names"], np.uint64), dtype=np.uint64) for a in asking]
            distinct, places = np.unique(np.concatenate(names), return_inverse=True)
            total = np.bincount(places, np.concatenate([unpack(a["own"], np.uint64) for a in asking]), len(distinct)).astype(np.uint64)
            answer = total * np.uint64(2) + (np.bincount(places) > 1)
            ends = np.cumsum([len(n) for n in names])
            found["block"] += [a["block"] for a in asking]
            found["part"] += [part] * len(asking)
            found["totals"] += [pack(answer[p]) for p in np.split(places, ends[:-1])]
            # Sums over the part stand in its first row only.
            found["tokens"] += [int(total.sum())] + [0] * (len(asking) - 1)
            found["distinct"] += [int((total > 0).sum())] + [0] * (len(asking) - 1)
        return found

    asked = map_rows(_with_totals(blocks, shorter), _per_block(ask, len(shorter)), "part int, block int, names binary, own binary")
    # Blocks and parts are large rows, so each gets a task of its own.
    together = asked.repartitionById(parts, F.col("part")).groupBy("part").agg(F.collect_list(F.struct("block", "names", "own")).alias("asking"))
    return map_rows(together, merge, "block int, part int, totals binary, tokens bigint, distinct bigint")


def _by_block(answers: DataFrame, blocks: int) -> DataFrame:
    return answers.repartitionById(blocks, F.col("block")).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias("totals"))


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs`` (doc_id, text).

    A fifth of the documents, by checksum of their ids, is held out from training.
    ``base_score`` uses word counts alone, ``score`` n-grams of up to ``order`` words; both are log10
    probabilities of the text with its end.  A null text is scored as an empty one.
    """
    with released_results(docs.sparkSession):
        blocks = _numbered(materialize(_blocks(docs), "token-blocks"))
        names, n_blocks = blocks.agg(F.coalesce(F.sum(F.length("words")), F.lit(0)) / 8, F.greatest(F.count(F.lit(1)), F.lit(1))).first()
        spread = blocks.repartitionById(n_blocks, F.col("block"))
        totals: list[DataFrame] = []
        total = distinct = 0
        for length in range(order):
            answers = materialize(training_counts(spread if length else blocks, totals, int(names * (length * 3 + 1) // PART) + 1), "training-counts")
            if not length:
                total, distinct = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("distinct")).first())
            totals.append(_by_block(answers, n_blocks))
            release_shuffles(docs.sparkSession)
        size = total + 0.5 * (distinct + 1)

        def score(row: dict, reached: Reached) -> dict:
            alone, chance = reached.chances(size)
            known = np.add.reduceat((reached.counts[0] > 0).astype(np.int64), reached.starts)
            return {
                "doc_id": row["doc_id"], "held_out": [held_out(d) for d in row["doc_id"]], "n_tokens": reached.ends - reached.starts, "n_known": known,
                "train_tokens": [total] * len(row["doc_id"]),
                "base_score": np.add.reduceat(np.log10(alone), reached.starts), "score": np.add.reduceat(np.log10(chance), reached.starts),
            }

        schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        scores = map_rows(_with_totals(spread, totals), _per_block(score, order), schema)
        return materialize(scores, "document-scores", outlives=True)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document of the corpus by a model trained on four fifths of it."""
    return score_documents(read_corpus_table(spark, base, "documents"))
