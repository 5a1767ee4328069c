"""Language of documents, and of the spans of mixed ones.

A model of byte runs inside words is counted from labelled texts: for each
language, how likely each run of up to four bytes is. A word's score in a
language is the sum over its runs. The scripts of a word's letters narrow its
candidates to languages that were seen in one of them. A Viterbi pass over the
words, with a penalty for changing the language, labels every word, and equal
neighbours form spans. A document gets the language with most bytes of words;
its score is that share.

The model is a table of fixed size for each language. It is fitted on about
``LANGUAGE_TEXTS`` labelled texts of every language, or on all where a language
has fewer. They are drawn by a hash of the text, and copies count once.

Null texts and texts without letters are ``und`` with score 0. So is every
text when nothing is labelled. Texts of one word are scored like others. Rows
that repeat are labelled alike. All other columns stay; columns named like the
results are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.expressions import unit_hash

UNKNOWN = "und"
LANGUAGE_TEXTS = 5_000
#: Byte runs of 1 to 4 bytes share a table of this many slots per language.
SLOTS = 1 << 16
RUN_BYTES = (2, 3, 4)
SWITCH_PENALTY = 12.0
#: A script counts for a language that has it in this share of its letters at least.
SCRIPT_SHARE = 0.001
IMPOSSIBLE = -50.0
#: Texts are labelled in groups of about this many bytes times languages, which bounds the memory for word scores.
SCORED_BYTES = 32 << 20

# First bytes of UTF-8 letters, by script.
SCRIPTS = {
    "Latin": [*range(0x61, 0x7B), *range(0xC3, 0xCB), 0xE1],
    "Greek": [0xCD, 0xCE, 0xCF],
    "Cyrillic and Armenian": [0xD0, 0xD1, 0xD2, 0xD3, 0xD4],
    "Hebrew": [0xD6, 0xD7],
    "Arabic": [*range(0xD8, 0xDE)],
    "Indic and Thai": [0xE0],
    "Kana": [0xE3],
    "Han": [*range(0xE4, 0xEA)],
    "Hangul": [*range(0xEA, 0xEE)],
}
_SCRIPT_BITS = np.zeros(256, np.uint16)
for _k, _first in enumerate(SCRIPTS.values()):
    _SCRIPT_BITS[_first] |= 1 << _k


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    #: Log likelihood by slot and language.
    scores: np.ndarray
    #: Bits of the scripts seen in each language.
    scripts: np.ndarray


def _letters() -> np.ndarray:
    table = W.folding("letters and digits")
    table[0x30:0x3A] = 0
    return table


def _runs(chunk: W.Chunk) -> tuple[W.Words, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The words, and for each run length the run that ends at every byte: its slot, and whether one word holds it."""
    table = _letters()
    found = W.words(chunk, table)
    folded = table[chunk.data].astype(np.uint32)
    begins = np.zeros(len(folded), np.int32)
    begins[found.start] = found.start
    begins = np.maximum.accumulate(begins) if len(begins) else begins

    def slots() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n in RUN_BYTES:
            # The byte before a word belongs to its first run, as a mark of the start.
            value = np.full(len(folded), n, np.uint32)
            for k in range(n):
                part = np.zeros(len(folded), np.uint32)
                part[k:] = folded[: len(folded) - k]
                value = value * np.uint32(0x01000193) + part
            place = np.arange(len(folded), dtype=np.int32)
            whole = (folded != 0) & (place - begins >= n - 2)
            yield ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), whole

    return found, slots()


def _count(languages: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = np.zeros((len(languages), SLOTS), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPTS)), np.int64)
        index = {name: k for k, name in enumerate(languages)}
        for batch in batches:
            label = np.array([index[x] for x in batch.column("lang").to_pylist()])
            for chunk in W.chunks(batch.column("text")):
                of_byte = np.repeat(label[chunk.first_row : chunk.first_row + chunk.rows], np.diff(chunk.offsets))
                for slot, whole in _runs(chunk)[1]:
                    runs += np.bincount((of_byte * SLOTS + slot)[whole], minlength=runs.size).reshape(runs.shape)
                bits = _SCRIPT_BITS[_letters()[chunk.data]]
                for k in range(len(SCRIPTS)):
                    scripts[:, k] += np.bincount(of_byte[bits >> k & 1 == 1], minlength=len(languages))
        both = np.concatenate((runs, scripts), axis=1)
        language, slot = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int32)), pa.array(slot.astype(np.int32)), pa.array(both[language, slot])], ["language", "slot", "n"])

    return count


def fit(labelled: DataFrame, texts: int = LANGUAGE_TEXTS) -> Model:
    """Count the model from rows of ``text`` and ``lang``. What comes to the driver is bounded by languages and slots."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return Model((), np.zeros((SLOTS, 0), np.float32), np.zeros(0, np.uint16))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts / n)])[F.col("lang")]
    sample = labelled.where(unit_hash(F.col("text"), seed=11) < share).dropDuplicates()
    counts = sample.withColumn("text", F.lower("text")).mapInArrow(_count(languages), "language int, slot int, n long")
    rows = counts.groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((len(languages), SLOTS + len(SCRIPTS)))
    table[rows["language"].to_numpy(int), rows["slot"].to_numpy(int)] = rows["n"].to_numpy(float)
    runs, scripts = table[:, :SLOTS] + 0.1, table[:, SLOTS:]
    seen = scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)
    scores = np.log(runs / runs.sum(axis=1, keepdims=True)).T.astype(np.float32)
    return Model(languages, scores, (seen << np.arange(len(SCRIPTS))).sum(axis=1).astype(np.uint16))


def _spell(chunk: W.Chunk, found: W.Words, which: np.ndarray) -> W.Chunk:
    """Some of the words as a text of their own, each after a blank."""
    size = found.end[which] - found.start[which] + 1
    blank = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(blank - found.start[which] + 1, size)
    data = chunk.data[place]
    data[blank] = 0x20
    return W.Chunk(0, data, np.array([0, len(data)]))


def word_scores(chunk: W.Chunk, model: Model) -> tuple[W.Words, np.ndarray]:
    """The score of every word in every language. Words that repeat in the chunk are scored once."""
    found = W.words(chunk, _letters())
    _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
    return found, _distinct_scores(_spell(chunk, found, first), model)[which]


def _distinct_scores(chunk: W.Chunk, model: Model) -> np.ndarray:
    found, slots = _runs(chunk)
    total = np.zeros((len(chunk.data) + 1, len(model.languages)), np.float32)
    for slot, whole in slots:
        total[:-1] += np.where(whole[:, None], model.scores[slot], 0)
    if not len(found.start):
        return total[:0]
    edges = np.stack((found.start, found.end), axis=1).ravel()
    scores = np.add.reduceat(total, edges, axis=0)[::2]
    bits = np.bitwise_or.reduceat(np.append(_SCRIPT_BITS[_letters()[chunk.data]], np.uint16(0)), edges)[::2]
    fits = (bits[:, None] & model.scripts[None, :]) != 0
    return np.where(fits | ~fits.any(axis=1, keepdims=True), scores, scores + np.float32(IMPOSSIBLE))


def viterbi(scores: np.ndarray, first_word: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, for all texts at once: step k takes the k-th word of every text that has one."""
    sizes = np.diff(first_word)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first_word[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts with more than k words
    came = np.empty(scores.shape, np.int16)
    label = np.empty(len(scores), np.int16)
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for k in range(longest):
        n = live[k]
        at, now = starts[:n] + k, best[:n]
        top = now.argmax(axis=1)
        change = now[np.arange(n), top] - np.float32(penalty)
        stay = now >= change[:, None]
        came[at] = np.where(stay, np.arange(scores.shape[1]), top[:, None])
        best[:n] = np.where(stay, now, change[:, None]) + scores[at]
    state = best.argmax(axis=1)
    for k in range(longest - 1, -1, -1):
        n = live[k]
        at = starts[:n] + k
        label[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return label


def _labeller(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNKNOWN], object)

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, rows, sizes = [np.zeros((0, len(model.languages)), np.float32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for chunk in W.chunks(batch.column("_lower")):
            found, scores = word_scores(chunk, model)
            parts.append(scores)
            rows.append(found.row + chunk.first_row)
            sizes.append(found.end - found.start)
        row, size = np.concatenate(rows), np.concatenate(sizes)
        best = viterbi(np.concatenate(parts), np.searchsorted(row, np.arange(len(batch) + 1)))
        share = np.bincount(row * len(model.languages) + best, size, len(batch) * len(model.languages)).reshape(len(batch), -1)
        known = share.sum(axis=1) > 0
        top = np.where(known, share.argmax(axis=1), len(model.languages))
        score = np.where(known, share.max(axis=1) / np.maximum(share.sum(axis=1), 1), 0.0)
        # Spans: runs of words of one text with one language, by the number of words.
        new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (best[1:] != best[:-1])))[: len(row)])
        spans = pa.StructArray.from_arrays(
            [pa.array(names[best[new]], pa.string()), pa.array(np.diff(np.append(new, len(row))).astype(np.int32))], ["lang", "n_words"]
        )
        rest = batch.drop_columns(["_lower"])
        return pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(names[top], pa.string()), pa.array(score), W.as_lists(spans, np.bincount(row[new], minlength=len(batch)))],
            [*rest.schema.names, "lang_pred", "score", "spans"],
        )

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.chunks(batch.column("_lower"), SCORED_BYTES // len(model.languages)):
                yield one(batch.slice(rows.first_row, rows.rows))

    return label


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (0 to 1) and ``spans``."""
    results = {"lang_pred": "string", "score": "double", "spans": "array<struct<lang:string,n_words:int>>"}
    kept = docs.drop(*results, "_lower")
    if not model.languages:
        return kept.withColumns({n: F.lit(v).cast(t) for (n, t), v in zip(results.items(), (UNKNOWN, 0.0, None))})
    schema = ", ".join(f"`{n}` {t}" for n, t in [*kept.dtypes, *results.items()])
    # Only texts with a letter are scored.
    return kept.withColumn("_lower", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))).mapInArrow(_labeller(model), schema)
