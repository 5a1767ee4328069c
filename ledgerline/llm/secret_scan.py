"""Find keys, passwords and other secrets in texts with one automaton for all rules.

All rules are compiled into one table of transitions. It reads each text's
bytes once, from the end to the start, and so marks every byte at which a match
of some rule starts. From the first mark of a rule, that rule's own automaton
reads on to the longest match, and the next match starts after it. Texts
without marks, most of a corpus, are done after the one pass.

A rule's match that ``least`` doesn't accept is dropped; it still covers its
bytes, so that no other match of the rule starts inside it. Matches of
different rules may overlap.

Null and empty texts have no secrets. Each text is scanned as a whole, however
long it is, in memory of about twice its size. Every row gets its own result,
repeated ones the same; an empty table gives an empty result. All columns stay;
one named ``secrets`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.automata import Automaton, build, parse


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets of this kind where ``least``, if given, matches the same bytes."""

    kind: str
    pattern: str
    least: str = ""
    any_case: bool = False


NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", NAME + r"[A-Za-z0-9+/_.=\-]+", NAME + r"[A-Za-z0-9+/_.=\-]{12,}", any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"),
    Rule("host_token", r"(gh[opsur]_|glpat-|xox[abprs]-)[A-Za-z0-9_\-]+", r"(gh[opsur]_|glpat-|xox[abprs]-)[A-Za-z0-9_\-]{20,}"),
    Rule("url_login", r"://[^\x00-\x20/:@]+:[^\x00-\x20/:@]+@"),
)
SECRETS = "array<struct<kind:string,start:int,end:int>>"
#: Where a state's row keeps what ends there, after the next states of the 256 bytes.
ENDS = 256


def linked(automaton: Automaton) -> tuple[list, list | None, list[tuple[int, ...]]]:
    """The states as rows that hold each other: the first, and the one from which no match is reached.

    Entry ``ENDS`` of a row is a number in the list of groups of rules, which comes third; group 0 is empty.
    """
    groups = {(): 0}
    rows: list[list] = [[] for _ in automaton.ends]
    for row, moves, ends in zip(rows, automaton.moves.tolist(), automaton.ends):
        row += [rows[k] for k in moves]
        row.append(groups.setdefault(ends, len(groups)))
    lost = np.flatnonzero((automaton.moves == np.arange(len(rows))[:, None]).all(axis=1) & np.array([not e for e in automaton.ends]))
    return rows[0], rows[lost[0]] if len(lost) else None, list(groups)


def scanner(rules: Sequence[Rule]) -> Callable[[bytes], list[tuple[int, int, int]]]:
    """A function that lists a text's secrets as (start, number of the rule, end) in bytes, in this order."""
    parsed = [parse(r.pattern, r.any_case) for r in rules]
    backwards, _, starting = linked(build(parsed, anywhere=True, backwards=True))
    single = [linked(build([p, parse(r.least or r.pattern, r.any_case)])) for p, r in zip(parsed, rules)]

    def longest(rule: int, data: bytes, start: int) -> tuple[int, bool]:
        row, lost, groups = single[rule]
        end, ends = start, 0
        for at in range(start, len(data)):
            row = row[data[at]]
            if row is lost:
                break
            if row[ENDS]:
                end, ends = at + 1, row[ENDS]
        return end, 1 in groups[ends]

    def scan(data: bytes) -> list[tuple[int, int, int]]:
        # Entry k says which rules have a match that starts k bytes before the end.
        marks = bytes(map(itemgetter(ENDS), accumulate(reversed(data), getitem, initial=backwards)))
        found, upto = [], [0] * len(rules)
        for k in np.flatnonzero(np.frombuffer(marks, np.uint8))[::-1].tolist():
            start = len(data) - k
            for rule in starting[marks[k]]:
                if start >= upto[rule]:
                    upto[rule], is_secret = longest(rule, data, start)
                    if is_secret:
                        found.append((start, rule, upto[rule]))
        return sorted(found)

    return scan


def _characters(data: bytes, places: list[int]) -> list[int]:
    """Places in bytes as places in characters."""
    if data.isascii():
        return places
    before = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, dtype=np.int32)))
    return before[places].tolist()


def secrets_in(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets of a text, by start and then in the order of the rules; places count characters, ends are exclusive."""
    scan = None

    @F.arrow_udf(SECRETS)
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nonlocal scan
        scan = scan or scanner(rules)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in texts:
            rows = []
            for value in batch:
                data = value.as_py() or b""
                found = scan(data)
                places = iter(_characters(data, [p for start, _, end in found for p in (start, end)]) if found else [])
                rows.append([{"kind": rules[rule].kind, "start": next(places), "end": next(places)} for _, rule, _ in found])
            yield pa.array(rows, pa.list_(kind))

    return find(text.cast("binary"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents with ``secrets``, an array of kind, start and end."""
    return docs.withColumn("secrets", secrets_in(F.col("text"), rules))


def listed(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, secrets: Column) -> Column:
    """The text with ``[kind]`` in place of each secret; of overlapping ones, the first stands for all."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))

    def add(done: Column, s: Column) -> Column:
        before = F.when(s["start"] >= done["upto"], F.concat(F.substring(text, done["upto"] + 1, s["start"] - done["upto"]), F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.concat(done["text"], F.coalesce(before, F.lit(""))).alias("text"), F.greatest(done["upto"], s["end"]).alias("upto"))

    return F.aggregate(secrets, start, add, lambda done: F.concat(done["text"], F.substring(text, done["upto"] + 1, F.length(text))))
