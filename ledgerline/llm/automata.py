"""Regular expressions over bytes as minimal deterministic automata.

The syntax is the part that scanners need: bytes, ``\\xHH`` and other escaped
bytes, ``[...]`` and ``[^...]`` with ranges, ``(...)``, ``|``, ``?``, ``*``,
``+``, ``{n}``, ``{n,}`` and ``{n,m}``. Expressions become one automaton by
subset construction, and states that no text can tell apart are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

#: An expression: ("bytes", set), ("all", parts), ("any", parts) or ("times", part, least, most or None).
Expression = tuple


def parse(pattern: str, any_case: bool = False) -> Expression:
    """The expression of a pattern; with ``any_case`` ASCII letters match in both cases."""
    rest = list(pattern.encode("ascii"))
    rest.reverse()
    peek = lambda: chr(rest[-1]) if rest else ""

    def one_byte() -> int:
        value = rest.pop()
        if value != ord("\\"):
            return value
        value = rest.pop()
        return int(chr(rest.pop()) + chr(rest.pop()), 16) if value == ord("x") else value

    def cases(values: Iterable[int]) -> frozenset[int]:
        values = set(values)
        letters = {v ^ 32 for v in values if any_case and chr(v).isascii() and chr(v).isalpha()}
        return frozenset(values | letters)

    def byte_class() -> Expression:
        others, values = peek() == "^", set()
        if others:
            rest.pop()
        while peek() != "]":
            low = high = one_byte()
            if peek() == "-" and rest[-2] != ord("]"):
                rest.pop()
                high = one_byte()
            values |= set(range(low, high + 1))
        rest.pop()
        found = cases(values)
        return "bytes", frozenset(range(256)) - found if others else found

    def counted(part: Expression) -> Expression:
        while peek() and peek() in "?*+{":
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[mark := chr(rest.pop())]
            if mark == "{":
                text = ""
                while peek() != "}":
                    text += chr(rest.pop())
                rest.pop()
                low, comma, high = text.partition(",")
                least, most = int(low), int(high) if high else None if comma else int(low)
            part = "times", part, least, most
        return part

    def options() -> Expression:
        found: list[list[Expression]] = [[]]
        while peek() and peek() != ")":
            if peek() == "|":
                rest.pop()
                found.append([])
            elif peek() == "(":
                rest.pop()
                inner = options()
                if not rest:
                    raise ValueError(f"A bracket isn't closed: {pattern}")
                rest.pop()
                found[-1].append(counted(inner))
            elif peek() == "[":
                rest.pop()
                found[-1].append(counted(byte_class()))
            else:
                found[-1].append(counted(("bytes", cases([one_byte()]))))
        return "any", [("all", parts) for parts in found]

    whole = options()
    if rest:
        raise ValueError(f"A bracket is closed that wasn't opened: {pattern}")
    return whole


@dataclass
class _Choices:
    """States with moves on bytes and moves on nothing, still with several choices at once."""

    on_bytes: list[tuple[frozenset[int], int] | None] = field(default_factory=list)
    on_nothing: list[list[int]] = field(default_factory=list)

    def state(self, move: tuple[frozenset[int], int] | None = None, also: Sequence[int] = ()) -> int:
        self.on_bytes.append(move)
        self.on_nothing.append(list(also))
        return len(self.on_bytes) - 1

    def add(self, part: Expression, then: int, backwards: bool) -> int:
        """States that read ``part`` and go on to ``then``; returns the first."""
        kind, value = part[:2]
        if kind == "bytes":
            return self.state((value, then))
        if kind == "any":
            return self.state(also=[self.add(p, then, backwards) for p in value])
        if kind == "all":
            return reduce(lambda to, p: self.add(p, to, backwards), value if backwards else reversed(value), then)
        _, value, least, most = part
        if most is None:
            again = self.state(also=[then])
            self.on_nothing[again].append(self.add(value, again, backwards))
            then = again
        for _ in range((most or least) - least):
            then = self.state(also=[then, self.add(value, then, backwards)])
        return reduce(lambda to, _: self.add(value, to, backwards), range(least), then)

    def reach(self, states: Iterable[int]) -> frozenset[int]:
        found, open_ = set(), list(states)
        while open_:
            if (s := open_.pop()) not in found:
                found.add(s)
                open_ += self.on_nothing[s]
        return frozenset(found)


@dataclass
class Automaton:
    """``moves[state, byte]`` is the next state; ``ends[state]`` are the expressions of which a match is complete. It starts in state 0."""

    moves: np.ndarray
    ends: list[tuple[int, ...]]


def build(parts: Sequence[Expression], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One automaton for all expressions. ``anywhere``: matches may start at each byte, not only at the first."""
    choices = _Choices()
    goals = {choices.state(): k for k in range(len(parts))}
    start = choices.reach(choices.add(p, goal, backwards) for p, goal in zip(parts, goals))
    # Bytes that are in the same sets behave alike.
    sets = list({m[0] for m in choices.on_bytes if m})
    kinds: dict[tuple[bool, ...], int] = {}
    kind_of = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    example = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(kinds))]

    number, rows = {start: 0}, []
    for states in (todo := [start]):
        row = []
        for byte in example:
            after = {m[1] for s in states if (m := choices.on_bytes[s]) and byte in m[0]}
            following = choices.reach(after) | (start if anywhere else frozenset())
            if following not in number:
                number[following] = len(number)
                todo.append(following)
            row.append(number[following])
        rows.append(row)
    ends = [tuple(sorted(goals[s] for s in states if s in goals)) for states in todo]
    return _merged(np.array(rows), ends, kind_of)


def _merged(moves: np.ndarray, ends: list[tuple[int, ...]], kind_of: np.ndarray) -> Automaton:
    """Split groups of states until all members of a group move to the same groups."""
    numbers: dict[tuple[int, ...], int] = {}
    group = np.array([numbers.setdefault(e, len(numbers)) for e in ends])
    while True:
        _, first, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == group.max() + 1:
            break
        group = finer
    order = np.argsort(first)  # state 0 stays the first
    rank = np.empty(len(first), np.int64)
    rank[order] = np.arange(len(first))
    return Automaton(rank[finer][moves[first[order]]][:, kind_of], [ends[k] for k in first[order]])
