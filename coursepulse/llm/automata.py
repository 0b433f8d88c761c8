"""Compiles small regular expressions over bytes into minimal deterministic automata.

The syntax covers literals, escapes, classes, groups, alternation and ``? * + {n,}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+,\}|.")
Tree = tuple


def _byte(text: str) -> int:
    return int(text[2:], 16) if text[:2] == "\\x" else ord(text[-1])


def _members(token: str) -> frozenset[int]:
    if token[0] != "[" or len(token) == 1:
        return frozenset([_byte(token)])
    parts, found = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|.", token[1:-1]), set()
    while parts:
        first = _byte(parts.pop(0))
        last = _byte(parts.pop(1)) if len(parts) > 1 and parts[0] == "-" else first
        if last != first:
            parts.pop(0)
        found.update(range(first, last + 1))
    return frozenset(found)


def parse(pattern: str, ignore_case: bool = False) -> Tree:
    """A tree of ("set", bytes), ("cat", ...), ("or", ...), ("star", x) and ("opt", x)."""
    tokens = _TOKEN.findall(pattern)

    def choice() -> Tree:
        options = [sequence()]
        while tokens and tokens[0] == "|":
            tokens.pop(0)
            options.append(sequence())
        return ("or", *options)

    def sequence() -> Tree:
        items: list[Tree] = []
        while tokens and tokens[0] not in ("|", ")"):
            token = tokens.pop(0)
            if token == "(":
                item = choice()
                tokens.pop(0)
            else:
                letters = _members(token)
                if ignore_case:
                    letters |= {b ^ 32 for b in letters if chr(b & 223).isalpha() and b < 128}
                item = ("set", letters)
            follows = tokens.pop(0) if tokens and (tokens[0] in ("?", "*", "+") or len(tokens[0]) > 2 and tokens[0][0] == "{") else ""
            if follows == "?":
                items.append(("opt", item))
            elif follows == "*":
                items.append(("star", item))
            else:
                items += [item] * (int(follows[1:-2]) if follows[:1] == "{" else 1)
                items += [("star", item)] if follows else []
        return ("cat", *items)

    return choice()


def reverse(tree: Tree) -> Tree:
    """The tree that matches the same strings read backwards."""
    if tree[0] == "set":
        return tree
    parts = [reverse(x) for x in tree[1:]]
    return (tree[0], *(parts[::-1] if tree[0] == "cat" else parts))


class _Network:
    """A nondeterministic automaton: free moves, and moves on a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset[int], int] | None] = []

    def node(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.on) - 1

    def add(self, tree: Tree, start: int) -> int:
        """Build ``tree`` from node ``start``; returns the node where it ends."""
        kind, end = tree[0], self.node()
        if kind == "set":
            before = self.node()
            self.free[start].append(before)
            self.on[before] = (tree[1], end)
        elif kind == "cat":
            at = start
            for part in tree[1:]:
                at = self.add(part, at)
            self.free[at].append(end)
        elif kind == "or":
            for part in tree[1:]:
                self.free[self.add(part, start)].append(end)
        else:
            inner = self.node()
            self.free[start] += [inner, end]
            self.free[self.add(tree[1], inner)].append(inner if kind == "star" else end)
            if kind == "star":
                self.free[inner].append(end)
        return end

    def closure(self, nodes: set[int]) -> frozenset[int]:
        found, todo = set(nodes), list(nodes)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in found:
                    found.add(n)
                    todo.append(n)
        return frozenset(found)


@dataclass
class Automaton:
    """``rows[state][byte]`` is the next state; states from ``accepting`` on accept the patterns in ``accepts``."""

    rows: list[list[int]]
    start: int
    accepting: int
    accepts: list[tuple[int, ...]]
    dead: int | None


def compile_automaton(trees: list[Tree], anywhere: bool) -> Automaton:
    """One automaton for all ``trees``, by subset construction and minimisation.

    With ``anywhere`` it accepts wherever a match ends, else only matches from the start.
    """
    net = _Network()
    root = net.node()
    ends = [net.add(tree, root) for tree in trees]
    sets = [m[0] for m in net.on if m]
    alike = [tuple(b in s for s in sets) for b in range(256)]
    classes = {key: k for k, key in enumerate(dict.fromkeys(alike))}
    samples = [alike.index(key) for key in classes]
    first = net.closure({root})
    states, table, todo = {first: 0}, [], [first]
    for subset in todo:
        moves = [net.on[n] for n in subset if net.on[n]]
        row = []
        for byte in samples:
            after = net.closure({to for letters, to in moves if byte in letters} | ({root} if anywhere else set()))
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        table.append(row)
    outputs = [tuple(k for k, end in enumerate(ends) if end in s) for s in states]
    moves = np.array(table)
    names = {o: k for k, o in enumerate(sorted(set(outputs), key=lambda o: (len(o), o)))}
    label = np.array([names[o] for o in outputs])
    while True:  # split classes of states until their moves agree
        finer = np.unique(np.column_stack([label, label[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == label.max():
            break
        label = finer
    picks = np.unique(label, return_index=True)[1]
    order = sorted(picks, key=lambda s: (len(outputs[s]) > 0, s))
    number = {label[s]: k for k, s in enumerate(order)}
    column = [classes[key] for key in alike]
    rows = [[number[label[moves[s][c]]] for c in column] for s in order]
    accepts = [outputs[s] for s in order]
    accepting = next((k for k, o in enumerate(accepts) if o), len(order))
    dead = next((k for k, row in enumerate(rows) if not accepts[k] and set(row) == {k}), None)
    return Automaton(rows, number[label[0]], accepting, accepts, dead)
