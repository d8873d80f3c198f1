"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Patterns may use literals, character classes, ``.``, groups, alternation, greedy quantifiers and the ``i`` flag.
Anchors, lookarounds, backreferences and lazy quantifiers cannot be expressed in this DFA and are rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser
from typing import Any

import numpy as np

# Delimiter between texts scanned together. This byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_STATES = 50_000

_LANE_BYTES = 256
_ANY_BYTE = frozenset(range(256)) - set(SEPARATOR)
_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A DFA where ``transitions[state, byte]`` is the next state and ``accepts[state, pattern]`` flags a match."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        The input is split into lanes for a vectorized scan, each speculatively beginning in the start state. Each
        lane is then rescanned from the previous lane's actual end state until the two scans converge, which
        usually takes a few bytes.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        result = np.empty(lanes.shape, np.int32)
        flat_transitions = self.transitions.ravel()
        lane_states = np.full(lanes.shape[1], self.start, np.int32)
        for offset, input_bytes in enumerate(lanes):
            lane_states = result[offset] = flat_transitions.take(
                lane_states * 256 + input_bytes
            )
        result = result.T.ravel()[: len(data)]

        states = result.data
        transitions = self.transitions.data
        text = data.data
        size = len(data)
        for position in range(_LANE_BYTES, size, _LANE_BYTES):
            state = states[position - 1]
            while (
                position < size
                and (state := transitions[state, text[position]]) != states[position]
            ):
                states[position] = state
                position += 1
        return result

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the first pattern's longest match in ``data[start:stop]``, or ``start`` if none."""
        transitions = self.transitions.data
        accepts = self.accepts.data
        state, end = self.start, start
        for position in range(start, stop):
            state = transitions[state, data[position]]
            if state == self.dead:
                break
            if accepts[state, 0]:
                end = position + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts when the input consumed so far fully matches ``pattern``."""
    return _minimize_dfa(_nfa_to_dfa(_NFA([pattern], backward=False)))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text backward and accepts a pattern at each byte where one of its matches starts."""
    nfa = _NFA(patterns, backward=True)
    nfa.moves[nfa.start].append((frozenset(range(256)), nfa.start))
    return _minimize_dfa(_nfa_to_dfa(nfa))


class _NFA:
    """A nondeterministic finite automaton with one accepting node per pattern, built by Thompson's construction."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self._free_moves: list[list[int]] = []
        self._backward = backward
        self.start = self._node()
        trees = [_parser.parse(pattern.encode()) for pattern in patterns]
        self.finals = [
            self._sequence(tree, self._node(self.start), tree.state.flags)
            for tree in trees
        ]

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure: ``nodes`` and all nodes reachable from them without consuming input."""
        visited = set(nodes)
        stack = list(visited)
        while stack:
            new_nodes = set(self._free_moves[stack.pop()]) - visited
            visited |= new_nodes
            stack += new_nodes
        return frozenset(visited)

    def _node(self, *sources: int) -> int:
        node = len(self.moves)
        self.moves.append([])
        self._free_moves.append([])
        for source in sources:
            self._free_moves[source].append(node)
        return node

    def _sequence(self, items: Iterable, node: int, flags: int) -> int:
        for opcode, argument in reversed(list(items)) if self._backward else items:
            node = self._item(opcode.name, argument, node, flags)
        return node

    def _item(self, opcode: str, argument: Any, node: int, flags: int) -> int:
        if opcode == "SUBPATTERN":
            _, added_flags, removed_flags, body = argument
            return self._sequence(body, node, (flags | added_flags) & ~removed_flags)
        if opcode == "BRANCH":
            return self._node(
                *(
                    self._sequence(branch, self._node(node), flags)
                    for branch in argument[1]
                )
            )
        if opcode == "MAX_REPEAT":
            return self._repetition(*argument, node, flags)
        target = self._node()
        self.moves[node].append((_byte_set(opcode, argument, flags), target))
        return target

    def _repetition(
        self, min_repeats: int, max_repeats: int, body: Iterable, node: int, flags: int
    ) -> int:
        for _ in range(min_repeats):
            node = self._sequence(body, node, flags)
        if max_repeats == _parser.MAXREPEAT:
            loop = self._node(node)
            self._free_moves[self._sequence(body, loop, flags)].append(loop)
            return self._node(loop)
        exits = [node]
        for _ in range(max_repeats - min_repeats):
            exits.append(self._sequence(body, exits[-1], flags))
        return self._node(*exits)


def _byte_set(opcode: str, argument: Any, flags: int) -> frozenset[int]:
    """Return the set of bytes matched by a single-byte pattern element."""
    if opcode == "IN":
        members = [
            _byte_set(kind.name, value, flags)
            for kind, value in argument
            if kind.name != "NEGATE"
        ]
        return (
            _ANY_BYTE.difference(*members)
            if len(members) < len(argument)
            else frozenset().union(*members)
        )
    if opcode == "NOT_LITERAL":
        return _ANY_BYTE - _byte_set("LITERAL", argument, flags)
    if opcode == "ANY":
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - set(b"\n")
    if opcode == "CATEGORY":
        return _ANY_BYTE.intersection(
            b"".join(re.findall(_CATEGORIES[argument.name], bytes(range(256))))
        )
    if opcode not in ("LITERAL", "RANGE"):
        raise ValueError(f"An automaton cannot express the pattern element {opcode}")
    literals = bytes(
        [argument] if opcode == "LITERAL" else range(argument[0], argument[1] + 1)
    )
    return _ANY_BYTE.intersection(
        literals + literals.swapcase() if flags & re.IGNORECASE else literals
    )


def _nfa_to_dfa(nfa: _NFA) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list({byte_set for edges in nfa.moves for byte_set, _ in edges})
    class_by_byte = _factorize_rows(
        np.array(
            [
                [True, *(byte in byte_set for byte_set in byte_sets)]
                for byte in range(256)
            ]
        )
    )
    classes_by_byte_set = {
        byte_set: set(class_by_byte[list(byte_set)].tolist()) for byte_set in byte_sets
    }

    subsets = [frozenset(), nfa.closure([nfa.start])]
    state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
    transitions = []
    for subset in subsets:
        targets = defaultdict(set)
        for byte_set, target in (edge for node in subset for edge in nfa.moves[node]):
            for byte_class in classes_by_byte_set[byte_set]:
                targets[byte_class].add(target)
        row = np.zeros(class_by_byte.max() + 1, np.int32)
        for byte_class, nodes in targets.items():
            next_subset = nfa.closure(nodes)
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            row[byte_class] = state_ids[next_subset]
        transitions.append(row[class_by_byte])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states. Use fewer counted repetitions."
            )
    accepts = np.array(
        [[final in subset for final in nfa.finals] for subset in subsets], bool
    )
    return Automaton(np.array(transitions), accepts, start=1, dead=0)


def _minimize_dfa(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm: partition states by acceptance, then refine by transitions until stable."""
    blocks = _factorize_rows(dfa.accepts)
    while (
        refined_blocks := _factorize_rows(
            np.column_stack([blocks, blocks[dfa.transitions]])
        )
    ).max() > blocks.max():
        blocks = refined_blocks
    representatives = np.unique(blocks, return_index=True)[1]
    start = int(blocks[dfa.start])
    dead = int(blocks[dfa.dead])
    return Automaton(
        blocks[dfa.transitions[representatives]],
        dfa.accepts[representatives],
        start,
        dead,
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode rows as consecutive integer codes, with identical rows sharing a code."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )
