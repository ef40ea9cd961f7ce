"""A suffix automaton for vectorised greedy longest-match parsing of many texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a text of ``size`` bytes. ``edges`` holds (state, byte, next state) rows."""

    size: int
    edges: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton online, in linear time (Blumer et al., 1985). State 0 is the initial state."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        return cls(len(text), np.array(edges, np.int32).reshape(-1, 3))

    def count_phrases(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Count the phrases in each string's greedy longest-match parse. An unknown byte counts as one phrase.

        Strings must be sorted longest first. ``columns[i]`` holds byte i of every string longer than i.
        """
        symbols, table, start = self._parser()
        states = np.full(len(columns[0]), start, np.int32)
        phrase_counts = np.zeros(len(states), np.int32)
        for column in columns:
            entries = table.take(states[: len(column)] + symbols.take(column))
            phrase_counts[: len(column)] += entries & 1
            states = entries >> 1
        return phrase_counts

    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a flat transition table. Each entry is twice the next state's offset, plus 1 if a new phrase begins.

        The last state is a dead state. Parsing starts there and returns there after an unknown byte.
        """
        sources, labels, targets = self.edges.T
        in_alphabet = np.bincount(labels, minlength=256) > 0
        symbols = np.cumsum(in_alphabet) * in_alphabet
        width = int(in_alphabet.sum()) + 1
        dead_state = int(targets.max(initial=0)) + 1
        restart_row = np.full(width, 2 * dead_state * width + 1, np.int32)
        restart_row[symbols[labels[sources == 0]]] = (
            2 * width * targets[sources == 0] + 1
        )
        table = np.tile(restart_row, dead_state + 1)
        table[sources * width + symbols[labels]] = 2 * width * targets
        return symbols, table, dead_state * width
