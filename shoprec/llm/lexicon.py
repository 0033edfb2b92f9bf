"""A lexicon trie read through a Levenshtein automaton.

The automaton's states are sets of trie nodes with the edits spent to reach them. States
and moves are made when first needed and kept, so most words are refused after a few
dictionary look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class _Node:
    next: dict[str, _Node] = field(default_factory=dict)
    word: str | None = None
    stem: str | None = None


@dataclass
class _State:
    nodes: dict[int, tuple[_Node, int]]
    word: tuple[str, int] | None = None
    stem: str | None = None
    next: dict[str, _State | None] = field(default_factory=dict)


class LexiconAutomaton:
    """Finds the entry that a word is, misspells by up to ``edits`` edits, or begins with.

    Entries ending in ``*`` are stems: any word that begins with one matches, without edits.
    Entries shorter than ``fuzzy_from`` letters match exactly only.
    """

    def __init__(self, entries: list[str], edits: int = 1, fuzzy_from: int = 5):
        self._edits, self._fuzzy_from = edits, fuzzy_from
        self._known: dict[frozenset, _State] = {}
        root = _Node()
        for entry in entries:
            node = root
            for letter in entry.removesuffix("*"):
                node = node.next.setdefault(letter, _Node())
            if entry.endswith("*"):
                node.stem = entry
            else:
                node.word = entry
        self._start = self._state([(root, 0)])

    def _state(self, reached: list[tuple[_Node, int]]) -> _State | None:
        nodes: dict[int, tuple[_Node, int]] = {}
        while reached:  # a letter missing from the word moves down the trie for one edit
            node, spent = reached.pop()
            if spent <= self._edits and (id(node) not in nodes or nodes[id(node)][1] > spent):
                nodes[id(node)] = (node, spent)
                reached += [(child, spent + 1) for child in node.next.values()]
        if not nodes:
            return None
        key = frozenset((k, spent) for k, (_, spent) in nodes.items())
        if key not in self._known:
            ends = [
                (spent, node.word) for node, spent in nodes.values()
                if node.word and (spent == 0 or len(node.word) >= self._fuzzy_from)
            ]
            spent, word = min(ends, default=(0, None))
            stems = [node.stem for node, spent in nodes.values() if node.stem and spent == 0]
            self._known[key] = _State(nodes, (word, spent) if word else None, stems[0] if stems else None)
        return self._known[key]

    def _move(self, state: _State, letter: str) -> _State | None:
        reached = []
        for node, spent in state.nodes.values():
            if letter in node.next:
                reached.append((node.next[letter], spent))
            reached.append((node, spent + 1))
            reached += [(child, spent + 1) for child in node.next.values()]
        state.next[letter] = found = self._state(reached)
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        """The entry and the number of edits, or None."""
        state = self._start
        for letter in word:
            state = state.next[letter] if letter in state.next else self._move(state, letter)
            if state is None:
                return None
            if state.stem:
                return state.stem, 0
        return state.word
