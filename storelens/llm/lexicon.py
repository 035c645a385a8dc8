"""A lexicon that recognises its terms when they are misspelled.

The terms form a trie. A word is run through the trie and a Levenshtein automaton at
once: a state holds every trie node the word may have reached, with the edits spent. States
and their transitions are built when first needed and then looked up, so a word costs
one lookup per letter and most words end after a few letters.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def allowed_edits(term: str) -> int:
    """Edits up to which a word still counts as the term: none for short terms, two for long ones."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    own_edits: int = -1  # allowed to the term that ends here
    edits: int = -1  # most allowed to any term from here on


class Lexicon:
    """Matches words against terms, each with its own number of allowed edits."""

    def __init__(self, terms: dict[str, int]):
        self.root = _Node()
        self.letters = {letter for term in terms for letter in term}
        for term, edits in terms.items():
            node = self.root
            node.edits = max(node.edits, edits)
            for letter in term:
                node = node.children.setdefault(letter, _Node())
                node.edits = max(node.edits, edits)
            node.term = term
            node.own_edits = edits
        self.states: list[dict[int, tuple[_Node, int]]] = []
        self.numbers: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.accepts: list[tuple[str, int] | None] = []
        self.start = self._state([(self.root, 0)])

    def _state(self, reached: list[tuple[_Node, int]]) -> int:
        """Number of the state that holds these nodes and those behind skipped letters; -1 if none."""
        nodes: dict[int, tuple[_Node, int]] = {}
        pending = list(reached)
        while pending:
            node, spent = pending.pop()
            if spent > node.edits or nodes.get(id(node), (node, 99))[1] <= spent:
                continue
            nodes[id(node)] = (node, spent)
            pending.extend((child, spent + 1) for child in node.children.values())
        if not nodes:
            return -1
        key = frozenset((k, spent) for k, (_, spent) in nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
            ends = [(spent, n.term) for n, spent in nodes.values() if n.term is not None and spent <= n.own_edits]
            self.accepts.append(min(ends)[::-1] if ends else None)
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached = []
        for node, spent in self.states[state].values():
            reached.append((node, spent + 1))
            for own, child in node.children.items():
                reached.append((child, spent + (own != letter)))
        return self._state(reached)

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its number of edits, or None; ties go to the first term in order."""
        state = self.start
        for letter in word:
            if state < 0:
                return None
            letter = letter if letter in self.letters else ""
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
        return self.accepts[state] if state >= 0 else None
