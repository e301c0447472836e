"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with the lexicon's trie."""

from __future__ import annotations

from collections.abc import Sequence

MAX_EDITS = 2

_STATE_CACHE_SIZE = 100_000


def get_max_edits(term: str) -> int:
    """Return the maximum edit distance for ``term``: 0 for up to three characters, 1 for up to six, otherwise 2."""
    return min(max(len(term) - 1, 0) // 3, MAX_EDITS)


class _TrieNode:
    """A prefix of one or more terms. ``budget`` is the largest edit distance allowed by any of them."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term_no: int | None = None
        self.budget = 0


class _AutomatonState:
    """The trie nodes reachable from the input consumed so far, each with its edit distance from that input."""

    def __init__(
        self,
        reachable: frozenset[tuple[_TrieNode, int]],
        matches: list[tuple[int, int]],
    ):
        self.reach, self.matches = reachable, matches
        self.moves: dict[str, _AutomatonState] = {}


class LexiconAutomaton:
    """Finds all terms within their maximum edit distance of a word in a single pass, regardless of lexicon size.

    The deterministic product automaton is built lazily, and its state cache is reset when it grows too large.
    """

    def __init__(self, terms: Sequence[str]):
        self._allowed = [get_max_edits(term) for term in terms]
        self._root = _TrieNode()
        for term_no, term in enumerate(terms):
            path = [self._root]
            for character in term:
                path.append(path[-1].children.setdefault(character, _TrieNode()))
            path[-1].term_no = term_no
            for node in path:
                node.budget = max(node.budget, self._allowed[term_no])
        self._restart()

    def _restart(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _state(self, pending: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for these nodes and those reachable from them by deleting characters of a term."""
        min_edits: dict[_TrieNode, int] = {}
        for node, edits in pending:
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    pending.extend(
                        (child, edits + 1) for child in node.children.values()
                    )
        reachable = frozenset(min_edits.items())
        if reachable not in self._states:
            candidates = [
                (node.term_no, edits)
                for node, edits in reachable
                if node.term_no is not None
            ]
            self._states[reachable] = _AutomatonState(
                reachable,
                sorted(
                    match for match in candidates if match[1] <= self._allowed[match[0]]
                ),
            )
        return self._states[reachable]

    def _move(self, state: _AutomatonState, character: str) -> _AutomatonState:
        successors = []
        for node, edits in state.reach:
            if character in node.children:
                successors.append((node.children[character], edits))
            if edits < node.budget:
                successors += [
                    (next_node, edits + 1)
                    for next_node in (node, *node.children.values())
                ]
        state.moves[character] = self._state(successors)
        return state.moves[character]

    def match(self, word: str) -> list[tuple[int, int]]:
        """Return ``(term index, edit distance)`` for each term within its maximum edit distance of ``word``."""
        if len(self._states) > _STATE_CACHE_SIZE:
            self._restart()
        state = self._start
        for character in word:
            state = state.moves.get(character) or self._move(state, character)
            if not state.reach:
                break
        return state.matches
