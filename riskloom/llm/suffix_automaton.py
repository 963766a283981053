"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the word sequences that occur in a set of passages, using at most two states per word.

    Attributes:
        edges: Each state's transitions, mapping the next word to the target state.
        link: Each state's suffix link: the state of its longest suffix that occurs in more places; -1 for the root.
        length: The length in words of each state's longest sequence.
        first_doc: The smallest id among the documents that contain each state's sequences.
    """

    edges: list[dict[bytes, int]]
    link: list[int]
    length: list[int]
    first_doc: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> Self:
        """Build an automaton from (doc_id, text) pairs."""
        automaton = cls([{}], [-1], [0], [0])
        # Insert in ascending doc_id order so the document that creates a state is also the first to contain it.
        for doc_id, text in sorted(passages):
            automaton._add(doc_id, text.split())
        return automaton

    def matches(
        self, doc_id: int, words: Sequence[bytes], min_words: int
    ) -> list[list[int]]:
        """Return the maximal [start, end) spans covered by matches of at least `min_words` with a smaller `doc_id`.

        `match_length` is the matching statistic: the length of the longest word sequence ending at the current
        position that occurs in such a document.
        """
        edges = self.edges
        link = self.link
        length = self.length
        first_doc = self.first_doc
        state, match_length, spans = 0, 0, []
        for end, word in enumerate(words, 1):
            while True:
                target = edges[state].get(word)
                if target and first_doc[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            if match_length >= min_words:
                if spans and spans[-1][1] >= end - match_length:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans

    def _add(self, doc_id: int, words: Sequence[bytes]) -> None:
        edges = self.edges
        link = self.link
        length = self.length
        last = 0
        for word in words:
            if word in edges[last]:
                last = self._exact_target(last, word)
                continue
            state = last
            last = self._new_state({}, 0, length[last] + 1, doc_id)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._exact_target(state, word)

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of `state` plus `word`, cloning the target if needed."""
        edges = self.edges
        link = self.link
        length = self.length
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = self._new_state(
            edges[target].copy(),
            link[target],
            length[state] + 1,
            self.first_doc[target],
        )
        link[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    def _new_state(
        self, edges: dict[bytes, int], link: int, length: int, first_doc: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.first_doc.append(first_doc)
        return len(self.edges) - 1
