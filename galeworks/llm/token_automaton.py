"""Compile marked-up templates into a single word-level NFA.

Each template word and each wildcard position in a replaceable region is a state (Glushkov's
construction). Optional regions and alternations only add edges, so there are no epsilon
transitions, and a text is matched in one pass without backtracking.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MARKUP_PATTERN = re.compile(r"<\w+:\d+-\d+>|[\[\]()|]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CLOSING_BRACKETS = {"(": ")", "[": "]"}
ANY_WORD = -1
INITIAL_STATE = 0


class Match(NamedTuple):
    """A template match over words ``[start, end)``, of which ``exact`` matched literally."""

    start: int
    end: int
    template: int
    exact: int


class Automaton:
    """An NFA that finds text spans containing all the required words of any template."""

    def __init__(self, templates: Sequence[str]) -> None:
        self.words: dict[str, int] = {}
        self.moves: list[dict[int, list[int]]] = [{}]
        self.accepts: dict[int, int] = {}
        for template_id, template in enumerate(templates):
            tokens = iter(MARKUP_PATTERN.findall(template.encode().lower().decode()))
            self.accepts |= dict.fromkeys(
                self._choices(tokens, {INITIAL_STATE}, None), template_id
            )
            if INITIAL_STATE in self.accepts or ANY_WORD in self.moves[INITIAL_STATE]:
                raise ValueError(
                    f"A template must begin with wording of its own: {template!r}"
                )
        self.openings = self._openings()

    def _step(self, sources: set[int], word_id: int) -> set[int]:
        for source in sources:
            self.moves[source].setdefault(word_id, []).append(len(self.moves))
        self.moves.append({})
        return {len(self.moves) - 1}

    def _choices(
        self, tokens: Iterator[str], entry_states: set[int], closing_bracket: str | None
    ) -> set[int]:
        """Compile tokens up to the closing bracket and return the group's exit states."""
        exit_states, current_states = set(), entry_states
        while (token := next(tokens, None)) != closing_bracket:
            if token is None or token in CLOSING_BRACKETS.values():
                raise ValueError("The brackets of a template don't match.")
            if token == "|":
                exit_states = exit_states | current_states
                current_states = entry_states
            elif token in CLOSING_BRACKETS:
                bypass_states = current_states if token == "[" else set()
                current_states = (
                    self._choices(tokens, current_states, CLOSING_BRACKETS[token])
                    | bypass_states
                )
            elif token.startswith("<"):
                min_words, max_words = map(int, token[:-1].split(":")[1].split("-"))
                states_by_length = [current_states]
                for _ in range(max_words):
                    states_by_length.append(self._step(states_by_length[-1], ANY_WORD))
                current_states = set().union(*states_by_length[min_words:])
            else:
                current_states = self._step(
                    current_states, self.words.setdefault(token, len(self.words))
                )
        return exit_states | current_states

    def _openings(self) -> np.ndarray:
        """Flag the bigrams that can start a match; the last row and column cover unknown words."""
        table = np.zeros((len(self.words) + 1,) * 2, bool)
        for word_id, states in self.moves[INITIAL_STATE].items():
            for state in states:
                table[word_id, list(self.moves[state])] = True
                table[word_id] |= state in self.accepts or ANY_WORD in self.moves[state]
        return table

    def matches(self, word_ids: np.ndarray) -> list[Match]:
        """Find the matches in a text encoded as ``self.words`` ids, with ``ANY_WORD`` for unknowns.

        When matches of the same template overlap, the one with the most exact words is kept. Spans
        where no match can start are skipped.
        """
        best_matches: list[Match] = []
        last_index_by_template: dict[int, int] = {}
        for match in self._accepted(word_ids):
            prev_index = last_index_by_template.get(match.template)
            if prev_index is None or match.start >= best_matches[prev_index].end:
                last_index_by_template[match.template] = len(best_matches)
                best_matches.append(match)
            elif match.exact > best_matches[prev_index].exact:
                best_matches[prev_index] = match
        return sorted(best_matches)

    def _accepted(self, word_ids: np.ndarray) -> Iterator[Match]:
        can_start = self.openings[word_ids, np.append(word_ids[1:], ANY_WORD)]
        position = 0
        for candidate_start in np.flatnonzero(can_start).tolist():
            position = max(position, candidate_start)
            threads = {}
            while position < len(word_ids) and (threads or can_start[position]):
                if can_start[position]:
                    threads[INITIAL_STATE] = (0, position)
                threads = self._advance(threads, int(word_ids[position]))
                position += 1
                for state, (n_exact, start) in threads.items():
                    if state in self.accepts:
                        yield Match(start, position, self.accepts[state], n_exact)

    def _advance(self, threads: dict[int, tuple], word_id: int) -> dict[int, tuple]:
        """Consume a word. Per state, keep the thread with most exact words, then latest start."""
        next_threads: dict[int, tuple] = {}
        for state, (n_exact, start) in threads.items():
            for label in {word_id, ANY_WORD}:
                thread = (n_exact + (label != ANY_WORD), start)
                for target in self.moves[state].get(label, ()):
                    next_threads[target] = max(next_threads.get(target, thread), thread)
        return next_threads
