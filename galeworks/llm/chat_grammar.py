"""State machine for valid chat turns, minimum-cost repair, and ChatML rendering.

A state is the role of the currently open message. Each turn transitions between states through a
repair with an associated cost, so a turn, or any sequence of turns, can be represented as a matrix
of minimum costs between states.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ROLES = (None, "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(len(ROLES))
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
FINAL_STATE = ASSISTANT
UNKNOWN_ROLE = START
# Common dataset aliases for the three roles.
ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Escapes ChatML markers in a turn's text so that the text cannot inject a message.
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging into the previous message, inserting an empty one, and relabelling a known role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.5


@dataclass(frozen=True, order=True)
class Repair:
    """A turn's state transition: a merge, or a new message preceded by zero or more empty ones."""

    cost: float
    merged: bool = False
    inserted: tuple[int, ...] = ()


def role_of(name: str | None) -> int:
    """Map a role name to its ID, ignoring case and surrounding whitespace."""
    return ROLE_ALIASES.get((name or "").strip().lower(), UNKNOWN_ROLE)


def _candidate_repairs(
    role: int, state: int, target: int, costs: RepairCosts
) -> Iterator[Repair]:
    relabel_cost = 0.0 if role in (target, UNKNOWN_ROLE) else costs.relabel
    if target in ALLOWED_TRANSITIONS[state]:
        yield Repair(relabel_cost)
    if target == state != START:
        yield Repair(relabel_cost + costs.merge, merged=True)
    for intermediate in ALLOWED_TRANSITIONS[state]:
        if target in ALLOWED_TRANSITIONS[intermediate]:
            yield Repair(relabel_cost + costs.insert, inserted=(intermediate,))


def closing_messages(state: int) -> tuple[int, ...]:
    """Return the roles of the empty messages needed to reach the final state from ``state``."""
    if state == FINAL_STATE:
        return ()
    next_state = ALLOWED_TRANSITIONS[state][-1]
    return (next_state, *closing_messages(next_state))


class Grammar:
    """Lookup tables of the minimum-cost repair per role and state pair, and the closing cost per state."""

    def __init__(self, costs: RepairCosts) -> None:
        shape = (len(ROLES),) * 3
        self.repairs = {
            transition: min(
                _candidate_repairs(*transition, costs), default=Repair(math.inf)
            )
            for transition in np.ndindex(shape)
        }
        self.matrices = np.reshape(
            [repair.cost for repair in self.repairs.values()], shape
        )
        self.closing = (
            np.array([len(closing_messages(s)) for s in ALLOWED_TRANSITIONS])
            * costs.insert
        )

    def cheapest_path(
        self, steps: np.ndarray, first: int, last: int | None
    ) -> list[int]:
        """Return the states on the minimum-cost path from ``first`` to ``last``, inclusive.

        If ``last`` is None, the path may end in any state and incurs that state's closing cost.
        Ties are broken by the lower role ID at the first position where the paths differ.
        """
        terminal_costs = np.where(np.arange(len(ROLES)) == last, 0, math.inf)
        costs_to_go = [self.closing if last is None else terminal_costs]
        for matrix in steps[:0:-1]:
            costs_to_go.append((matrix + costs_to_go[-1]).min(axis=1))
        path = [first]
        for matrix, remaining_costs in zip(steps, reversed(costs_to_go)):
            path.append(int((matrix[path[-1]] + remaining_costs).argmin()))
        return path


def min_plus_product(steps: np.ndarray) -> np.ndarray:
    """Return the min-plus product of ``steps``: the minimum total cost between each pair of states."""
    product = steps[0]
    for matrix in steps[1:]:
        product = (product[:, :, None] + matrix).min(axis=1)
    return product


@dataclass
class Transcript:
    """ChatML builder that tracks assistant spans and repair statistics."""

    state: int
    pieces: list[str] = field(default_factory=list)
    size: int = 0
    assistant_spans: list[tuple[int, int]] = field(default_factory=list)
    n_messages: int = 0
    n_merged: int = 0
    n_relabelled: int = 0
    n_inserted: int = 0
    repair_cost: float = 0.0

    def write(self, text: str, spoken: bool = False) -> None:
        start, self.size = self.size, self.size + len(text)
        self.pieces.append(text)
        if spoken and text and self.state == ASSISTANT:
            if self.assistant_spans and self.assistant_spans[-1][1] == start:
                start = self.assistant_spans.pop()[0]
            self.assistant_spans.append((start, self.size))

    def close(self) -> None:
        if self.state != START:
            self.write(CLOSE, spoken=True)
            self.write("\n")

    def open(self, role: int) -> None:
        self.close()
        self.write(f"{OPEN}{ROLES[role]}\n")
        self.state = role
        self.n_messages += 1

    def insert(self, roles: Sequence[int]) -> None:
        for role in roles:
            self.open(role)
        self.n_inserted += len(roles)


def render_turns(
    grammar: Grammar,
    roles: Sequence[int],
    texts: Sequence[str],
    first: int,
    last: int | None,
) -> Transcript:
    """Repair a sequence of turns and render it as ChatML, closing the conversation if ``last`` is None."""
    path = grammar.cheapest_path(grammar.matrices[roles], first, last)
    transcript = Transcript(first)
    for role, text, target in zip(roles, texts, path[1:], strict=True):
        repair = grammar.repairs[role, transcript.state, target]
        transcript.insert(repair.inserted)
        if repair.merged:
            transcript.write("\n\n", spoken=True)
        else:
            transcript.open(target)
        for marker in (OPEN, CLOSE):
            text = text.replace(marker, marker[0] + ZERO_WIDTH_SPACE + marker[1:])
        transcript.write(text, spoken=True)
        transcript.n_merged += repair.merged
        transcript.n_relabelled += role != target
        transcript.repair_cost += repair.cost
    if last is None:
        transcript.repair_cost += grammar.closing[transcript.state]
        transcript.insert(closing_messages(transcript.state))
        transcript.close()
    return transcript
