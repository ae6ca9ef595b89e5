"""Minimum-cost repair of a conversation's role sequence, using generalised LR (GLR) parsing.

    conversation = | exchanges | system exchanges
    exchanges    = exchange | exchanges exchange
    exchange     = user assistant

At each turn the parser forks on every possible edit. Forks share a graph-structured stack, and of
those that reach the same top state, only the one with the lowest (cost, audit) is kept. An audit is
an edit script with one letter per edit. This pruning preserves the optimum for two reasons. First,
the valid continuations depend only on the top state. Second, insertions occur only just before a
turn or the end is consumed, so no audit is a prefix of another for the same turns, and later edits
cannot change their order.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"

# A turn is encoded as its role's initial, or OTHER, in uppercase if its text is truncated.
SYSTEM, USER, ASSISTANT, OTHER = "suax"
# Symbols for a turn that must be deleted and for the end of the conversation.
UNUSABLE, END = "-$"

START, PROMPT, QUESTION, ANSWER, FIRST, FURTHER, BARE, PROMPTED, ACCEPTED = range(9)
# The states that can be on top of the stack between two turns.
STABLE_STATES = (START, PROMPT, QUESTION, BARE, PROMPTED)

# LR tables: shift/goto transitions by symbol, and the production that each state reduces.
_TRANSITIONS = {
    START: {
        SYSTEM: PROMPT,
        USER: QUESTION,
        END: ACCEPTED,
        "exchange": FIRST,
        "exchanges": BARE,
    },
    PROMPT: {USER: QUESTION, "exchange": FIRST, "exchanges": PROMPTED},
    QUESTION: {ASSISTANT: ANSWER},
    BARE: {USER: QUESTION, END: ACCEPTED, "exchange": FURTHER},
    PROMPTED: {USER: QUESTION, END: ACCEPTED, "exchange": FURTHER},
}
_REDUCTIONS = {
    ANSWER: ("exchange", 2),
    FIRST: ("exchanges", 1),
    FURTHER: ("exchanges", 2),
}


class EditCosts(NamedTuple):
    """Positive integer edit costs. `truncated` is the penalty for keeping a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Node(NamedTuple):
    """A node of the graph-structured stack. Multiple nodes may share the same `below` node."""

    state: int
    below: "Node | None"


class ParseState(NamedTuple):
    """A stack top, with the edits that produced it and the initials of the resulting `roles`."""

    cost: int
    audit: str
    roles: str
    top: Node


class SegmentParse(NamedTuple):
    """The minimum-cost parse of a segment of turns from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int


def best_parses(symbols: str, entry: int, costs: EditCosts) -> dict[int, ParseState]:
    """Return the minimum-cost parse of `symbols` for each top state reachable from `entry`."""
    root = Node(START, None)
    best_by_state = {
        entry: ParseState(0, "", "", root if entry == START else Node(entry, root))
    }
    for symbol in symbols:
        merged = {}
        for parse in best_by_state.values():
            for candidate in _expand_parse(parse, symbol, costs):
                best = merged.get(candidate.top.state)
                if best is None or (candidate.cost, candidate.audit) < (
                    best.cost,
                    best.audit,
                ):
                    merged[candidate.top.state] = candidate
        best_by_state = merged
    return best_by_state


def crossings(symbols: str, costs: EditCosts) -> list[SegmentParse]:
    """Summarise a segment as the minimum cost of each reachable (entry, exit) state pair.

    Results for each entry state are sorted by audit, so the audits need not be stored.
    """
    return [
        SegmentParse(entry, parse.top.state, parse.cost)
        for entry in STABLE_STATES
        for parse in sorted(
            best_parses(symbols, entry, costs).values(), key=lambda p: p.audit
        )
    ]


def joined_crossings(stretches: Sequence[Sequence[SegmentParse]]) -> list[SegmentParse]:
    """Combine the `crossings` summaries of consecutive segments into a single summary."""
    return [
        SegmentParse(entry, exit_state, cost)
        for entry in STABLE_STATES
        for exit_state, (cost, _) in sorted(
            _find_min_cost_paths(stretches, entry).items(), key=lambda item: item[1][1]
        )
    ]


def best_route(
    stretches: Sequence[Sequence[SegmentParse]], entry: int, exit_state: int
) -> list[SegmentParse]:
    """Return each segment's parse on the minimum-cost path from `entry` to `exit_state`."""
    _, indices = _find_min_cost_paths(stretches, entry)[exit_state]
    return [segment[index] for segment, index in zip(stretches, indices)]


def _find_min_cost_paths(
    stretches: Sequence[Sequence[SegmentParse]], entry: int
) -> dict[int, tuple[int, bytes]]:
    """Map each exit state to its minimum cost and chosen parse indices, which sort like audits."""
    best_by_state = {entry: (0, b"")}
    for segment in stretches:
        merged = {}
        for index, (source, target, cost) in enumerate(segment):
            if source in best_by_state:
                candidate = best_by_state[source][0] + cost, best_by_state[source][
                    1
                ] + bytes([index])
                merged[target] = min(candidate, merged.get(target, candidate))
        best_by_state = merged
    return best_by_state


def _expand_parse(
    parse: ParseState, symbol: str, costs: EditCosts
) -> Iterator[ParseState]:
    """Yield every successor of `parse` that consumes `symbol`."""
    if symbol != END:
        yield ParseState(
            parse.cost + costs.delete, parse.audit + DELETE, parse.roles, parse.top
        )
    if symbol == UNUSABLE:
        return
    penalty = costs.truncated if symbol.isupper() else 0
    # Try at most one insertion: two in a row would only add a redundant exchange.
    for base_parse in [
        parse,
        *_shift_and_reduce(parse, USER + ASSISTANT, INSERT, costs.insert),
    ]:
        yield from _shift_and_reduce(base_parse, symbol.lower(), KEEP, penalty)
        if symbol != END:
            yield from _shift_and_reduce(
                base_parse, USER + ASSISTANT, REROLE, costs.rerole + penalty
            )


def _shift_and_reduce(
    parse: ParseState, roles: str, edit: str, cost: int
) -> Iterator[ParseState]:
    """Shift each role that the top state accepts, apply reductions and yield the result."""
    for role in roles:
        if role not in _TRANSITIONS[parse.top.state]:
            continue
        top = Node(_TRANSITIONS[parse.top.state][role], parse.top)
        while top.state in _REDUCTIONS:
            nonterminal, rhs_length = _REDUCTIONS[top.state]
            for _ in range(rhs_length):
                top = top.below
            top = Node(_TRANSITIONS[top.state][nonterminal], top)
        if role == END:
            yield parse._replace(top=top)
        else:
            yield ParseState(
                parse.cost + cost, parse.audit + edit, parse.roles + role, top
            )
