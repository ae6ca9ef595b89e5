"""Naive reference implementations of conversation repair and hard-negative mining."""

import math
import re
from functools import cache
from itertools import pairwise, product

ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_turn_errors(turns: list[tuple]) -> list[str | None]:
    """Return the first validation error for each `(turn, role, text)`, or None if it is valid."""
    errors, seen = [], set()
    for _, role, text in turns:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not non_whitespace:
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def brute_force_min_cost_repair(symbols: str) -> tuple[int, str]:
    """Return the cheapest `(cost, edits)` over all edit scripts with up to two insertions per gap."""
    insert_options = [
        (0, "", ""),
        (5, "I", "u"),
        (5, "I", "a"),
        (10, "II", "ua"),
        (10, "II", "au"),
    ]
    choices = [insert_options]
    for symbol in symbols:
        penalty = 5 * symbol.isupper()
        retain_options = [
            (penalty, "K", symbol.lower()),
            (1 + penalty, "R", "u"),
            (1 + penalty, "R", "a"),
        ]
        choices += [
            [(2, "D", ""), *(retain_options if symbol != "-" else [])],
            insert_options,
        ]
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in (zip(*script) for script in product(*choices))
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def reference_repair(turns: list[tuple]) -> dict:
    """Repair by backward dynamic programming on the previous role, with no grammar, stack or paging."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    errors = find_turn_errors(turns)
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def repair_suffix(index: int, prev_role: str, num_inserted: int) -> tuple:
        candidates = [(math.inf, "", ())]
        expected_role = transitions[prev_role][-1]

        def add_candidate(cost, edit, messages, *next_state):
            suffix = repair_suffix(*next_state)
            candidates.append(
                (cost + suffix[0], edit + suffix[1], messages + suffix[2])
            )

        if num_inserted < 2:
            add_candidate(
                5,
                "I",
                ((None, ROLE_NAMES[expected_role], ""),),
                index,
                expected_role,
                num_inserted + 1,
            )
        if index == len(turns):
            return (0, "", ()) if prev_role in ("", "a") else candidates[-1]
        (turn, role, text), penalty = turns[index], 5 * (errors[index] == "truncated")
        add_candidate(2, "D", (), index + 1, prev_role, 0)
        if errors[index] in (None, "truncated"):
            add_candidate(
                1 + penalty,
                "R",
                ((turn, ROLE_NAMES[expected_role], text),),
                index + 1,
                expected_role,
                0,
            )
            if role and role[0] in transitions[prev_role]:
                add_candidate(penalty, "K", (turns[index],), index + 1, role[0], 0)
        return min(candidates, key=lambda candidate: candidate[:2])

    for index in reversed(range(len(turns) + 1)):
        cost, audit, messages = repair_suffix(index, "", 0)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    role_initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: errors.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials)
        ),
        "cost": cost,
        "audit": audit,
        "messages": list(messages),
    }


def reference_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    """Mine hard negatives from `(id, vector, label)`. IDs divisible by `anchor_stride` are anchors."""
    quantised = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id, (anchor_vector, anchor_label) in quantised.items():
        if anchor_id % anchor_stride:
            continue
        scored = [
            (
                sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (vector, label) in quantised.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        ]
        ranked = sorted(
            (r for r in scored if abs(r[0]) < 2**63), key=lambda r: (-r[0], r[1])
        )
        for positive_score, positive_id, _ in [row for row in ranked if row[2]][:5]:
            hard_negatives = [
                r
                for r in ranked
                if not r[2]
                and 80 * positive_score <= 100 * r[0] <= 100 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                hard_negatives[:5], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triplets)
