"""Synthetic conversations and a pure-Python reference implementation of conversation repair."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

from tests.fleet import make_df

ROLES = ("user", "assistant")


def make_conversations_df(spark, rows):
    return make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )


def generate_turns(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    """Generate synthetic chat turns covering every error type, plus ties, gaps and nulls."""
    roles = [*ROLES * 4, "system", "system", "tool", "", None]
    endings = [".", "!", "? \n", ".", "", "…", ".\xa0"]
    rows = []
    for index in range(num_turns):
        text = f"é {rng.randrange(3 * num_turns)}{rng.choice(endings)}"
        turn = rng.choice([2 * index] * 6 + [index, None])
        rows.append(
            (conv_id, turn, rng.choice(roles), rng.choice([text] * 12 + [" \v", None]))
        )
    return rows + rng.sample(rows, num_turns // 5)


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    errors = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            errors.append("blank")
        elif (role, text) in turns[:index]:
            errors.append("duplicate")
        else:
            errors.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return errors


def find_min_cost_repair(
    turns: list[tuple[str, str]], prune_visited: bool = True
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the cheapest valid repair, by uniform-cost search.

    With ``prune_visited``, only the first prefix to reach each (index, last role) state is expanded.
    """
    errors = find_turn_errors(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or prune_visited
            and (index, initials[-1:]) in visited
        ):
            continue
        visited.add((index, initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        transitions = [(3, "I", 0, ((role, ""),)) for role in ROLES]
        if index < len(turns):
            transitions.append((4, "D", 1, ()))
            if errors[index] in (None, "truncated"):
                penalty = 3 * (errors[index] == "truncated")
                transitions.append((penalty, "K", 1, (turns[index],)))
                transitions += [
                    (3 + penalty, "R", 1, ((role, turns[index][1]),)) for role in ROLES
                ]
        for edit_cost, edit, consumed, added in transitions:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, index + consumed, repaired + added),
            )


def expected_reports(rows: list[tuple]) -> dict[int | None, tuple]:
    """Return (gaps, blank, duplicate, truncated, illegal, cost, audit, digest) per conversation."""
    grouped, reports = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, conv_rows in grouped.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        cost, audit, repaired = find_min_cost_repair(turns)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(find_turn_errors(turns).count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return reports
