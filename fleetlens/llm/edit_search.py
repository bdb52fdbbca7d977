"""Find the minimum-cost edits that make a conversation valid, using depth-first branch and bound.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
A *state* tracks progress through that pattern. A *step* maps each state to the transitions that
consume one turn, or an entire segment that has already been searched.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

EMPTY, PROMPTED, ASKED, ANSWERED, FINISHED = range(5)
OPEN_STATES = (EMPTY, PROMPTED, ASKED, ANSWERED)

KEEP, REROLE, DELETE, INSERT = "KRDI"

# A segment's *shape* encodes each turn as one letter: its role initial or OTHER_ROLE (uppercase if
# the turn is truncated), or UNUSABLE if the turn must be deleted.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "-"

# Maps (state, role initial) to the next state, for the roles allowed in each state.
TRANSITIONS = {
    (EMPTY, "s"): PROMPTED,
    (EMPTY, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# A segment's candidate paths are labelled with consecutive letters, starting from this one.
FIRST_PATH_LABEL = "a"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a ``truncated`` turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")


class EditPath(NamedTuple):
    """An edit sequence (``audit``) from state ``entry`` to state ``exit``, with its total cost."""

    audit: str
    cost: int
    entry: int
    exit: int


Step = Mapping[int, Sequence[EditPath]]


def find_min_cost_path(steps: Sequence[Step], entry: int, goal: int) -> EditPath | None:
    """Return the minimum-cost path through ``steps``, breaking ties alphabetically by audit.

    A prefix is pruned if its lower bound cannot beat the incumbent, or if a better prefix has
    already reached the same node. The incumbent is therefore optimal once the stack is empty.
    """
    lower_bounds = _compute_suffix_lower_bounds(steps)
    viable_states = _find_viable_states(steps, goal)
    unreached = incumbent = (float("inf"), "")
    best_by_node: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, entry)] if entry in viable_states[0] else []
    while stack:
        cost, audit, position, state = stack.pop()
        if (cost + lower_bounds[position], audit) >= incumbent:
            continue
        if (cost, audit) >= best_by_node.get((position, state), unreached):
            continue
        best_by_node[position, state] = cost, audit
        if position == len(steps):
            incumbent = cost, audit
            continue
        branches = (
            (cost + edge.cost, audit + edge.audit, position + 1, edge.exit)
            for edge in steps[position][state]
            if edge.exit in viable_states[position + 1]
        )
        # Push the cheapest branch last so that the first descent finds a good incumbent.
        stack += sorted(branches, reverse=True)
    return (
        None
        if incumbent is unreached
        else EditPath(incumbent[1], incumbent[0], entry, goal)
    )


def find_segment_paths(
    steps: Sequence[Step], is_first: bool, is_last: bool
) -> list[EditPath]:
    """Return a segment's minimum-cost path for each feasible entry/exit pair, sorted by audit.

    A conversation's first segment must start in ``EMPTY``, and its last must end in ``FINISHED``.
    """
    entries = [EMPTY] if is_first else OPEN_STATES
    goals = [FINISHED] if is_last else OPEN_STATES
    return sorted(
        path
        for entry in entries
        for goal in goals
        if (path := find_min_cost_path(steps, entry, goal))
    )


def build_turn_steps(shape: str, is_last: bool, costs: EditCosts) -> list[Step]:
    """Build one step per turn and, for the last segment, a step that completes the final pair."""
    final_edits = {EMPTY: "", PROMPTED: 2 * INSERT, ASKED: INSERT, ANSWERED: ""}
    final_paths = (
        EditPath(audit, len(audit) * costs.insert, state, FINISHED)
        for state, audit in final_edits.items()
    )
    return [_build_turn_step(letter, costs) for letter in shape] + (
        [_group_paths_by_entry(final_paths)] if is_last else []
    )


def build_segment_step(paths: Sequence[EditPath]) -> Step:
    """Collapse a segment's paths into one step, replacing audits with order-preserving labels."""
    return _group_paths_by_entry(
        path._replace(audit=chr(ord(FIRST_PATH_LABEL) + i))
        for i, path in enumerate(paths)
    )


@lru_cache(maxsize=1 << 14)
def repair(
    shape: str, entry: int, goal: int, costs: EditCosts
) -> tuple[EditPath, list[dict]]:
    """Return the minimum-cost path for ``shape`` and the resulting turns.

    Each turn has its ``edit``, its input index ``origin`` (None if inserted) and its new ``role``
    (None if kept). Results are cached because most conversations share a few shapes.
    """
    path = find_min_cost_path(
        build_turn_steps(shape, goal == FINISHED, costs), entry, goal
    )
    repaired_turns = []
    state = entry
    source_indices = iter(range(len(shape)))
    for edit in path.audit:
        source_index = None if edit == INSERT else next(source_indices)
        if edit != DELETE:
            role = None if edit == KEEP else _expected_role(state)
            state = TRANSITIONS[state, role[0] if role else shape[source_index].lower()]
            repaired_turns.append({"edit": edit, "origin": source_index, "role": role})
    return path, repaired_turns


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _state_after_expected_role(state: int) -> int:
    return TRANSITIONS[state, _expected_role(state)[0]]


def _group_paths_by_entry(paths: Iterable[EditPath]) -> Step:
    step = {state: [] for state in OPEN_STATES}
    for path in paths:
        step[path.entry].append(path)
    return step


@lru_cache
def _build_turn_step(letter: str, costs: EditCosts) -> Step:
    """Build all transitions that an optimal path can take for one turn.

    Two insertions before a turn only add cost, and an insertion before a deletion loses the
    tie-break to the reverse order, so both are omitted.
    """
    edges = [EditPath(DELETE, costs.delete, state, state) for state in OPEN_STATES]
    if letter == UNUSABLE:
        return _group_paths_by_entry(edges)
    for entry in OPEN_STATES:
        for prefix, state in (("", entry), (INSERT, _state_after_expected_role(entry))):
            cost = len(prefix) * costs.insert + letter.isupper() * costs.truncated
            edges.append(
                EditPath(
                    prefix + REROLE,
                    cost + costs.rerole,
                    entry,
                    _state_after_expected_role(state),
                )
            )
            if (state, letter.lower()) in TRANSITIONS:
                edges.append(
                    EditPath(
                        prefix + KEEP, cost, entry, TRANSITIONS[state, letter.lower()]
                    )
                )
    return _group_paths_by_entry(edges)


def _compute_suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Compute a lower bound on the cost of the remaining steps at each position.

    The steps are split into single steps and adjacent pairs, each allowed to start in its cheapest
    state. This relaxation accounts for forced deletions, truncations and role conflicts.
    """
    bounds, next_min_costs = [0] * (len(steps) + 2), {}
    for position, step in reversed(list(enumerate(steps))):
        edges = [edge for outgoing in step.values() for edge in outgoing]
        single_cost = min(edge.cost for edge in edges)
        pair_cost = min(edge.cost + next_min_costs.get(edge.exit, 0) for edge in edges)
        bounds[position] = max(
            single_cost + bounds[position + 1], pair_cost + bounds[position + 2]
        )
        next_min_costs = {
            state: min(edge.cost for edge in outgoing)
            for state, outgoing in step.items()
            if outgoing
        }
    return bounds


def _find_viable_states(steps: Sequence[Step], goal: int) -> list[set[int]]:
    """Return the states from which ``goal`` is reachable at each position."""
    viable = [{goal}]
    for step in reversed(steps):
        viable.append(
            {
                state
                for state, edges in step.items()
                if any(edge.exit in viable[-1] for edge in edges)
            }
        )
    return viable[::-1]
