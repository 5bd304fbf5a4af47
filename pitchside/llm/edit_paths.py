"""Find the minimum-cost edits that make conversation roles alternate, vectorized over many segments of turns.

An automaton accepts the role initials ``(s?(ua)+)?``. A *node* is a position in a segment, the automaton's state at
that position, and the segment's target exit state. Dynamic programming computes each node's cost and optimal arcs.
The edit letters along a path form its *audit* string. Cost ties go to the lexicographically smallest audit, which is
found without materializing the candidates: pointer doubling ranks nodes by their next 1, 2, 4, ... letters, the ranks
select the start node, and the jump tables then recover all letters of its path at once.
"""

import numpy as np

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Sentinel exit state: the conversation ends with this segment and must be completed at minimum cost.
ENDS = -1
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Edit codes: the end-of-path marker, then Delete, Insert, Keep and Rerole in alphabetical order.
_STOP, _DELETE, _INSERT, _KEEP, _REROLE = range(5)
_LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
DELETE_COST = 2
INSERT_COST = 5
REROLE_COST = 1
TRUNCATED_COST = 5
INFINITE_COST = 2**40

# Per state: the next state after the expected role, and the number of turns to insert before the conversation can end.
_STATE_AFTER_EXPECTED_ROLE = np.array(
    [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]
)
_MISSING_TURNS = np.array([0, 2, 1, 0])
# The initial of the role that leads to each state.
_INITIALS = np.frombuffer(b"\0sua", np.uint8)
_NODES_PER_POSITION = len(STATES) ** 2


def _consuming_transitions(
    initials: np.ndarray, faults: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the cost and next state of each edit that consumes a turn, indexed by turn and state."""
    shape = (len(initials), len(STATES))
    initials = initials[:, None]
    penalty = np.array([0, INFINITE_COST, INFINITE_COST, TRUNCATED_COST])[faults, None]
    opens_with_system = (initials == ord("s")) & (np.array(STATES) == OPENING)
    is_valid_role = opens_with_system | (
        initials == _INITIALS[_STATE_AFTER_EXPECTED_ROLE]
    )
    arcs = {
        _DELETE: (DELETE_COST, np.array(STATES)),
        _KEEP: (
            np.where(is_valid_role, penalty, INFINITE_COST),
            np.where(opens_with_system, AFTER_SYSTEM, _STATE_AFTER_EXPECTED_ROLE),
        ),
        _REROLE: (REROLE_COST + penalty, _STATE_AFTER_EXPECTED_ROLE),
    }
    return {
        edit: tuple(np.broadcast_to(part, shape) for part in arc)
        for edit, arc in arcs.items()
    }


class EditPaths:
    """All minimum-cost edit paths through concatenated segments of turns with the given ``lengths``.

    ``costs`` and ``ranks`` are indexed by segment, entry state and exit state. Ranks order audits lexicographically.
    """

    def __init__(
        self, initials: np.ndarray, faults: np.ndarray, lengths: np.ndarray
    ) -> None:
        # Each segment has one position before each turn, plus one after the last.
        self._first = np.cumsum(lengths + 1) - lengths - 1
        costs, self._edits, pointers = self._optimal_arcs(
            _consuming_transitions(initials, faults), lengths
        )
        self._jumps, ranks = [pointers], self._edits.astype(np.int64)
        while (self._edits[pointers] != _STOP).any():
            ranks = np.unique(ranks << 32 | ranks[pointers], return_inverse=True)[1]
            self._jumps.append(pointers := pointers[pointers])
        self.costs, self.ranks = (
            costs[self._first],
            ranks.reshape(costs.shape)[self._first],
        )

    def _optimal_arcs(
        self, arcs: dict, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each node's cost and the edit and target of its first optimal arc, iterating over turns backwards."""
        shape = ((lengths + 1).sum(), len(STATES), len(STATES))
        nodes = np.arange(np.prod(shape), dtype=np.int32).reshape(shape)
        costs = np.empty(shape, np.int64)
        edits = np.full(shape, _STOP, np.uint8)
        pointers = nodes.copy()
        costs[self._first + lengths] = np.where(np.eye(len(STATES)), 0, INFINITE_COST)
        for from_end in range(1, lengths.max() + 1):
            segments = np.flatnonzero(lengths >= from_end)
            positions = self._first[segments] + lengths[segments] - from_end
            totals, targets = {}, {
                _INSERT: nodes[positions][:, _STATE_AFTER_EXPECTED_ROLE]
            }
            for edit, (cost, state) in arcs.items():
                successor = positions[:, None] + 1, state[positions - segments]
                totals[edit], targets[edit] = (
                    cost[positions - segments, :, None] + costs[successor],
                    nodes[successor],
                )
            best = np.minimum.reduce(list(totals.values())).clip(max=INFINITE_COST)
            # Two passes suffice: a third consecutive insertion would only return to an earlier state.
            for _ in range(2):
                totals[_INSERT] = INSERT_COST + best[:, _STATE_AFTER_EXPECTED_ROLE]
                best = np.minimum(best, totals[_INSERT])
            sorted_edits = sorted(totals)
            is_optimal = [
                (totals[edit] == best) & (best < INFINITE_COST) for edit in sorted_edits
            ]
            costs[positions], edits[positions] = best, np.select(
                is_optimal, sorted_edits, _STOP
            )
            pointers[positions] = np.select(
                is_optimal, [targets[edit] for edit in sorted_edits], nodes[positions]
            )
        return costs, edits.ravel(), pointers.ravel()

    def _walk(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated nodes of the paths from ``starts``, and the offsets that delimit each path."""
        last = starts
        steps = np.zeros(len(starts), np.int64)
        for level, jump in reversed(list(enumerate(self._jumps))):
            can_advance = self._edits[jump[last]] != _STOP
            last = np.where(can_advance, jump[last], last)
            steps = steps + (can_advance << level)
        steps += self._edits[starts] != _STOP
        offsets = np.append(0, np.cumsum(steps))
        nodes = np.repeat(starts, steps)
        step = np.arange(offsets[-1]) - np.repeat(offsets[:-1], steps)
        for level, jump in enumerate(self._jumps):
            nodes = np.where(step >> level & 1, jump[nodes], nodes)
        return nodes, offsets

    def least(
        self, entries: np.ndarray, exits: np.ndarray
    ) -> tuple[np.ndarray, list[str], list[str]]:
        """Return each segment's optimal path between the given states: cost, audit and role initial after each edit."""
        segments = np.arange(len(entries))
        is_final = exits == ENDS
        costs = (
            self.costs[segments, entries]
            + is_final[:, None] * INSERT_COST * _MISSING_TURNS
        )
        exits = np.where(
            is_final, np.lexsort((self.ranks[segments, entries], costs))[:, 0], exits
        )
        nodes, offsets = self._walk(
            self._first * _NODES_PER_POSITION + entries * len(STATES) + exits
        )
        letters = _LETTERS[self._edits[nodes]].tobytes().decode()
        roles = (
            _INITIALS[self._jumps[0][nodes] // len(STATES) % len(STATES)]
            .tobytes()
            .decode()
        )
        spans = list(
            zip(
                offsets.tolist(),
                offsets[1:].tolist(),
                (is_final * _MISSING_TURNS[exits]).tolist(),
            )
        )
        return (
            costs[segments, exits],
            [letters[start:end] + "I" * missing for start, end, missing in spans],
            [roles[start:end] + "ua"[2 - missing :] for start, end, missing in spans],
        )


def find_boundary_states(costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the states at the segment boundaries of a conversation's optimal path, given per-segment costs and ranks.

    A segment's audits are prefix-free, so the first segment in which two paths differ breaks the tie between them.
    """
    cost_to_go = INSERT_COST * _MISSING_TURNS
    best_exit = np.empty(costs.shape[:2], np.int64)
    for segment in reversed(range(len(costs))):
        totals = costs[segment] + cost_to_go
        best_exit[segment], cost_to_go = np.lexsort((ranks[segment], totals))[
            :, 0
        ], totals.min(axis=1)
    states = [OPENING]
    for exit_by_entry in best_exit:
        states.append(exit_by_entry[states[-1]])
    return np.array([*states[:-1], ENDS])
