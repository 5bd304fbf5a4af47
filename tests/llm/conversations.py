"""Synthetic test conversations and pure-Python reference implementations of the prefix trie and conversation repair."""

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from tests.llm.corpus import generate_prose, split_words


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_random_turns(
    seed: int, n_conversations: int, max_turns: int, roles: list, texts: list
) -> list[tuple]:
    rng = random.Random(seed)
    conv_ids = rng.sample(range(-n_conversations, 3 * n_conversations), n_conversations)
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in conv_ids
        for turn in rng.sample(range(2 * max_turns), rng.randint(1, max_turns))
    ]


def make_edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, empty and very long texts, and duplicate rows and turn numbers."""
    long_text = generate_prose(1, 60_000)
    return [
        (None, 0, "user", "Nobody's turn."),
        (9000, None, None, None),
        (9001, 0, "", ""),
        *[(9002, 1, "user", "Again?")] * 3,
        (9002, None, "system", " \t\n"),
        (9002, 1, "assistant", "Größer 😀 "),
        (9003, -5, "user", long_text),
        (9003, 7, "assistant", "Done! \n"),
        (9004, 0, "user", long_text),
        (9005, 0, "user", long_text + " more"),
        (9006, 0, "user:a", "b."),
        (9007, 0, "user", "a:b."),
    ]


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in conversations.items()
    }


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    def build_subtree(
        conv_ids: list[int], depth: int, parent: int | None
    ) -> list[tuple]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[
                tuple(turn[1:] for turn in conversations[conv_id][depth : depth + 1])
            ].append(conv_id)
        terminal_ids = children.pop((), [])
        subtrees = [
            build_subtree(child, depth + 1, conv_ids[0]) for child in children.values()
        ]
        n_words = (
            len(split_words(conversations[conv_ids[0]][depth - 1][2])) if depth else 0
        )
        n_leaves = sum(nodes[0][5] for nodes in subtrees) or 1
        saved_words = (len(conv_ids) - 1) * n_words + sum(
            nodes[0][6] for nodes in subtrees
        )
        root = (
            conv_ids[0],
            depth,
            parent,
            len(conv_ids),
            len(subtrees),
            n_leaves,
            saved_words,
            sha256(",".join(map(str, terminal_ids))),
        )
        return [root, *[node for nodes in subtrees for node in nodes]]

    return build_subtree(sorted(conversations), 0, None) if conversations else []


def find_faults(turns: list[tuple]) -> list[str]:
    faults, seen = [], set()
    for _, role, text in turns:
        words = split_words(text)
        ending_status = "sound" if words and words[-1][-1] in ".!?" else "truncated"
        faults.append(
            "blank"
            if not words
            else "duplicate" if (role, text) in seen else ending_status
        )
        seen.add((role, text))
    return faults


def find_min_cost_edits(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum cost, its audit string and the repaired turns.

    Uses forward dynamic programming, keeping the best edits for each valid prefix of role initials.
    """

    def apply_steps(best: dict, steps: list[tuple]) -> dict:
        next_best = {}
        for initials, (cost, audit, repaired) in best.items():
            for op_code, step_cost, added_turns in steps:
                next_initials = initials + "".join(
                    role[:1] or "-" for role, _ in added_turns
                )
                if re.fullmatch("s?(ua)*u?", next_initials):
                    candidate = (
                        cost + step_cost,
                        audit + op_code,
                        (*repaired, *added_turns),
                    )
                    next_best[next_initials] = min(
                        candidate, next_best.get(next_initials, candidate)
                    )
        return next_best

    def with_insertions(best: dict) -> dict:
        steps = [("", 0, []), ("I", 5, [("user", "")]), ("I", 5, [("assistant", "")])]
        return apply_steps(apply_steps(best, steps), steps)

    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(turns, find_faults(turns)):
        penalty = 5 * (fault == "truncated")
        retain_steps = [
            ("K", penalty, [(role, text)]),
            *[
                ("R", 1 + penalty, [(new_role, text)])
                for new_role in ("user", "assistant")
            ],
        ]
        best = apply_steps(
            with_insertions(best),
            [("D", 2, []), *retain_steps * (fault in ("sound", "truncated"))],
        )
    return min(
        edits
        for initials, edits in with_insertions(best).items()
        if re.fullmatch("(s?(ua)+)?", initials)
    )


def reference_repair(conv_id: int, turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, *_ in turns} - {None}
    faults = find_faults(turns)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_edits(turns)
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired))
    return (
        conv_id,
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        audit,
        digest,
    )
