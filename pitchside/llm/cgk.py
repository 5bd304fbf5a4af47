"""Approximate matching of token sequences in text, using locality-sensitive hashing for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the token at the current pointer, and a random bit that depends on the step and the token decides whether to advance.
Two walks misaligned by an edit quickly realign, so a small edit distance gives a small Hamming distance. Each hash
table keys windows by a few sampled coordinates, and independent tables are added until the target recall is reached.
Candidate matches from hash collisions are then verified by exact edit distance.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pitchside.llm.texts import slices_by_size

# Token ID for out-of-vocabulary words, i.e. words that appear in no item.
UNKNOWN_TOKEN_ID = 0
# Each item uses the largest window size that fits and is embedded as the fewest windows that cover it.
WINDOW_SIZES = (1, 2, 3, 4, 6, 9, 13, 19, 28, 42, 63)
_SAMPLED_COORDINATES = 4
# Recall is estimated from a fixed number of edited copies per window size and edit pattern, regardless of item length.
_TRIALS, _TRIAL_WORDS_AT_ONCE = 1000, 200_000
# Add tables until misses fall to this fraction of the allowed number, since fresh trials score slightly worse.
_TARGET_MISS_RATIO = 0.7
_MAX_TABLES = 200
_CANDIDATES_AT_ONCE = 200_000
_CELLS_AT_ONCE = 500_000
# Flag bit for tokens that start a key. It exceeds any offset at the first sampled coordinate, so both fit in one byte.
_OPENS = 128
# Pointers are treated as sparse when there are at least this many positions per pointer.
_SPARSE = 16
_MAX_PREFILTER_SIZE = 2**20
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Edit types. Each value is the number of tokens that replace the original token.
_DELETION, _SUBSTITUTION, _INSERTION = _ANY_KIND = range(3)


class EditPattern(NamedTuple):
    """The edit types to apply (``kinds``) and their placement: random, or ``evenly`` spaced to break up long runs."""

    kinds: Sequence[int]
    evenly: bool


# Ordered hardest first, starting with edits that all shift the remaining tokens in the same direction.
EDIT_PATTERNS = (
    EditPattern([_DELETION], evenly=True),
    EditPattern([_INSERTION], evenly=True),
    EditPattern([_SUBSTITUTION], evenly=True),
    EditPattern(_ANY_KIND, evenly=False),
)


class Sequences:
    """A ragged array of token sequences, where sequence ``n`` is ``symbols[bounds[n]:bounds[n + 1]]``.

    A token's random bit at a step is the sign of its odd 16-bit code multiplied by that step's random number.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        self.symbols = symbols
        self.bounds = bounds
        self.codes = symbols.astype(np.int16) * 2 + 1
        self._surroundings: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, arrays: list[np.ndarray]) -> "Sequences":
        return cls(
            np.concatenate(arrays).astype(np.int64), np.cumsum([0, *map(len, arrays)])
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.symbols[self.bounds[number] : self.bounds[number + 1]]

    def holding(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def first_of_its_kind(self, radius: int) -> np.ndarray:
        """Return a mask that deduplicates each sequence's positions by the tokens within ``radius``, keeping the first."""
        num_doublings = int(radius).bit_length() + 1
        if num_doublings not in self._surroundings:
            sequence_ids = np.repeat(
                np.arange(1, len(self.bounds)), np.diff(self.bounds)
            )
            hashes = (
                np.pad(sequence_ids << 32 | self.symbols, 2 ** (num_doublings - 1))
                * _HASH_MULTIPLIER
            )
            for width in 2 ** np.arange(num_doublings):
                hashes = (
                    hashes[:-width] ^ hashes[:-width] >> 29
                ) * _HASH_MULTIPLIER + hashes[width:]
            self._surroundings[num_doublings] = np.zeros(len(self.symbols), bool)
            self._surroundings[num_doublings][
                np.unique(hashes[:-1], return_index=True)[1]
            ] = True
        return self._surroundings[num_doublings]


class CgkHashTable:
    """A hash table of item windows, keyed by sampled coordinates of a single CGK random walk.

    Keys are built one coordinate at a time, and a window is pruned as soon as its key prefix matches no item.
    ``openers`` flags the first token of each key, and ``sieve`` is a prefilter on the hashes of longer prefixes.
    """

    def __init__(
        self, items: Sequences, starts: np.ndarray, size: int, rng: np.random.Generator
    ) -> None:
        # A walk averages two steps per token. Split it into equal strata and sample one coordinate from each.
        strata_bounds = np.unique(
            np.linspace(0, 2 * size, _SAMPLED_COORDINATES + 1).astype(int)
        )
        self.size = size
        self.sampled = rng.integers(strata_bounds[:-1], strata_bounds[1:]).tolist()
        self.coins = rng.integers(-(2**15), 2**15, 2 * size, np.int16) | 1

        pointers = self._moved(items.codes, starts, 0, self.sampled[0])
        self.openers = np.zeros(items.symbols.max() + 2, np.uint8)
        self.openers[items.symbols[pointers]] = _OPENS
        self.sieve = np.zeros(
            min(2 ** (512 * len(starts)).bit_length(), _MAX_PREFILTER_SIZE), bool
        )
        keys, pointers = self._keys(items, starts, pointers, marking=True)
        item_lengths = np.diff(items.bounds)[items.holding(pointers)]
        sort_order = np.lexsort((-item_lengths, keys))
        self.keys = keys[sort_order]
        self.pointers = pointers[sort_order]
        self.item_lengths = item_lengths[sort_order]

    def _pull_back(
        self, codes: np.ndarray, values: np.ndarray, start_step: int, end_step: int
    ) -> np.ndarray:
        """For each position, return how far these steps advance a pointer plus the ``values`` entry at its destination.

        Processing the steps in reverse needs only vectorized byte operations and avoids index lookups.
        """
        for multiplier in self.coins[start_step:end_step][::-1]:
            values[:-1] += (codes[:-1] * multiplier < 0).view(np.uint8) * (
                values[1:] - values[:-1] + 1
            )
        return values

    def _moved(
        self, codes: np.ndarray, pointers: np.ndarray, start_step: int, end_step: int
    ) -> np.ndarray:
        """Return the pointers advanced by these steps. Sparse pointers are cheaper to advance one step at a time."""
        if len(pointers) * _SPARSE > len(codes):
            return (
                pointers
                + self._pull_back(
                    codes, np.zeros(len(codes), np.uint8), start_step, end_step
                )[pointers]
            )
        for multiplier in self.coins[start_step:end_step] if len(pointers) else ():
            pointers = pointers + (codes.take(pointers, mode="clip") * multiplier < 0)
        return pointers

    def _keys(
        self,
        texts: Sequences,
        starts: np.ndarray,
        pointers: np.ndarray,
        marking: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys that pass the prefilter and their final pointers, resuming at the first sampled coordinate.

        Pointers are clamped to the last token of their window. If ``marking`` is set, the prefilter is also populated.
        """
        ends = starts + self.size - 1
        keys = (texts.symbols[pointers] + 1) * _HASH_MULTIPLIER
        for start_step, end_step in pairwise(self.sampled):
            pointers = np.minimum(
                self._moved(texts.codes, pointers, start_step, end_step), ends
            )
            keys = (keys + texts.symbols[pointers]) * _HASH_MULTIPLIER
            buckets = keys >> 40 & len(self.sieve) - 1
            if marking:
                self.sieve[buckets] = True
            hit_indices = np.flatnonzero(self.sieve[buckets])
            pointers = pointers[hit_indices]
            ends = ends[hit_indices]
            keys = keys[hit_indices]
        return keys, pointers

    def collisions(self, texts: Sequences) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text positions and the item positions they collide with.

        Repetitive text produces many collisions. If all the context that verification could read is identical to that
        of an earlier position, the result would be the same, so the duplicate collision is skipped.
        """
        flagged_offsets = self._pull_back(
            texts.codes,
            self.openers.take(texts.symbols, mode="clip"),
            0,
            self.sampled[0],
        )
        starts = np.flatnonzero(
            flagged_offsets[: max(0, len(flagged_offsets) - self.size + 1)] >= _OPENS
        )
        keys, pointers = self._keys(
            texts, starts, starts + (flagged_offsets[starts] - _OPENS)
        )
        first_match = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first_match
        if counts.sum() > len(texts.symbols):
            counts *= texts.first_of_its_kind(
                3 * self.item_lengths[first_match[counts > 0]].max()
            )[pointers]
        first_match = first_match[counts > 0]
        pointers = pointers[counts > 0]
        counts = counts[counts > 0]
        for batch in slices_by_size(counts, _CANDIDATES_AT_ONCE):
            ends = np.cumsum(counts[batch])
            entry_indices = np.repeat(
                first_match[batch] + counts[batch] - ends, counts[batch]
            ) + np.arange(ends[-1])
            yield np.repeat(pointers[batch], counts[batch]), self.pointers[
                entry_indices
            ]


def _banded_edit_distances(
    items: Sequences,
    texts: Sequences,
    item_ids: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Compute the minimum edit distance between each candidate's item and a substring of its text.

    This is banded Levenshtein, vectorized across candidates. The band covers the diagonals within ``max_edits`` of
    the range ``starts`` to ``starts + max_edits``. A candidate is pruned once an entire row exceeds ``max_edits``.
    """
    band = np.arange(-max_edits, 2 * max_edits + 1)
    distances = np.full(len(item_ids), max_edits + 1)
    lengths = np.diff(items.bounds)[item_ids]
    active = np.arange(len(item_ids))
    costs = np.zeros((len(item_ids), len(band)), np.int64)
    for row in range(lengths.max()):
        positions = (starts[active] + row)[:, None] + band
        in_bounds = (texts.bounds[text_ids[active], None] <= positions) & (
            positions < texts.bounds[text_ids[active] + 1, None]
        )
        item_tokens = items.symbols[items.bounds[item_ids[active]] + row, None]
        next_costs = costs + ~(
            in_bounds & (texts.symbols.take(positions, mode="clip") == item_tokens)
        )
        next_costs[:, :-1] = np.minimum(next_costs[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(next_costs - band, axis=1) + band

        min_costs = costs.min(axis=1)
        is_complete = lengths[active] == row + 1
        distances[active[is_complete]] = min_costs[is_complete]
        active = active[~is_complete & (min_costs <= max_edits)]
        costs = costs[~is_complete & (min_costs <= max_edits)]
        if not len(active):
            break
    return distances


@dataclass
class ItemIndex:
    """A search index holding the items, the maximum edit distance ``allowed`` for each, and their hash tables."""

    items: Sequences
    allowed: np.ndarray
    tables: list[CgkHashTable] = field(default_factory=list)

    def candidates(
        self, texts: Sequences, tables: Iterable[CgkHashTable]
    ) -> Iterator[np.ndarray]:
        """Yield candidate batches as arrays with three rows: item ID, text ID and the item's estimated start position."""
        buffer = np.empty((3, 0), np.int64)
        for text_positions, item_positions in (
            batch for table in tables for batch in table.collisions(texts)
        ):
            item_ids = self.items.holding(item_positions)
            new_candidates = [
                item_ids,
                texts.holding(text_positions),
                text_positions - item_positions + self.items.bounds[item_ids],
            ]
            if (buffer := np.hstack([buffer, new_candidates])).shape[
                1
            ] >= _CANDIDATES_AT_ONCE:
                yield buffer
                buffer = buffer[:, :0]
        yield buffer

    def search(self, texts: Sequences) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each ``(text_id, item_id)`` match within the item's edit limit."""
        matches = {}
        for candidates in self.candidates(texts, self.tables):
            for item_id, text_id, _, distance in self._verified(candidates, texts):
                matches[text_id, item_id] = min(
                    distance, matches.get((text_id, item_id), distance)
                )
        return matches

    def _verified(
        self, candidates: np.ndarray, texts: Sequences
    ) -> Iterator[list[int]]:
        # Bucket start positions by the edit limit and deduplicate, so that nearby candidates are verified once.
        candidates[2] -= candidates[2] % (self.allowed[candidates[0]] + 1)
        candidates = candidates[:, np.lexsort(candidates)]
        candidates = candidates[:, np.diff(candidates, prepend=-1).any(axis=0)]
        for max_edits in np.unique(self.allowed[candidates[0]]).tolist():
            group = candidates[:, self.allowed[candidates[0]] == max_edits]
            batch_size = max(1, _CELLS_AT_ONCE // (3 * max_edits + 1))
            for batch in np.split(
                group, range(batch_size, group.shape[1], batch_size), axis=1
            ):
                distances = _banded_edit_distances(self.items, texts, *batch, max_edits)
                yield from np.vstack([batch, distances])[
                    :, distances <= max_edits
                ].T.tolist()


Trial = tuple[int, np.ndarray]


def _group_indices_and_offsets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within that group, given the sizes of contiguous groups."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(sizes) - sizes)[group_indices],
    )


def _generate_trials(
    index: ItemIndex,
    item_ids: np.ndarray,
    pattern: EditPattern,
    rng: np.random.Generator,
) -> list[Trial]:
    """Pair each item with a copy that has its maximum number of edits and that many random tokens on each side."""
    items = index.items
    edit_counts = index.allowed[item_ids]
    lengths = np.diff(items.bounds)[item_ids]
    trial_ids, offsets = _group_indices_and_offsets(lengths + 2 * edit_counts)
    offsets -= edit_counts[trial_ids]
    item_positions = np.flatnonzero((offsets >= 0) & (offsets < lengths[trial_ids]))
    tokens = rng.choice(items.symbols, len(trial_ids))
    tokens[item_positions] = items.symbols[
        items.bounds[item_ids][trial_ids[item_positions]] + offsets[item_positions]
    ]

    if not pattern.evenly:
        item_positions = item_positions[
            np.lexsort((rng.random(len(item_positions)), trial_ids[item_positions]))
        ]
    edit_trial_ids, edit_indices = _group_indices_and_offsets(edit_counts)
    edit_offsets = (
        edit_indices * lengths[edit_trial_ids] + rng.integers(lengths)[edit_trial_ids]
    ) // edit_counts[edit_trial_ids]
    edit_positions = item_positions[
        (np.cumsum(lengths) - lengths)[edit_trial_ids] + edit_offsets
    ]
    repeats = np.ones(len(tokens), int)
    repeats[edit_positions] = rng.choice(pattern.kinds, len(edit_positions))
    tokens, replace_positions = (
        np.repeat(tokens, repeats),
        (np.cumsum(repeats) - repeats)[edit_positions[repeats[edit_positions] > 0]],
    )
    tokens[replace_positions] = rng.choice(items.symbols, len(replace_positions))
    bounds = np.searchsorted(
        np.repeat(trial_ids, repeats), np.arange(len(item_ids) + 1)
    ).tolist()
    return [
        (item_id, tokens[start:end])
        for item_id, (start, end) in zip(item_ids.tolist(), pairwise(bounds))
    ]


def _find_missed_trials(
    index: ItemIndex, trials: Sequence[Trial], tables: Iterable[CgkHashTable]
) -> list[Trial]:
    """Return the false negatives: trials with no collision with their item at a position that verification accepts."""
    if not trials:
        return []
    expected_ids = np.array([item_id for item_id, _ in trials])
    edited_copies = Sequences.of([tokens for _, tokens in trials])
    is_matched = np.zeros(len(trials), bool)
    for item_ids, trial_ids, starts in index.candidates(edited_copies, tables):
        start_errors = (
            starts - edited_copies.bounds[trial_ids] - index.allowed[item_ids]
        )
        is_matched[
            trial_ids[
                (item_ids == expected_ids[trial_ids])
                & (np.abs(start_errors) <= index.allowed[item_ids])
            ]
        ] = True
    return [trials[i] for i in np.flatnonzero(~is_matched)]


def _build_hash_tables(
    index: ItemIndex,
    item_ids: np.ndarray,
    size: int,
    recall: float,
    rng: np.random.Generator,
) -> list[CgkHashTable]:
    """Build hash tables for one window ``size``, adding tables until held-out trials reach the target ``recall``.

    Edit patterns are validated in order. A new table can only add collisions, so earlier patterns need no recheck.
    """
    items = index.items
    allowed_misses = (1 - recall) * _TRIALS
    spans = zip(
        items.bounds[item_ids].tolist(), (items.bounds[item_ids + 1] - size).tolist()
    )
    starts = np.array(
        [start for first, last in spans for start in (*range(first, last, size), last)]
    )
    tables = [CgkHashTable(items, starts, size, rng)]

    def sample_missed_trials(pattern: EditPattern) -> list[Trial]:
        sampled_ids = rng.choice(item_ids, _TRIALS)
        batches = slices_by_size(
            np.diff(items.bounds)[sampled_ids], _TRIAL_WORDS_AT_ONCE
        )
        return [
            miss
            for batch in batches
            for miss in _find_missed_trials(
                index, _generate_trials(index, sampled_ids[batch], pattern, rng), tables
            )
        ]

    for pattern in EDIT_PATTERNS:
        while len(missed_trials := sample_missed_trials(pattern)) > allowed_misses:
            while len(missed_trials) > _TARGET_MISS_RATIO * allowed_misses:
                if len(tables) == _MAX_TABLES:
                    raise ValueError(
                        f"{_MAX_TABLES} tables do not reach a recall of {recall} with so many edits."
                    )
                tables.append(CgkHashTable(items, starts, size, rng))
                missed_trials = _find_missed_trials(index, missed_trials, tables[-1:])
    return tables


def build_index(
    items: Sequences, edit_share: float, recall: float, seed: int
) -> ItemIndex:
    """Build an index that finds all exact matches and achieves the target ``recall`` for matches at the edit limit.

    An item's edit limit is ``edit_share`` times its length, rounded down. The recall target applies separately to
    each window size and each of the ``EDIT_PATTERNS``.
    """
    rng = np.random.default_rng(seed)
    lengths = np.diff(items.bounds)
    index = ItemIndex(items, np.floor(lengths * edit_share + 1e-9).astype(np.int64))
    for size, next_size in pairwise([*WINDOW_SIZES, np.inf]):
        if len(item_ids := np.flatnonzero((size <= lengths) & (lengths < next_size))):
            index.tables += _build_hash_tables(index, item_ids, size, recall, rng)
    return index
