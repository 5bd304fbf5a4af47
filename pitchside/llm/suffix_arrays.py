"""Per-shard text routines: suffix array construction, longest common prefix (LCP) arrays and merging of sorted runs.

Suffixes are compared only on their first ``depth`` bytes, called their *window*. This is enough to detect repeated
substrings of ``depth`` bytes, and avoids the extra passes needed to fully sort duplicates of long documents.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = 2**_POSITION_BITS - 1
_FIRST_PASS_BYTES = 5
# Block size for Kasai's algorithm: each block is scanned sequentially, vectorized across all blocks of the text.
_LANE = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_length(depth: int) -> int:
    return max(1, depth // 3)


class Text:
    """A zero-padded byte buffer that exposes the byte, the 64-bit word and the window at every position."""

    def __init__(self, data: bytes, depth: int) -> None:
        self.size, self.depth = len(data), depth
        self.bytes = np.frombuffer(data + bytes(depth + 16), np.uint8)
        self.octets = np.ndarray(
            len(self.bytes) - 7, "<u8", self.bytes, strides=(1,)
        ).copy()
        self.windows = sliding_window_view(self.bytes, depth)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the LCP lengths of the windows at ``left`` and ``right``, given that ``known_lcp`` bytes match."""
        diff_bits = self.octets[left + known_lcp] ^ self.octets[right + known_lcp]
        lcp = known_lcp + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.int64)
        unresolved = np.flatnonzero((diff_bits == 0) & (lcp < self.depth))
        mismatches = self.windows[left[unresolved]] != self.windows[right[unresolved]]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[unresolved] = np.where(first_mismatch > 0, first_mismatch, self.depth)
        return np.minimum(lcp, self.depth)

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` bytes in the text."""
        covered = min(length, 8)
        hashes = (
            self.octets[: self.size - covered + 1] << np.uint64(64 - 8 * covered)
        ) * _HASH_MULTIPLIER
        while covered < length:
            step = min(covered, length - covered)
            head = hashes[:-step]
            hashes = (
                (head ^ (head >> np.uint64(29))) + hashes[step:]
            ) * _HASH_MULTIPLIER
            covered = covered + step
        return hashes.view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimizer (the smallest hash of its ``anchor_length``-byte n-grams) and its position.

        Equal windows have equal anchors at equal offsets, and adjacent windows usually share an anchor.
        """
        length = covered = anchor_length(self.depth)
        hashes = self.gram_hashes(length)
        minimizers = hashes & ~MAX_BYTES | np.arange(len(hashes))
        while covered < self.depth:
            step = min(covered - length + 1, self.depth - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        minimizers &= MAX_BYTES
        return hashes[minimizers], minimizers


def build_suffix_array(text: Text) -> np.ndarray:
    """Sort all positions by their windows, breaking ties by position (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes with an equal prefix so far form a group, ranked by its first slot. Each pass sorts
    within groups by the rank of the suffix that follows that prefix, doubling the sorted length. Singleton groups are
    skipped in later passes.
    """
    if text.size > MAX_BYTES:
        raise ValueError(f"A shard may hold {MAX_BYTES} bytes, not {text.size}.")
    suffix_array = np.empty(text.size, np.int64)
    rank = np.zeros(text.size + text.depth, np.int64)
    slots = np.arange(text.size)
    sorted_bytes = min(_FIRST_PASS_BYTES, text.depth)
    keys = (
        text.octets[: text.size].byteswap() >> np.uint64(64 - 8 * sorted_bytes)
    ).view(np.int64) << _POSITION_BITS | slots
    while len(slots):
        keys.sort()
        suffix_array[slots] = suffixes = keys & MAX_BYTES
        if sorted_bytes == text.depth:
            break
        keys >>= _POSITION_BITS
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = group = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(sorted_bytes, text.depth - sorted_bytes)
        keys = (
            group[unsorted] << _POSITION_BITS | rank[step:][suffixes]
        ) << _POSITION_BITS | suffixes
        sorted_bytes += step
    return suffix_array


def build_lcp_array(text: Text, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each window in the suffix array with its predecessor (Kasai et al., 2001).

    In text order, the LCP decreases by at most one per position, so each comparison resumes from that bound. After a
    full-window match, the bound holds only if the predecessor also advances by one position.
    """
    predecessors = np.full(text.size, text.size)
    lengths = np.empty(text.size, np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = last_predecessor = np.zeros(-(-text.size // _LANE), np.int64)
    for offset in range(_LANE):
        positions = np.arange(offset, text.size, _LANE)
        predecessor = predecessors[offset::_LANE].copy()
        lcp = lcp[: len(positions)]
        last_predecessor = last_predecessor[: len(positions)]
        can_resume = (lcp > 0) & (
            (lcp < text.depth) | (predecessor == last_predecessor + 1)
        )
        lcp = text.common_prefix(positions, predecessor, (lcp - 1) * can_resume)
        last_predecessor = predecessor
        lengths[offset::_LANE] = lcp
    lengths[suffix_array[:1]] = 0
    return lengths[suffix_array]


def _binary_search(
    text: Text,
    targets: np.ndarray,
    windows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return a mask of the ``targets`` found in ``windows[low:high]``, moving each ``low`` to its insertion point."""
    found = np.zeros(len(targets), bool)
    active = np.arange(len(targets))
    while len(active := active[(low[active] < high[active]) & ~found[active]]):
        middle = (low[active] + high[active]) // 2
        target, pivot = targets[active], windows[middle]
        lcp = text.common_prefix(target, pivot)
        found[active] = is_equal = lcp == text.depth
        is_greater = text.bytes[target + lcp] > text.bytes[pivot + lcp]
        low[active] = np.where(
            is_equal, middle, np.where(is_greater, middle + 1, low[active])
        )
        high[active] = np.where(is_greater, high[active], middle)
    return found


def merge_runs(
    text: Text, windows: np.ndarray, group: np.ndarray, run: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in another run of the same group.

    ``windows`` holds sorted runs of distinct windows, ordered by ``group`` and then by ``run``, which is zero-based
    within each group. Each odd run is merged into the preceding run by binary search until one run per group remains.
    """
    is_repeated = np.zeros(text.size, bool)
    while len(odd := np.flatnonzero(run & 1)):
        run_key = group << 32 | run
        low = np.searchsorted(run_key, run_key[odd] - 1)
        high = np.searchsorted(run_key, run_key[odd])
        found = _binary_search(text, windows[odd], windows, low, high)
        is_repeated[windows[odd[found]]] = is_repeated[windows[low[found]]] = True

        even = np.flatnonzero(run & 1 == 0)
        sort_keys = np.concatenate((2 * even + 1, 2 * low[~found]))
        merged = np.concatenate((even, odd[~found]))[
            np.argsort(sort_keys, kind="stable")
        ]
        merged = merged[np.bincount(group, run > 1)[group[merged]] > 0]
        windows = windows[merged]
        group = group[merged]
        run = run[merged] >> 1
    return is_repeated
