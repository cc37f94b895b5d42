"""Build suffix and longest common prefix (LCP) arrays for a text shard, and merge sorted runs."""

import numpy as np

from gaugeworks.llm.arrays import sliding_uint64

_INITIAL_PREFIX_BYTES = 5
_MAX_CHAIN_LENGTH = 256


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a byte array, sorted by at least their first `depth` bytes.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes with
    the same h-byte prefix form a group, ranked by its position in the array. Sorting a group by
    the ranks of the suffixes h bytes later doubles h. Singleton groups are skipped in later rounds.
    """
    n = len(data)
    index_bits = n.bit_length()
    slots = suffixes = np.arange(n)
    suffix_array = np.empty(n, np.int64)
    ranks = np.zeros(n + 1, np.uint32)
    # Include the length to distinguish a zero-padded short suffix from one with real zero bytes.
    keys = sliding_uint64(data)[:n].byteswap() >> 64 - 8 * _INITIAL_PREFIX_BYTES << 3
    keys |= np.minimum(n - suffixes, _INITIAL_PREFIX_BYTES).view(np.uint64)
    prefix_len = _INITIAL_PREFIX_BYTES
    key_bits = 8 * _INITIAL_PREFIX_BYTES + 3
    while len(slots):
        keys, suffixes = _sort_by_key(keys, key_bits, suffixes, index_bits)
        suffix_array[slots] = suffixes
        if prefix_len >= depth:
            break
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        new_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        ranks[suffixes] = new_ranks
        tied_idx = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = new_ranks[tied_idx].view(np.uint64) << index_bits | ranks.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len = 2 * prefix_len
        key_bits = 2 * index_bits
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key. Pairs that fit in one uint64 sort several times faster."""
    if key_bits + value_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]
    packed = keys << value_bits | values.view(np.uint64)
    packed.sort()
    return packed >> value_bits, (packed & (1 << value_bits) - 1).view(np.int64)


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `depth` bytes.

    As in Kasai et al. (2001), suffixes are visited in text order: advancing a suffix and its
    predecessor by one byte preserves all but the first byte of their common prefix. Bytes are only
    compared at the head of each such chain of suffixes, vectorised across all chains.
    """
    n = len(data)
    predecessors = np.full(n, n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    extends_chain = np.zeros(n, bool)
    extends_chain[1:] = (np.diff(predecessors) == 1) & (
        data == data.take(predecessors, mode="clip")
    )[:-1]
    extends_chain[::_MAX_CHAIN_LENGTH] = False
    heads = np.flatnonzero(~extends_chain)
    lengths = np.diff(heads, append=n)
    head_predecessors = predecessors[heads]
    limits = np.minimum(depth + lengths - 1, n - np.maximum(heads, head_predecessors))
    head_lcps = _match_lengths(sliding_uint64(data), heads, head_predecessors, limits)
    return np.minimum(np.repeat(heads + head_lcps, lengths) - np.arange(n), depth)[
        suffix_array
    ]


def _match_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, capped at its limit."""
    lengths = np.zeros(len(left), np.int64)
    active_idx, offset = np.flatnonzero(limits > 0), 0
    while len(active_idx):
        diff_bits = words[left[active_idx] + offset] ^ words[right[active_idx] + offset]
        trailing_zeros = np.bitwise_count((diff_bits - 1) & ~diff_bits)
        lengths[active_idx] = offset + (trailing_zeros >> 3).astype(np.int64)
        offset += 8
        active_idx = active_idx[(diff_bits == 0) & (limits[active_idx] > offset)]
    return np.minimum(lengths, limits)


def merge_sorted_runs(strings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices that merge the sorted runs of `strings` delimited by `bounds`.

    Runs are merged pairwise, using binary search to find each string's insertion point.
    """
    if len(bounds) <= 2:
        return np.arange(bounds[0], bounds[-1])
    middle = len(bounds) // 2
    left = merge_sorted_runs(strings, bounds[: middle + 1])
    right = merge_sorted_runs(strings, bounds[middle:])
    return np.insert(
        left, np.searchsorted(strings[left], strings[right], "right"), right
    )
