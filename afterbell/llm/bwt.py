"""Suffix arrays, and capped longest common prefix (LCP) arrays computed from a Burrows-Wheeler transform (BWT).

The text is treated as cyclic, so it needs no sentinel and may contain any symbol. Symbols are unsigned integers of
up to 32 bits: bytes or word ids.
"""

import numpy as np

from afterbell.llm.batches import expand_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty text, sorted by at least their first ``depth`` symbols.

    Each pass packs the ranks of as many consecutive segments as fit into a 64-bit key. A pass only has to break ties
    from the previous one, so it starts from that order and uses a stable sort, which is fast on nearly sorted keys.
    """
    size, symbol_bytes = len(text), text.itemsize
    wrapped = np.resize(text, size + 7).astype(f">u{symbol_bytes}")
    keys = np.ndarray(size, ">u8", wrapped, strides=(symbol_bytes,)).astype(np.uint64)
    prefix_len = 8 // symbol_bytes
    order = np.argsort(keys)
    ranks = np.zeros(size, np.uint64)
    while prefix_len < depth:
        keys = keys[order]
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(
            keys[1:] != keys[:-1], dtype=np.uint64
        )
        rank_bits = max(int(ranks[order[-1]]).bit_length(), 1)
        keys = ranks.copy()
        for segment in range(1, 64 // rank_bits):
            keys = keys << np.uint64(rank_bits) | np.roll(ranks, -segment * prefix_len)
        prefix_len *= 64 // rank_bits
        order = order[np.argsort(keys[order], kind="stable")]
    return order


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). Suffixes that share a prefix
    form an interval. Extending all intervals of one prefix length backwards by a symbol gives those of the next
    length. When a new interval ends at an unvisited position, the LCP there is the previous length, and only those
    intervals need to be extended again. LCP values are therefore found in increasing order, so the search can stop
    at ``max_lcp``.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for length in range(max_lcp):
        if not len(starts):
            break
        interval_ids, positions = expand_ranges(starts, stops - starts)
        symbols = bwt[positions]
        # Positions are ascending, so a stable sort on the prepended symbol alone orders the extended suffixes.
        symbol_order = np.argsort(symbols, kind="stable")
        prefix_keys = (interval_ids << 32 | symbols)[symbol_order]
        run_ends = np.flatnonzero(np.append(prefix_keys[1:] != prefix_keys[:-1], True))
        stops = lf_mapping[positions[symbol_order[run_ends]]] + 1
        unvisited = lcp[stops] == max_lcp
        starts = (stops - np.diff(run_ends, prepend=-1))[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp[:size]
