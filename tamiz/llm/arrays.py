"""NumPy helpers for ragged arrays, stored as one flat array plus the lengths of its segments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, window_offsets: range | list[int]) -> np.ndarray:
    """For each sliding window, combine the hashes at the ascending `window_offsets` into a single hash."""
    num_windows = max(len(hashes) - window_offsets[-1], 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in window_offsets:
        combined += hashes[offset : offset + num_windows]
        combined *= GOLDEN_RATIO_64
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from the previous one in any key."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    return np.append(np.flatnonzero(changes(*keys)), len(keys[0]))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True values, split at segment boundaries."""
    is_boundary = np.append(changes(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]


def batch_slices(offsets: np.ndarray, max_length: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totaling at most `max_length`; an oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's connected component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices[: len(src)], node_indices[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]
