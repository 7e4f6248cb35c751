"""One-permutation MinHash sketches with optimal densification, for batches of sets."""

from __future__ import annotations

import numpy as np

from placeflow.llm.wordbytes import mix


def sketches(doc: np.ndarray, value: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """Sketch matrix (rows x bins, uint32) of the sets given as (doc, value), sorted by both.

    One hash per element places it in a bin by its leading bits; a bin keeps its
    smallest element.  An empty bin borrows from a bin drawn by a hash of its own
    number and the attempt, the same for every set, until it meets a filled one.
    Rows without elements stay all zero.
    """
    place = ((value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    slot = doc * bins + place
    first = np.ones(len(slot), dtype=bool)
    first[1:] = slot[1:] != slot[:-1]
    flat = np.zeros(rows * bins, dtype=np.uint32)
    filled = np.zeros(rows * bins, dtype=bool)
    flat[slot[first]] = mix(value[first]).astype(np.uint32)
    filled[slot[first]] = True
    has_any = np.zeros(rows, dtype=bool)
    has_any[doc] = True
    empty = np.flatnonzero(~filled & np.repeat(has_any, bins))
    attempt = 0
    while len(empty):
        attempt += 1
        donor_of = (mix(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins))
                    % np.uint64(bins)).astype(np.int64)
        row, own = np.divmod(empty, bins)
        donor = row * bins + donor_of[own]
        found = filled[donor]
        flat[empty[found]] = flat[donor[found]]
        empty = empty[~found]
    return flat.reshape(rows, bins)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One uint64 key per row and band over that band's share of the bins."""
    rows, bins = sketch.shape
    parts = sketch.reshape(rows, bands, bins // bands).astype(np.uint64)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (rows, 1))
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return keys
