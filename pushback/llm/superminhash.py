"""Vectorized SuperMinHash signatures (Ertl, arXiv:1706.05698) for batches of sets.

Each element draws its own random permutation of the signature slots and generates the candidate value `j + u` for the
slot at rank `j`, with `u` uniform in [0, 1). Each slot keeps its minimum candidate. As with MinHash, the probability
that two sets agree in a slot equals their Jaccard similarity. However, an element that is the minimum in one slot is
less likely to be the minimum in others, which lowers the variance.
"""

import numpy as np

from pushback.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

# A candidate is packed into one integer: the rank, then this many bits for `u`. The other random bits select the slot.
_FRACTION_BITS = 36
_EMPTY_SLOT = np.uint64(2**64 - 1)


def draw_slot_candidates(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's candidate value at `rank` and its Fisher-Yates swap index in `[rank, n_slots)`."""
    random_bits = mix64(elements, rank)
    candidates = random_bits & np.uint64(2**_FRACTION_BITS - 1) | np.uint64(
        rank << _FRACTION_BITS
    )
    swap_offsets = (random_bits >> _FRACTION_BITS) * np.uint64(
        n_slots - rank
    ) >> 64 - _FRACTION_BITS
    return candidates, rank + swap_offsets.view(np.int64)


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of `n_slots` values per set. `elements` holds the concatenated element hashes of all sets.

    Candidates are generated one rank at a time. A set stops early once all its slots are filled, because later ranks
    only yield larger values. A large set therefore needs one draw per element, and only small sets build permutations.
    """
    signatures = np.full((len(sizes), n_slots), _EMPTY_SLOT)
    set_ids = parent_indices(sizes)
    candidates, slots = draw_slot_candidates(elements, 0, n_slots)
    np.minimum.at(signatures.ravel(), set_ids * n_slots + slots, candidates)

    is_incomplete = (signatures == _EMPTY_SLOT).any(axis=1) & (sizes > 0)
    active = np.flatnonzero(is_incomplete[set_ids])
    elements = elements[active]
    set_ids = set_ids[active]
    slots = slots[active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
    )
    offsets = np.arange(len(active)) * n_slots
    permutations[offsets + slots] = 0
    for rank in range(1, n_slots):
        if not len(elements):
            break
        candidates, swap_indices = draw_slot_candidates(elements, rank, n_slots)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        np.minimum.at(signatures.ravel(), set_ids * n_slots + slots, candidates)
        is_incomplete[is_incomplete] = (signatures[is_incomplete] == _EMPTY_SLOT).any(
            axis=1
        )
        active = is_incomplete[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        offsets = offsets[active]
    return signatures


def band_buckets(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of `band_rows` slots, together with its band index, to a signed 64-bit LSH bucket."""
    buckets = (
        np.arange(signatures.shape[1] // band_rows, dtype=np.uint64) * GOLDEN_GAMMA
    )
    for row in range(band_rows):
        buckets = mix64(buckets + signatures[:, row::band_rows])
    return buckets.view(np.int64)
