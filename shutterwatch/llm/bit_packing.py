"""Fixed-width bit packing. A block of 64 ids at n bits each occupies exactly n 64-bit words."""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 64


def required_bit_width(max_id: int) -> int:
    """Return the minimum bit width needed to store ids up to and including ``max_id``."""
    return max(1, max_id.bit_length())


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into blocks using ``bit_width`` bits per id."""
    if not 1 <= bit_width <= 32 or int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"The ids cannot be packed into {bit_width} bits")
    slots = (
        np.pad(ids, (0, -len(ids) % BLOCK_IDS))
        .reshape(-1, BLOCK_IDS)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, slots.shape[1]), "<u8")
    for slot, values in enumerate(slots):
        word_idx, shift = divmod(slot * bit_width, 64)
        words[word_idx] |= values << np.uint64(shift)
        if shift + bit_width > 64:
            words[word_idx + 1] |= values >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack_ids(blocks: bytes, bit_width: int) -> np.ndarray:
    """Unpack all ids from complete blocks, including any padding in the last block."""
    words = np.frombuffer(blocks, "<u8").reshape(-1, bit_width).T.copy()
    slots = np.empty((BLOCK_IDS, words.shape[1]), np.uint32)
    for slot in range(BLOCK_IDS):
        word_idx, shift = divmod(slot * bit_width, 64)
        values = words[word_idx] >> np.uint64(shift)
        if shift + bit_width > 64:
            values |= words[word_idx + 1] << np.uint64(64 - shift)
        slots[slot] = values & np.uint64((1 << bit_width) - 1)
    return slots.T.ravel()
