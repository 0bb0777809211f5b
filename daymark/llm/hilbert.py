"""The Hilbert curve in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004)."""

from collections.abc import Sequence


def hilbert_key(cell: Sequence[int], bits: int) -> int:
    """Return a cell's Hilbert index in a grid of side ``2 ** bits``. Consecutive keys map to adjacent cells."""
    coords = list(cell)
    gray_code = 0
    for level in reversed(range(bits)):
        level_mask = 1 << level
        lower_mask = level_mask - 1
        # Extract the sub-cube at this level, then reflect and rotate the lower bits into its coordinate frame.
        for dim, coord in enumerate(coords):
            gray_code = gray_code << 1 | coord >> level & 1
            if coord & level_mask:
                coords[0] ^= lower_mask
            else:
                swap_mask = (coords[0] ^ coord) & lower_mask
                coords[0] ^= swap_mask
                coords[dim] ^= swap_mask
    key, shift = gray_code, 1
    while key >> shift:
        key ^= key >> shift
        shift *= 2
    return key
