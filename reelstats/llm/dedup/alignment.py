"""Banded, bit-parallel edit distance (Myers, 1999)."""

from collections.abc import Sequence

_NARROWEST_BAND = 32
_BLOCK_COLUMNS = 512


def within_edit_distance(
    left: Sequence[int], right: Sequence[int], max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Similar sequences exit early with a narrow band. Rejecting a pair requires the full band width.
    """
    band = abs(len(left) - len(right))
    if band > max_distance:
        return False
    while True:
        band = min(4 * band + _NARROWEST_BAND, max_distance)
        if banded_edit_distance(left, right, band) <= max_distance:
            return True
        if band == max_distance:
            return False


def banded_edit_distance(rows: Sequence[int], columns: Sequence[int], band: int) -> int:
    """Return an upper bound on the edit distance, exact if the distance is at most ``band``.

    ``band`` must be at least the length difference. Each column of the distance matrix is encoded
    as its ``top_score`` and bit vectors of its +1 (``v_pos``) and -1 (``v_neg``) vertical deltas.
    Each block of columns is evaluated over a sliding window of rows that covers its band.
    """
    top_score = 0
    v_pos = 0
    v_neg = 0
    first_row = 0
    end_row = 0
    for start in range(0, max(len(columns), 1), _BLOCK_COLUMNS):
        block = columns[start : start + _BLOCK_COLUMNS]
        shift = max(start - band, 0) - first_row
        top_score += (v_pos % (1 << shift)).bit_count() - (
            v_neg % (1 << shift)
        ).bit_count()
        first_row += shift
        overlap_mask = (1 << (end_row - first_row)) - 1
        end_row = min(start + len(block) + band, len(rows))
        window_mask = (1 << (end_row - first_row)) - 1
        v_pos = (v_pos >> shift) | (window_mask ^ overlap_mask)
        v_neg = v_neg >> shift

        match_masks = dict.fromkeys(block, 0)
        for i, symbol in enumerate(rows[first_row:end_row]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << i
        for symbol in block:
            match_or_neg = match_masks[symbol] | v_neg
            diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
            h_pos = ((v_neg | ~(diag_zero | v_pos)) << 1) | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | ~(diag_zero | h_pos)) & window_mask
            v_neg = h_pos & diag_zero & window_mask
        top_score += len(block)
    return top_score + v_pos.bit_count() - v_neg.bit_count()
