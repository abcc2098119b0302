"""Boolean and bit-packed masks of the positions where a batch of reads matches a flank base."""

from functools import reduce
from operator import or_

import numpy as np

from clonetally.functions.dna import BASES, COMPLEMENTS

# IUPAC ambiguity codes and the bases they represent. N matches any character.
AMBIGUITY_CODES = {
    "R": "AG",
    "Y": "CT",
    "S": "CG",
    "W": "AT",
    "K": "GT",
    "M": "AC",
    "B": "CGT",
    "D": "AGT",
    "H": "ACT",
    "V": "ACG",
}


def match_flank_base(
    read_bases: np.ndarray, flank_base: str, complemented: bool
) -> np.ndarray:
    """Return a boolean mask of the read positions that match ``flank_base``."""
    if flank_base == "N":
        return np.ones(read_bases.shape, bool)
    accepted_bases = AMBIGUITY_CODES.get(flank_base, flank_base)
    if complemented:
        accepted_bases = accepted_bases.translate(str.maketrans(BASES, COMPLEMENTS))
    return reduce(or_, (read_bases == ord(base) for base in accepted_bases))


def pack(mask: np.ndarray, padding: int = 0) -> np.ndarray:
    """Bit-pack a (positions, reads) mask into a (positions, words) uint64 array, prepending ``padding`` zero rows."""
    n_positions, n_reads = mask.shape
    packed = np.zeros((padding + n_positions, -(-n_reads // 64) * 8), np.uint8)
    packed[padding:, : -(-n_reads // 8)] = np.packbits(mask, axis=1)
    return packed.view(np.uint64)
