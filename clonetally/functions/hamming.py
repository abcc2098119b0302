"""Hamming-distance neighbour search within small, ranked blocks of equal-length strings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clonetally.functions.letters import to_char_matrix, text_lengths


def find_first_neighbour_batch(blocks: pa.Array, max_distance: int) -> pa.Array:
    """For each string, return the index of the first string in its block within ``max_distance``, possibly itself."""
    strings = pc.list_flatten(blocks)
    block_sizes = pc.list_value_length(blocks).to_numpy()
    offsets = np.append(0, np.cumsum(block_sizes))
    index_in_block = np.arange(len(strings)) - np.repeat(offsets[:-1], block_sizes)
    lengths = text_lengths(strings)
    neighbour_indices = np.zeros(len(strings), np.int32)
    for length in np.unique(lengths[lengths > max_distance]):
        indices = np.flatnonzero(lengths == length)
        char_matrix = to_char_matrix(strings.take(indices), length)
        pending = np.arange(len(indices))
        candidates = pending - index_in_block[indices]
        while len(pending):
            exceeds_distance = (char_matrix[pending] != char_matrix[candidates]).sum(
                axis=1
            ) > max_distance
            pending = pending[exceeds_distance]
            candidates = candidates[exceeds_distance] + 1
            neighbour_indices[indices[pending]] += 1
    return pa.ListArray.from_arrays(offsets, neighbour_indices)


def find_first_neighbour(block: Column | str, max_distance: int) -> Column:
    """Apply ``find_first_neighbour_batch`` to an ``array<string>`` column."""

    @F.arrow_udf("array<int>")
    def first_neighbour_udf(blocks: pa.Array) -> pa.Array:
        return find_first_neighbour_batch(blocks, max_distance)

    return first_neighbour_udf(block)
