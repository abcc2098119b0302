"""Top-k retrieval over one segment's posting lists using range-maximum queries.

Each list has a sparse table that finds the highest-impact posting in any range with two lookups (Bender and
Farach-Colton, 2000). For an interval of documents, the weighted sum of those maxima is an upper bound on every
document's score. The intervals with the highest bounds are split at their highest-impact document (the pivot),
which is then scored. An interval is pruned once its bound is below the k-th best score.
"""

import numpy as np

from clonetally.llm.words import lengths_to_offsets

# A posting is packed into one integer: the impact in the high bits and the document id in this many low bits.
DOCUMENT_BITS = 24
# Each step splits the top half of the active intervals. These limits keep NumPy batches efficient and memory bounded.
MIN_SPLITS = 32
MAX_LOOKUPS = 2**17


class SparseTables:
    """Sparse tables for lists concatenated in ``values`` in descending order of length.

    Level j holds the maxima of windows of size 2**j. It covers only lists at least that long, which form a prefix.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        levels = [values]
        while n_covered := lengths[lengths >= 2 ** len(levels)].sum():
            half_window = 2 ** (len(levels) - 1)
            prev_level = levels[-1][: n_covered - half_window + 1]
            levels.append(
                np.maximum(prev_level[:-half_window], prev_level[half_window:])
            )
        self._cells = np.concatenate(levels)
        self._level_starts = lengths_to_offsets([len(level) for level in levels])

    def maxima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range [start, end) within a single list, or 0 for an empty range."""
        result = np.zeros(starts.shape, np.int64)
        non_empty = ends > starts
        starts, ends = starts[non_empty], ends[non_empty]
        level = np.frexp(ends - starts)[1] - 1
        offset = self._level_starts[level]
        result[non_empty] = np.maximum(
            self._cells[offset + starts], self._cells[offset + ends - (1 << level)]
        )
        return result


class PostingLists:
    """Concatenated posting lists, longest first. Each holds ascending segment-local document ids and their impacts."""

    def __init__(self, lengths: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self._impacts = np.append(impacts, 0)
        keys = np.repeat(np.arange(len(lengths)) << DOCUMENT_BITS, lengths) | documents
        self._keys = np.append(keys, len(lengths) << DOCUMENT_BITS)
        self._tables = SparseTables(impacts << DOCUMENT_BITS | documents, lengths)
        self.documents_scored = 0

    def _bounded(
        self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's score upper bound and highest-impact document, given its range in each list."""
        max_postings = self._tables.maxima(starts, ends)
        bounds = (max_postings >> DOCUMENT_BITS) * weights[:, None]
        return (
            bounds.sum(axis=0),
            max_postings[bounds.argmax(axis=0), np.arange(max_postings.shape[1])]
            % 2**DOCUMENT_BITS,
        )

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents that reach ``min_score``, which must be positive, and their scores.

        A score is the weighted sum of a document's impacts across ``list_ids``. Ties go to the lower document id.
        """
        (documents, scores), base_keys = (
            np.empty((2, 0), np.int64),
            list_ids[:, None] << DOCUMENT_BITS,
        )

        def find_offsets(doc_ids: np.ndarray) -> np.ndarray:
            return np.searchsorted(self._keys, base_keys + doc_ids)

        # Each column is one interval: start document, end document (exclusive), score upper bound and pivot.
        full_range = np.array([[0], [2**DOCUMENT_BITS]])
        pending = np.vstack(
            [full_range, *self._bounded(*map(find_offsets, full_range), weights)]
        )
        while n_active := np.count_nonzero(pending[2] >= min_score):
            by_bound = np.argsort(-pending[2])[:n_active]
            n_split = min(
                max(n_active // 2, MIN_SPLITS), MAX_LOOKUPS // len(list_ids) + 1
            )
            to_split = pending[:, by_bound[:n_split]]
            pending = pending[:, by_bound[n_split:]]
            starts, ends, _, pivots = to_split[:, np.argsort(to_split[0])]

            pivot_offsets = find_offsets(pivots)
            has_term = self._keys[pivot_offsets] == base_keys + pivots
            documents = np.append(documents, pivots)
            scores = np.append(
                scores, weights @ (self._impacts[pivot_offsets] * has_term)
            )
            self.documents_scored += len(pivots)
            if len(scores) >= k:
                min_score = max(min_score, np.partition(scores, -k)[-k])
            documents = documents[scores >= min_score]
            scores = scores[scores >= min_score]

            ranges = np.hstack(
                [find_offsets(starts), pivot_offsets + has_term]
            ), np.hstack([pivot_offsets, find_offsets(ends)])
            subintervals = (
                np.append(starts, pivots + 1),
                np.append(pivots, ends),
                *self._bounded(*ranges, weights),
            )
            pending = np.hstack([pending, subintervals])
        order = np.lexsort((documents, -scores))[:k]
        return documents[order], scores[order]
