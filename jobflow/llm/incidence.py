"""Build rows of the document-by-shingle incidence matrix and multiply blocks of them within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobflow.llm.batches import lengths_to_offsets, slice_by_cost, concat_ranges

# 2 ** 64 divided by the golden ratio, the usual multiplier for hashing one machine word.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Use dense multiplication for columns that contribute to at least 1 / _DENSE_THRESHOLD of the product's cells.
_DENSE_THRESHOLD = 512
_DENSE_COLUMNS, _SPARSE_CELLS = 2048, 2**20


def build_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after lowercasing ASCII letters.

    A text with fewer than ``words`` words produces a single shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    n_words = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(n_words + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    n_shingles = np.maximum(n_words - words + 1, np.minimum(n_words, 1))
    hashes = hashes.view(np.int64)
    return [
        _sorted_unique(hashes[start : start + n])
        for start, n in zip(starts.tolist(), n_shingles.tolist())
    ]


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in ``left`` and ``right``."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    left_rows = pc.list_parent_indices(left).to_numpy()
    right_rows = pc.list_parent_indices(right).to_numpy()
    left_columns, right_columns = np.split(encoded.indices.to_numpy(), [len(left_rows)])
    right_counts = np.bincount(right_columns, minlength=len(encoded.dictionary))
    pair_counts = (
        np.bincount(left_columns, minlength=len(encoded.dictionary)) * right_counts
    )
    product = np.zeros((len(left), len(right)), np.int64)

    is_dense = pair_counts * _DENSE_THRESHOLD >= product.size
    dense_index = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = np.count_nonzero(is_dense)
    step = _DENSE_COLUMNS * max(1024 // max(product.shape), 1)
    for start in range(0, n_dense, step):
        width = min(step, n_dense - start)
        left_panel = _build_dense_panel(
            left_rows, dense_index[left_columns] - start, len(left), width
        )
        right_panel = _build_dense_panel(
            right_rows, dense_index[right_columns] - start, len(right), width
        )
        product += (left_panel @ right_panel.T).astype(np.int64)

    is_sparse = ~is_dense & (pair_counts > 0)
    if is_sparse.any():
        left_mask = is_sparse[left_columns]
        right_mask = is_sparse[right_columns]
        rows = left_rows[left_mask]
        columns = left_columns[left_mask]
        rows_by_column = right_rows[right_mask][np.argsort(right_columns[right_mask])]
        starts = lengths_to_offsets(right_counts * is_sparse)[columns]
        counts = right_counts[columns]
        for batch in slice_by_cost(counts, _SPARSE_CELLS):
            flat_indices = (
                np.repeat(rows[batch] * len(right), counts[batch])
                + rows_by_column[concat_ranges(starts[batch], counts[batch])]
            )
            product += np.bincount(flat_indices, minlength=product.size).reshape(
                product.shape
            )
    return product


def label_components(left: np.ndarray, right: np.ndarray, n_rows: int) -> np.ndarray:
    """Label each row with the smallest row index in its connected component, given edges ``(left[i], right[i])``."""
    labels = np.arange(n_rows)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Build a dense matrix with a 1 at each (row, column) entry, skipping out-of-range columns."""
    in_bounds = (columns >= 0) & (columns < width)
    panel = np.zeros((height, width), np.float32)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel
