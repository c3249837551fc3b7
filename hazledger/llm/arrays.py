"""Arrow and NumPy helpers for processing a partition within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Intermediate arrays take about 20x as much memory.
CHUNK_BYTES = 4 * 2**20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so `column` holds at most `max_size` bytes or list elements. An oversized row is yielded alone."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
                start + 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Convert narrow rows to record batches. Keys not in `schema` are ignored, and missing keys become null."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of `lists` into its flattened values."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_codes(codes: pa.ListArray, dictionary: pa.ListArray) -> pa.ListArray:
    """Replace each code in the lists with all elements of `dictionary[code]`."""
    decoded = dictionary.take(codes.flatten())
    return build_list_array(
        get_list_offsets(decoded)[get_list_offsets(codes)], decoded.flatten()
    )


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode the list values, returning the lists of codes and the dictionary."""
    encoded = lists.flatten().dictionary_encode()
    return (
        build_list_array(get_list_offsets(lists), encoded.indices),
        encoded.dictionary,
    )


def filter_lists(lists: pa.ListArray, mask: pa.BooleanArray) -> pa.ListArray:
    """Filter the elements of each list using a boolean mask over the flattened values."""
    return build_list_array(
        lengths_to_offsets(mask.to_numpy(zero_copy_only=False))[
            get_list_offsets(lists)
        ],
        lists.flatten().filter(mask),
    )


def count_codes(codes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct code per list, returning (list indices, codes, counts) sorted by list index and code."""
    pairs = pc.list_parent_indices(codes).to_numpy() << 32 | codes.flatten().to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the concatenated bytes. The strings must be non-null."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def buffers_to_strings(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.StringArray:
    """Build a string array from offsets and bytes. This is the inverse of `strings_to_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every single space between words. Concatenating the parts restores the text."""
    offsets, data = strings_to_buffers(texts)
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    is_single_space = (
        (data[spaces - 1] > 0x20)
        & (data[spaces + 1] > 0x20)
        & ~np.isin(data[spaces + 1], UNICODE_SPACE_LEAD_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[is_single_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_list_array(
        np.searchsorted(boundaries, offsets), buffers_to_strings(boundaries, data)
    )
