"""Words of a batch of texts as numbers, so work per word is done once per distinct word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together up to about so many bytes.
PART_BYTES = 6 << 20


def parts(batches: Iterable[pa.RecordBatch], column: int, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the texts in ``column`` pass another ``size`` bytes."""
    for batch in batches:
        filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """``codes[offsets[i]:offsets[i + 1]]`` are the words of text i, as places in ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum over its words of ``values[code]``."""
        owner = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        return np.bincount(owner, values[self.codes], len(self.offsets) - 1)


def split_words(texts: pa.Array) -> Words:
    """Words of each text, split at ASCII white space; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    filled = pc.not_equal(encoded.dictionary, "").to_numpy(zero_copy_only=False)
    real = filled[codes] if len(codes) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(real)])
    return Words(before[offsets - offsets[0]], (np.cumsum(filled) - 1)[codes[real]], encoded.dictionary.filter(pa.array(filled)))


def letter_words(texts: pa.Array) -> Words:
    """Lower-cased runs of letters and their marks, such as vowel signs, of each text, however long."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " "))
