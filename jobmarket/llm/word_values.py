"""Values of words, computed once per distinct word and put together per text by Arrow."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_WORDS = 50_000  # words that are Python objects at once
ENTRY_BYTES = 100  # of a dictionary, besides word and value


class ValueTable:
    """Word to value, as bytes. ``fill`` maps a set of new words to (word, value) pairs.

    Once the table holds ``limit`` bytes, words that are not met again before the next ``limit``
    bytes are forgotten and computed anew when they return. So the limit bounds memory, whatever
    the texts, and never changes a result.
    """

    def __init__(self, fill: Callable[[set[str]], Iterable[tuple[str, bytes]]], limit: int = 30 << 20):
        self.fill, self.limit = fill, limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def values(self, words: list[str]) -> list[bytes]:
        """The value of each of some distinct words."""
        recent = self.recent
        result = list(map(recent.get, words))
        places = [place for place, value in enumerate(result) if value is None]
        if places:
            missing = [words[place] for place in places]
            known = list(map(self.older.get, missing))
            found = dict(self.fill({w for w, value in zip(missing, known) if value is None}))
            found.update((w, value) for w, value in zip(missing, known) if value is not None)
            for place, word in zip(places, missing):
                result[place] = found[word]
            recent.update(found)
            self.size += ENTRY_BYTES * len(found) + sum(map(sys.getsizeof, found)) + sum(
                map(sys.getsizeof, found.values()))
            if self.size > self.limit:
                self.recent, self.older, self.size = {}, recent, 0
        return result

    def joined(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """The values of the words of all texts, one after the other, and the offsets at which
        the texts begin and end. Words are parted by ASCII white space; NULL has none.

        Only distinct words become Python objects, and only some of them at once, so a text
        of any size and variety fits.
        """
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        known = [pa.array(self.values(coded.dictionary.slice(start, SLICE_WORDS).to_numpy(
                     zero_copy_only=False).tolist()), pa.large_binary())
                 for start in range(0, len(coded.dictionary), SLICE_WORDS)]
        if not known:
            return b"", np.zeros(len(texts) + 1, np.int64)
        values = pa.concat_arrays(known).take(coded.indices)
        ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:][:len(values) + 1]
        at = lists.offsets.to_numpy()
        return values.buffers()[2] or b"", ends[at - at[0]]


def strings_by_number(strings: pa.Array, numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each run of numbers between two offsets, their strings joined by one space.
    ``strings`` has each string with a space in front."""
    taken = strings.take(pa.array(numbers))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:][:len(taken) + 1]
    joined = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(ends[offsets].tobytes()), taken.buffers()[2]])
    return pc.utf8_slice_codeunits(joined, 1).cast(pa.string())
