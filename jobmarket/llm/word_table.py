"""Values of words, computed once per distinct word and kept in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# str.split() also splits at the separators \x1c to \x1f, which are no Unicode white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
UNICODE_WORD = re.compile(
    "[^\t-\r \x85\xa0  -     　]+")


def unicode_words(text: str) -> list[str]:
    """The parts of a text between Unicode white space."""
    return UNICODE_WORD.findall(text) if SEPARATORS.search(text) else text.split()


class WordTable(dict):
    """Word to value. ``fill`` maps a set of new words to (word, value) pairs.

    Beyond ``limit`` words the table starts anew: words met again are computed again, so the
    limit bounds memory and never changes a result.
    """

    def __init__(self, fill: Callable[[set[str]], Iterable[tuple]], limit: int = 800_000):
        super().__init__()
        self.fill, self.limit = fill, limit

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The words of each text; afterwards the table holds a value for each of them."""
        parts = [unicode_words(text or "") for text in texts]
        known = set().union(*parts)
        if len(self) + len(known) > self.limit:
            self.clear()
        self.update(self.fill(known.difference(self)))
        return parts
