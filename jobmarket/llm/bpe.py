"""BPE tokenization with a deterministic automaton compiled from the merge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks
from jobmarket.llm.word_parts import PartTable, WordParts
from jobmarket.llm.word_values import ValueTable, strings_by_number

START = -1
MOST_ARCS = 300_000  # looked up and kept
ID_BYTES = np.dtype("<u4")


class MergeAutomaton:
    """Accepts exactly the token sequences that applying the merges in order can leave.

    Arcs carry tokens, and where an arc leads depends on its token alone, so the last token
    read names the state. At first every base symbol may follow every other. Merge number i of
    (u, v) into w adds one gadget: the state after u becomes a copy of itself without the arc v,
    w may follow wherever u may, and the state after w starts as the one after v is.

    A gadget is kept as what it changes: ``cuts`` has the number of the merge that cut arc v
    after u, and ``left``, ``right`` and ``born`` say where the arcs to w and from w were copied
    from, and when. ``allows`` reads an arc off them in a few steps; arcs in use are kept in a
    transition table.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.labels = {token: label for label, token in vocab.items()}
        # Tokens by what they spell at the end of a word.
        self.final = {label.removesuffix(suffix): token for label, token in vocab.items()
                      if label.endswith(suffix)}
        self.longest = max(map(len, self.final), default=0)
        # For each start of a token: the tokens that spell a part of it from its first character
        # on, longest first, with their lengths.
        inner = {label: token for label, token in vocab.items()
                 if not suffix or not label.endswith(suffix)}
        self.arcs: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
        for label in inner:
            for size in range(1, len(label) + 1):
                start = label[:size]
                if start not in self.arcs:
                    token = inner.get(start)
                    shorter = self.arcs[start[:-1]]
                    self.arcs[start] = shorter if token is None else ((token, size), *shorter)
        self.cuts: dict[tuple[int, int], int] = {}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.born = dict.fromkeys(self.labels, 0)
        self.unused: set[int] = set()
        self.table: dict[int, bool] = {}  # by state * width + token
        self.width = max(self.labels, default=0) + 1
        for number, (left, right) in enumerate(merges, 1):
            u, v, w = vocab[left], vocab[right], vocab[left + right]
            if not self.allows(u, v, number - 1):
                self.unused.add(w)  # its parts never meet
            self.cuts[u, v] = number
            self.left[w], self.right[w], self.born[w] = u, v, number

    def allows(self, state: int, token: int, merges: int | None = None) -> bool:
        """Whether the token may follow in this state, after so many merges or after all."""
        born, cuts = self.born, self.cuts
        time = len(cuts) if merges is None else merges
        while token not in self.unused:
            if state == START:
                return True
            if cuts.get((state, token), time + 1) <= time:
                return False
            if born[token] > born[state]:  # the arc was copied from that of the left part
                time, token = min(time, born[token]), self.left[token]
            elif born[state]:  # the state was copied from that of the right part
                time, state = min(time, born[state] - 1), self.right[state]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """The one accepted sequence that spells the word; base symbols must be in the
        vocabulary.

        Follows the longest arc first and goes back where none leads on. Every prefix of a word
        has one accepted sequence, so no position is tried twice.
        """
        if len(self.table) > MOST_ARCS:
            self.table.clear()
        end, width = len(word), self.width
        arcs, final, table = self.arcs, self.final, self.table
        tokens: list[int] = []
        untried: list[tuple[int, Iterator[tuple[int, int]]]] = []
        state, start = START, 0
        while start < end:
            token = final.get(word[start:]) if end - start <= self.longest else None
            if token is not None:
                allowed = table.get(state * width + token)
                if allowed is None:
                    allowed = table[state * width + token] = self.allows(state, token)
                if allowed:
                    tokens.append(token)
                    break
            stop = start
            while stop + 1 < end and word[start:stop + 1] in arcs:
                stop += 1
            choices = iter(arcs[word[start:stop]])
            allowed = False
            while not allowed:
                for token, size in choices:
                    allowed = table.get(state * width + token)
                    if allowed is None:
                        allowed = table[state * width + token] = self.allows(state, token)
                    if allowed:
                        break
                else:
                    if not tokens:
                        raise ValueError(f"no token sequence spells {word!r}")
                    tokens.pop()
                    start, choices = untried.pop()
                    state = tokens[-1] if tokens else START
            tokens.append(token)
            untried.append((start, choices))
            state, start = token, start + size
        return tokens

    def decode(self, tokens: list[int]) -> list[str]:
        """The labels of the arcs."""
        return [self.labels[token] for token in tokens]


class AutomatonTokenizer:
    """A tokenizer file's own normalizer and word split around a ``MergeAutomaton``."""

    def __init__(self, path: str):
        self.words = WordParts(path)
        model = self.words.content["model"]
        self.automaton = MergeAutomaton(
            model["vocab"],
            [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair)
             for pair in model["merges"]],
            model.get("end_of_word_suffix") or "")
        self.automaton.labels.update(
            {token: label for label, token in self.words.special.items()})
        self.known = PartTable(lambda part: packed(self.automaton.encode(part)))
        self.table = ValueTable(self.packed_words)
        # What each id stands for, as text to join: its label and its decimal digits.
        self.ids = range(max(self.automaton.labels) + 1)
        self.labels = pa.array([" " + self.automaton.labels.get(i, "") for i in self.ids], pa.large_string())
        self.digits = pa.array([f" {i}" for i in self.ids], pa.large_string())

    def encode(self, word: str) -> list[int]:
        """The tokens of a text without white space, which may hold special tokens."""
        tokens = []
        for part in self.words.cut.split(word):
            if part in self.words.special:
                tokens.append(self.words.special[part])
            elif part:
                for _, pieces in self.words.split([part]):
                    for piece in pieces:
                        tokens += self.automaton.encode(piece)
        return tokens

    def packed_words(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """For each word its ids."""
        return self.words.values(words, self.known, lambda word: packed(self.encode(word)))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_BYTES).tobytes()


LOADED: dict[str, AutomatonTokenizer] = {}


def loaded(path: str) -> AutomatonTokenizer:
    """The tokenizer of a file, compiled once per Python worker."""
    if path not in LOADED:
        LOADED[path] = AutomatonTokenizer(path)
    return LOADED[path]


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encodes each text (``doc_id``, ``text``) and decodes the ids again.

    Returns for each row ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by one space) and
    ``decoded``, the labels of the ids joined by one space. NULL counts as empty and has no
    tokens. The tokenizer splits at white space first, so each distinct word goes through the
    automaton once; a table of bounded size keeps the results. The file must be readable on
    every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(tokenizer_file)
        for batch in batches:
            for block in blocks(batch, "text"):
                data, offsets = tokenizer.table.joined(
                    tokenizer.words.spaced(block.column("text")))
                ids, offsets = np.frombuffer(data, ID_BYTES), offsets // ID_BYTES.itemsize
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.diff(offsets)),
                     strings_by_number(tokenizer.digits, ids, offsets),
                     strings_by_number(tokenizer.labels, ids, offsets)],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").transform(
        map_batches, run, "doc_id long, n_tokens long, ids string, decoded string")
