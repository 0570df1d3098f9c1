"""The parts that a tokenizer file splits words into, before any merge."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Letters, digits and marks up to U+024F, which every edition of Unicode classes alike.
LATIN = re.compile("[!-~\xa1-\xac\xae-ɏ]*")


def byte_alphabet() -> dict[int, int]:
    """The character that stands for each byte: itself where it prints, else one from U+0100 on."""
    hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
    return {byte: 256 + number for number, byte in enumerate(hidden)}


BYTES = byte_alphabet()


class WordParts:
    """A tokenizer file's own normalizer and split, for words without white space.

    For files whose normalizer treats words joined by spaces as it treats each alone, and whose
    pre-tokenizer splits by a pattern that leaves out nothing but white space and then writes
    bytes as printable characters.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core; threads of the library's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.content = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.pattern = regex.compile(next(
            step["pattern"]["Regex"] for step in self.content["pre_tokenizer"]["pretokenizers"]
            if step["type"] == "Split"))
        # Whether normalizing Latin text is no more than lower-casing it.
        latin = "".join(char for char in map(chr, range(0x250)) if LATIN.fullmatch(char))
        self.lowers = self.library.normalizer.normalize_str(latin) == latin.lower()
        # Marks that always begin a part of their own after a lower-case letter.
        self.marks = "".join(mark for mark in ".,;:!?" if self.pattern.findall(
            "a" + mark) == ["a", mark])
        self.special = {x["content"]: x["id"] for x in self.content["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")")

    def spaced(self, texts: pa.Array) -> pa.Array:
        """Texts with the same parts and fewer different words: marks stand apart from the words
        before them, and A-Z are lower-cased where the file does so anyway."""
        if self.marks:
            texts = pc.replace_substring_regex(texts, f"(\\p{{Ll}})([{self.marks}])", r"\1 \2")
        if self.lowers and not any(pc.any(pc.match_substring(texts, token, ignore_case=True)).as_py()
                                   for token in self.special):
            texts = pc.ascii_lower(texts)
        return texts

    def split(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word with its parts in the file's byte alphabet, in any order. The words hold no
        special token."""
        latin = [word for word in words if word.isascii() and word.isprintable()
                 or LATIN.fullmatch(word)]
        normal = " ".join(latin)
        normal = normal.lower() if self.lowers else self.library.normalizer.normalize_str(normal)
        # One search through all words; their lengths tell which parts belong together.
        parts = iter(self.pattern.findall(normal))
        for word, spelled in zip(latin, normal.split(" ")):
            found, rest = [], len(spelled)
            while rest:
                part = next(parts)
                rest -= len(part)
                found.append(part if part.isascii()
                             else part.encode().decode("latin-1").translate(BYTES))
            yield word, found
        for word in set(words).difference(latin):
            yield word, [part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(
                self.library.normalizer.normalize_str(word))]


    def values(self, words: set[str], parts: PartTable,
               whole: Callable[[str], bytes]) -> Iterator[tuple[str, bytes]]:
        """Each word with the values of its parts, joined; ``whole`` gives that of a word with a
        special token. Only words of several parts use the table, as they share them."""
        plain = words
        if self.cut.search(" ".join(words)):
            plain = {word for word in words if not self.cut.search(word)}
        for word, found in self.split(list(plain)):
            yield word, (parts.value(found[0]) if len(found) == 1
                         else b"".join([parts[part] for part in found]))
        for word in words.difference(plain):
            yield word, whole(word)


class PartTable(dict):
    """Part to value, computed when first asked for. Beyond ``limit`` parts it starts anew."""

    def __init__(self, value: Callable[[str], object], limit: int = 100_000):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, part: str) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[part] = self.value(part)
        return value
