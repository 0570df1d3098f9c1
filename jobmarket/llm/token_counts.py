"""Token counts under a unigram vocabulary, by dynamic programming over shared prefixes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from jobmarket.llm.tasks import map_batches
from jobmarket.llm.text import blocks
from jobmarket.llm.word_table import WordTable

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a sentencepiece vocabulary.

    Vocabularies list pieces from frequent to rare; by Zipf's law the piece at rank r has a
    probability in proportion to 1 / r. Control and byte pieces are left out.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PrefixTrie:
    """Counts the tokens of words by their most likely segmentation.

    Words are inserted in sorted order, which walks the trie of all words depth first: the path
    to the current node holds the best score and its token count for each prefix, and a word
    only adds the part that it does not share with the word before it. A character that no
    piece covers costs one token per byte, at a score below any piece. Of equally likely
    segmentations the one with the fewest tokens counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10

    def counts(self, words: set[str]) -> Iterator[tuple[str, int]]:
        """Each word with the count stored at its terminal node."""
        scores, longest = self.scores, self.longest
        path: list[tuple[float, int]] = [(0.0, 0)]
        before = ""
        for word in sorted(words):
            spelled = WORD_START + word
            del path[len(commonprefix((before, spelled))) + 1:]
            for end in range(len(path), len(spelled) + 1):
                size = len(spelled[end - 1].encode("utf-8", "replace"))
                score, count = path[end - 1]
                best = (score + size * self.unknown, -count - size)
                for start in range(end - longest if end > longest else 0, end):
                    piece = scores.get(spelled[start:end])
                    if piece is not None:
                        score, count = path[start]
                        best = max(best, (score + piece, -count - 1))
                path.append((best[0], -best[1]))
            before = spelled
            yield word, path[-1][1]


TABLES: dict[str, WordTable] = {}


def token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for each row (``doc_id``, ``text``).

    Words are parted by Unicode white space and each starts with the word mark; NULL counts as
    empty. A task inserts the distinct words of a block of texts that it has not met yet into
    a trie and keeps their counts in a table of bounded size, so nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in TABLES:
            TABLES[model_file] = WordTable(PrefixTrie(unigram_scores(model_file)).counts)
        table = TABLES[model_file]
        for batch in batches:
            for block in blocks(batch, "text"):
                texts = table.split(block.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                     pa.array([sum(map(table.__getitem__, words)) for words in texts],
                              pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").transform(map_batches,
        run, "doc_id long, n_words long, n_tokens long")
