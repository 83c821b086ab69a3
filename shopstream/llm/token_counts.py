"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word.  A Viterbi
pass over the ends of the pieces keeps the best score and the number of tokens
on its path.  Of equal scores the one that starts first wins, as in the
``Unigram`` model of ``tokenizers`` with its ``Metaspace`` splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, functions as F

#: The letter that stands for a space and begins every word.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS, LONGEST_CACHED = 400_000, 40


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a ``sentencepiece`` model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]


def word_counter(pieces: list[tuple[str, float]]) -> Callable[[str], int]:
    """A function from a word to the number of its tokens.

    A character outside the vocabulary becomes the tokens of its bytes if the
    vocabulary has one for every byte; else a run of such characters is one token.
    """
    import ahocorasick

    scores = dict(pieces)
    letters = {p for p in scores if len(p) == 1}
    has_bytes = all(f"<0x{b:02X}>" in scores for b in range(256))
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        if piece:
            automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()

    def count(word: str) -> int:
        """Matches come by their end, the longest first, so a later one must be better to win."""
        if not letters.issuperset(word):
            return count_unknown(word)
        best, tokens, seen = [0.0] * (len(word) + 1), [0] * (len(word) + 1), 0
        for end, (length, score) in automaton.iter(word):
            end += 1
            total = best[end - length] + score
            if end != seen or total > best[end]:
                best[end], tokens[end], seen = total, tokens[end - length] + 1, end
        return tokens[-1]

    def count_unknown(word: str) -> int:
        matches: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in automaton.iter(word):
            matches[end].append(match)
        best, tokens, unknown = [0.0], [0], [False]
        for end, letter in enumerate(word):
            choices = [(best[end + 1 - n] + score, tokens[end + 1 - n] + 1, False) for n, score in matches[end]]
            if letter not in letters:
                more = len(letter.encode()) if has_bytes else int(not unknown[end])
                choices.append((best[end] + unknown_score, tokens[end] + more, True))
            first = max(choices, key=lambda c: c[0])
            best.append(first[0])
            tokens.append(first[1])
            unknown.append(first[2])
        return tokens[-1]

    return count


def text_counter(pieces: list[tuple[str, float]]) -> Callable[[str | None], int]:
    """A function from a text to the number of its tokens; words seen before come from a dictionary."""
    count = word_counter(pieces)
    known: dict[str, int] = {}

    def of_text(text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        counts = list(map(known.get, words if words[0] else words[1:]))
        if None in counts:
            if len(known) > CACHED_WORDS:
                known.clear()
            for i, word in enumerate(words if words[0] else words[1:]):
                if counts[i] is None:
                    counts[i] = count(SPACE + word)
                    if len(word) <= LONGEST_CACHED:
                        known[word] = counts[i]
        return sum(counts)

    return of_text


@lru_cache(maxsize=2)
def counter_of_file(path: str) -> Callable[[str | None], int]:
    return text_counter(vocabulary(path))


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of each text under the pieces and scores of a ``sentencepiece`` file.

    Null and empty texts have none.  Every worker must be able to open the file.
    """

    @F.pandas_udf("long")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter_of_file(model_path)
        for texts in parts:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counted(text)
