"""Token ids of texts, looked up word by word in a cache that a worker process keeps.

The tokenizer never joins characters across white space, so a text's ids are those of its
words in turn. Words repeat far more than texts do: each worker encodes a new word once, with
the tokenizer itself, and looks it up from then on.
"""

from __future__ import annotations

import os
import string
import struct
import sys
import types
from collections.abc import Callable, Iterable, Iterator

# Words kept by one worker, about 250 bytes each.
MOST_WORDS = 600_000
# New words are encoded so many at a time.
WORDS_AT_ONCE = 1_000
# Texts of one batch are looked up in slices of about this many characters.
SLICE_CHARS = 4_000_000


def worker_value(key: tuple, make: Callable):
    """``make()``, once per Python worker process.

    Functions reach the executors by value, so their module's variables last one task only. A
    module registered in the process outlives it.
    """
    held = sys.modules.setdefault("sluice_worker_values", types.ModuleType("sluice_worker_values"))
    values = held.__dict__.setdefault("values", {})
    if key not in values:
        values[key] = make()
    return values[key]


def forget_newer_half(table: dict) -> None:
    """Make room in a worker's cache. What is common is met early, so the older entries stay."""
    for key in list(table)[len(table) // 2:]:
        del table[key]


def split_words(text: str) -> list[str]:
    """Cut at spaces, tabs and line ends; other white space stays for the tokenizer."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def plain_word(word: str) -> str | None:
    """The lower-cased word if it holds only letters up to U+00FF, which encode alike."""
    return word.lower() if word.isalpha() and max(word) < "Ā" else None


class WordTable(dict):
    """Maps a word to what ``value`` makes of its token ids; values of parts are added up."""

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.value = value
        # Pieces that end a word are marked in the vocabulary.
        self.last = {number for piece, number in self.tokenizer.get_vocab().items() if piece.endswith("</w>")}

    def encode_plain(self, words: list[str]) -> list[list[int]]:
        """The ids of plain words, which the tokenizer takes as one word each, encoded in one go."""
        ids, first, found = self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, 0, []
        for at, number in enumerate(ids, 1):
            if number in self.last:
                found.append(ids[first:at])
                first = at
        if first < len(ids) or len(found) != len(words):
            raise ValueError("the tokenizer doesn't mark where words end")
        return found

    def learn(self, words: set[str]) -> None:
        """Make sure that all of ``words`` are held."""
        new = words.difference(self.keys())
        if len(self) + len(new) > MOST_WORDS:
            forget_newer_half(self)
            new = words.difference(self.keys())
        # A word is often a known one with a capital or with punctuation behind it, which the
        # tokenizer always cuts off a letter as one piece.
        parts, plain, rest = {}, set(), set()
        for word in new:
            letters = word.rstrip(string.punctuation)
            mark, stem = word[len(letters):], plain_word(letters)
            if stem is None:
                rest.add(word)
            else:
                parts[word] = (stem, mark)
                plain.add(stem)
                if mark:
                    rest.add(mark)
        plain = [word for word in plain if word not in self]
        for first in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[first:first + WORDS_AT_ONCE]
            self.update(zip(some, map(self.value, self.encode_plain(some))))
        rest = [word for word in rest if word not in self]
        for word, encoding in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self[word] = self.value(encoding.ids)
        for word, (stem, mark) in parts.items():
            if word != stem:
                self[word] = self[stem] + self[mark] if mark else self[stem]

    def look_up(self, texts: Iterable[str | None]) -> Iterator[Iterator]:
        """For each text (null: empty), the values of its words in order."""
        def known(part: list[list[str]]) -> Iterator[Iterator]:
            self.learn(set().union(*part))
            return (map(self.__getitem__, words) for words in part)

        part, chars = [], 0
        for text in texts:
            part.append(split_words(text or ""))
            chars += len(text or "")
            if chars >= SLICE_CHARS:
                yield from known(part)
                part, chars = [], 0
        if part:
            yield from known(part)


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_id_table(path: str) -> WordTable:
    """This worker's table from words to their ids as little-endian unsigned 32-bit integers."""
    return worker_value(("ids", path), lambda: WordTable(path, id_bytes))
