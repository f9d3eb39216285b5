"""Encoding of texts into the pieces of a merge-type model, and decoding, without its library.

Byte-pair merging joins the best-scored neighbours again and again. The same result comes from
reading left to right: take the longest piece that starts here and fits behind the piece before
it, and step back where no piece fits. Two neighbours fit if merging their joint text gives
exactly these two; a sequence whose neighbours all fit is the one that merging would give. Each
beginning of a text has only one such sequence, so a position that once failed need not be tried
again, and the search takes linear time.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from sluice.llm.words import forget_newer_half, worker_value

# Stretches of text and pairs of pieces that one worker keeps, and positions matched at a time.
MOST_STRETCHES, MOST_PAIRS, BLOCK = 300_000, 250_000, 4_096
SPACE = "▁"  # how the model writes a space


class Pieces:
    """The vocabulary and scores of a sentencepiece BPE model, and decoding with them.

    The model has byte fallback, puts a space in front of each text and changes nothing else.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.score, self.packed, self.byte = {}, {}, [b""] * 256
        self.surface, self.control, self.spaced = [], set(), set()
        for number in range(model.vocab_size()):
            piece, packed = model.id_to_piece(number), np.array([number], "<i4").tobytes()
            shown = b""
            if model.is_byte(number):
                shown = bytes([int(piece[3:5], 16)])
                self.byte[shown[0]] = packed
            elif model.is_unknown(number):
                shown = " ⁇ ".encode()
            elif model.is_control(number):
                self.control.add(number)
            else:
                piece = piece.replace(SPACE, " ")
                self.score[piece], self.packed[piece], shown = model.get_score(number), packed, piece.encode()
                if piece[0] == " ":
                    self.spaced.add(number)
            self.surface.append(shown)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; each byte that is no valid UTF-8 becomes U+FFFD."""
        marks = []
        if not self.control.isdisjoint(ids):  # bytes on both sides of a mark are separate characters
            marks = [i for i, number in enumerate(ids) if number in self.control]
        runs = [ids[i:j] for i, j in zip([0] + [i + 1 for i in marks], marks + [len(ids)]) if i < j]
        shown = [b"".join(map(self.surface.__getitem__, run)) for run in runs]
        if runs and runs[0][0] in self.spaced:
            shown[0] = shown[0][1:]  # the space put in front of every text
        return "".join(run.decode(errors="each_byte") for run in shown)


class PieceTable(dict):
    """Maps a stretch of text that merging never joins to its surroundings to its ids as bytes."""

    def __init__(self, path: str):
        from ahocorasick import Automaton
        pieces = Pieces(path)
        self.score, self.packed, self.byte = pieces.score, pieces.packed, pieces.byte
        self.inner = {pair for piece in self.score for pair in zip(piece, piece[1:])}
        if not all(self.byte) or any(a != " " and b == " " for a, b in self.inner):
            raise ValueError(f"{path}: needs byte fallback, and pieces that hold spaces only in front")
        self.longest = max(map(len, self.score))
        self.automaton = Automaton()
        for piece in self.score:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.pairs = {}
        known = set().union(*self.score)
        alone = "".join(re.escape(c) for c in map(chr, range(128)) if c not in known)
        self.stretches = re.compile(f" +[^ {alone}]*|[^ {alone}]+" + (f"|[{alone}]" if alone else "")).findall

    def merge(self, text: str) -> list[str]:
        """Merge a short text step by step: best score first, then leftmost."""
        parts, get = list(text), self.score.get
        scores = [get(a + b, -inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -inf:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = get(parts[at - 1] + parts[at], -inf)
            if at < len(scores):
                scores[at] = get(parts[at] + parts[at + 1], -inf)
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (empty: begin a stretch), remembered in ``pairs``."""
        if len(self.pairs) >= MOST_PAIRS:
            forget_newer_half(self.pairs)
        fit = self.merge(before + piece) == ([before, piece] if before else [piece])
        self.pairs[before, piece] = fit
        return fit

    def starting(self, text: str, first: int) -> list[int]:
        """For each position of the block from ``first`` on, bit n is set if a piece of length n starts there."""
        block = min(BLOCK, len(text) - first)
        lengths = [0] * (block + self.longest)
        for end, length in self.automaton.iter(text, first, min(len(text), first + block + self.longest)):
            lengths[end + 1 - length - first] |= 1 << length
        return lengths[:block]

    def backtrack(self, text: str) -> list[str]:
        """The pieces of ``text`` as merging would leave them."""
        size, pairs = len(text), self.pairs
        failed, taken = bytearray(size + 1), []
        first, lengths = 0, self.starting(text, 0)
        at, before = 0, ""
        untried = lengths[0] or 2  # a character of no piece stands alone
        while at < size:
            while untried:
                length = untried.bit_length() - 1
                untried ^= 1 << length
                end = at + length
                if failed[end]:
                    continue
                piece = text[at:end]
                fit = pairs.get((before, piece))
                if fit or fit is None and self.fits(before, piece):
                    taken.append((before, untried))
                    before, at = piece, end
                    break
            else:
                failed[at] = 1
                at -= len(before)
                before, untried = taken.pop()
                continue
            if at < size:
                if not first <= at < first + BLOCK:
                    first = at // BLOCK * BLOCK
                    lengths = self.starting(text, first)
                untried = lengths[at - first] or 2
        return [piece for piece, _ in taken[1:]] + [before]

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= MOST_STRETCHES:
            forget_newer_half(self)
        # No piece holds these two neighbours, so merging never joins them.
        cuts = [i for i, pair in enumerate(zip(stretch, stretch[1:]), 1) if pair not in self.inner]
        if cuts:
            packed = b"".join(self[stretch[i:j]] for i, j in zip([0] + cuts, cuts + [len(stretch)]))
        else:
            pieces = self.backtrack(stretch)
            try:
                packed = b"".join(map(self.packed.__getitem__, pieces))
            except KeyError:  # a character of no piece becomes its bytes
                packed = b"".join(self.packed.get(piece) or b"".join(self.byte[b] for b in piece.encode())
                                  for piece in pieces)
        if len(stretch) <= 100:
            self[stretch] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.stretches(" " + text.replace(SPACE, " "))))


def piece_table(path: str) -> PieceTable:
    """This worker's encoder."""
    return worker_value(("piece table", path), lambda: PieceTable(path))


def piece_texts(path: str) -> Pieces:
    """This worker's decoder."""
    codecs.register_error("each_byte", lambda error: ("�", error.start + 1))
    return worker_value(("pieces", path), lambda: Pieces(path))


def slices(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The batches in parts of few rows, so that a worker holds the results of few texts at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def encode_pieces(model_path: str) -> Callable:
    """A column function from a text to its piece ids, an array of integers.

    Ids equal those of the sentencepiece BPE model in ``model_path``, a file that every executor
    can read, without begin and end marks. Null and empty texts have no ids.
    """
    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model_path)
        for texts in slices(batches):
            packed = [table.encode(text.as_py()) for text in texts]
            offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed])]).astype(np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.ListArray.from_arrays(pa.array(offsets), values)

    return encode


def decode_pieces(model_path: str) -> Callable:
    """A column function from an array of piece ids to the text they stand for (null: empty)."""
    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_texts(model_path)
        for lists in slices(batches):
            yield pa.array([pieces.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                            for ids in lists], pa.string())

    return decode
