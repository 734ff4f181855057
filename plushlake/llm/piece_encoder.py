"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The symbols of many words lie in one flat array.  In each round, every word's adjacent pair of
best rank is found by a segmented minimum and merged, leftmost first, in all words at once;
the array is compacted and words without a mergeable pair leave it.  Very long words need too
many rounds; their pairs wait in a queue by rank instead.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plushlake.llm.segments import SegmentCache, text_groups

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
LONG_WORD = 2000  # characters from which the time of rounds, which grows with the square, exceeds a queue's
SHIFT = 21  # bits of a symbol: a piece's id, or the number of pieces plus a code point


class PieceModel:
    """Pieces and ranked merges of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        special = {i for i in range(self.size) if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
        bytes_ = [i for i in range(self.size) if sp.is_byte(i)]
        pieces = {sp.id_to_piece(i): i for i in range(self.size) if i not in special and not sp.is_byte(i)}
        self.byte_id = {int(sp.id_to_piece(i)[1:-1], 16): i for i in bytes_}
        self.surface = [b""] * self.size
        for piece, i in pieces.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_id.items():
            self.surface[i] = bytes([value])
        self.symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        ranks = {s: r for r, s in enumerate(sorted({-sp.get_score(i) for i in pieces.values()}))}
        merges = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (self.symbol[ord(x)] if len(x) == 1 else pieces.get(x, -1) for x in (piece[:cut], piece[cut:]))
                if left >= 0 and right >= 0:
                    merges.append((int(left) << SHIFT | int(right), ranks[-sp.get_score(i)], i))
        merges.sort()
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges, strict=True))
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self._slot(self.pairs)] = True
        # All occurrences of a pair can merge at once unless the new piece may merge further
        # before the other occurrences do.
        after = np.full(self.size + 0x110000, NEVER, np.int64)
        np.minimum.at(after, self.pairs >> SHIFT, self.ranks)
        np.minimum.at(after, self.pairs & ((1 << SHIFT) - 1), self.ranks)
        self.at_once = after[self.merged] > self.ranks
        # Ranks that several pieces share also merge one at a time.
        own = np.unique(np.stack([self.ranks, self.merged]), axis=1)[0]
        self.at_once &= np.bincount(own)[self.ranks] == 1

    def _merges(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For positions ``at``, the merge of the symbol there with the next of its word, or -1."""
        pair = symbols[at] << SHIFT | symbols[at + 1]
        merge = np.full(len(at), -1)
        # Most pairs are no merge; a table of hashed pairs spares them the search.
        likely = np.flatnonzero(self.likely[self._slot(pair)] & (owner[at] == owner[at + 1]))
        where = np.minimum(np.searchsorted(self.pairs, pair[likely]), len(self.pairs) - 1)
        merge[likely] = np.where(self.pairs[where] == pair[likely], where, -1)
        return merge

    @staticmethod
    def _slot(pair: np.ndarray) -> np.ndarray:
        return (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    @cached_property
    def merge_of(self) -> dict[int, tuple[int, int]]:
        """Rank and merged piece of every pair."""
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def _merge_by_queue(self, word: str) -> np.ndarray:
        """Symbols of one word after all merges, best rank first and leftmost among equals."""
        start = self.symbol[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        merge = self._merges(start, np.zeros(len(start), np.int64), np.arange(len(start) - 1))
        at = np.flatnonzero(merge >= 0)
        pair = start[at] << SHIFT | start[at + 1]
        queue = list(zip(self.ranks[merge[at]].tolist(), at.tolist(), pair.tolist()))
        heapify(queue)
        # Each place holds a symbol, or -1 once merged into the one before, and knows its neighbours.
        symbols, merge_of = [*start.tolist(), -1], self.merge_of
        before, after = list(range(-1, len(start))), list(range(1, len(start) + 2))
        while queue:
            _, i, pair = heappop(queue)
            j = after[i]
            if symbols[i] < 0 or symbols[j] < 0 or symbols[i] << SHIFT | symbols[j] != pair:
                continue  # one of the two has merged with another since
            symbols[i], symbols[j] = merge_of[pair][1], -1
            after[i] = after[j]
            before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and symbols[right] >= 0:
                    pair = symbols[left] << SHIFT | symbols[right]
                    if pair in merge_of:
                        heappush(queue, (merge_of[pair][0], left, pair))
        merged = np.array(symbols[:-1])
        return merged[merged >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers; a leading space is the word mark."""
        found = self._encode_together([w if len(w) < LONG_WORD else "" for w in words])
        for i, word in enumerate(words):
            if len(word) >= LONG_WORD:
                symbols = self._merge_by_queue(word)
                found[i] = self._with_bytes(symbols, symbols)[0].astype("<i4").tobytes()
        return found

    def _encode_together(self, words: list[str]) -> list[bytes]:
        length = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), length)
        merge = np.append(self._merges(symbols, owner, np.arange(len(symbols) - 1)), -1)[: len(symbols)]
        done_symbols, done_owner = [symbols[:0]], [owner[:0]]
        while len(symbols):
            rank = self.ranks[merge]
            rank[merge < 0] = NEVER
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            over = best == NEVER
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            chosen = np.flatnonzero((rank == best) & ~over)
            # Of pairs that overlap, every second counts from the left; of those that have to
            # wait for each other, only the first of a word.
            number = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) != 1, number, 0))
            first = np.diff(owner[chosen], prepend=-1) != 0
            chosen = chosen[((number - run_start) % 2 == 0) & self.at_once[merge[chosen]] | first]
            symbols[chosen] = self.merged[merge[chosen]]
            changed = np.zeros(len(symbols), bool)
            changed[chosen] = True
            changed[np.maximum(chosen - 1, 0)] = True
            keep = ~over
            keep[chosen + 1] = False
            symbols, owner, merge, changed = symbols[keep], owner[keep], merge[keep], changed[keep]
            if len(symbols):
                merge[-1], changed[-1] = -1, False
                changed = np.flatnonzero(changed)
                merge[changed] = self._merges(symbols, owner, changed)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        symbols, owner = self._with_bytes(symbols[order], owner[order])
        ends = 4 * np.searchsorted(owner, np.arange(len(words) + 1))
        ids = symbols.astype("<i4").tobytes()
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def _with_bytes(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the ids of their UTF-8 bytes."""
        lone = symbols >= self.size
        if not lone.any():
            return symbols, owner
        utf8 = [chr(s - self.size).encode() for s in symbols[lone].tolist()]
        times = np.ones(len(symbols), np.int64)
        times[lone] = [len(b) for b in utf8]
        symbols, owner, lone = (np.repeat(x, times) for x in (symbols, owner, lone))
        symbols[lone] = [self.byte_id[b] for b in b"".join(utf8)]
        return symbols, owner

    def decode(self, ids: list[int]) -> str:
        """The text of encoded ids, without the space that encoding puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "replace")


SPACED = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")


def text_segments(text: str) -> list[str | tuple[str]]:
    """Cut before words and line feeds; no piece spans such a cut.

    A segment that begins with the word mark is named without it and one that begins with a
    line feed as it is.  Where spaces come in a row or at an end, or the text holds the mark
    itself, segments are tuples of their whole text.
    """
    if not text:
        return []
    if "  " in text or " \n" in text or SPACE in text or text[0] in " \n" or text[-1] == " ":
        return [(s,) for s in SPACED.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> tuple[PieceModel, SegmentCache]:
    pieces = PieceModel(model)

    def encode(segments: Collection[str | tuple[str]], _known: dict) -> dict[str | tuple[str], bytes]:
        names = list(segments)
        texts = [s[0] if isinstance(s, tuple) else s if s[0] == "\n" else " " + s for s in names]
        return dict(zip(names, pieces.encode_words(texts), strict=True))

    return pieces, SegmentCache(encode)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids (array<int>) and decoded (their text) for every row of ``documents``.

    Whole texts are encoded as the sentencepiece library does, without begin or end ids.  NULL
    and empty texts have no ids and decode to the empty text.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, cache = _encoder(model)
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(1).to_pylist()):
                each = [np.frombuffer(ids, "<i4") for ids in cache.ids([text_segments(t) for t in texts])]
                offsets = np.cumsum([0, *map(len, each)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(each)))
                decoded = pa.array([pieces.decode(x.tolist()) for x in each], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(each)), ids, decoded], ["doc_id", "ids", "decoded"])
                done += len(each)

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
