"""Token ids of texts put together from segments that are encoded once each.

Where a tokenizer never joins characters across a cut, a text's ids are those of its segments
in a row.  Words repeat, so most segments of a batch have been encoded before.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

# Characters handled at once, and segments remembered by one Python worker.
TEXT_CHARS = 1 << 21
REMEMBERED = 800_000


def text_groups(texts: Sequence[str | None], size: int = TEXT_CHARS) -> Iterator[list[str]]:
    """Successive whole texts (NULL as empty) of about ``size`` characters together."""
    group: list[str] = []
    chars = 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= size:
            yield group
            group, chars = [], 0
    if group:
        yield group


class SegmentCache:
    """Remembers the ids of segments as bytes; forgets the newer half when it has grown too large:
    common segments come early.

    ``encode`` gets the new segments and all that is remembered, and returns the new ones' ids.
    """

    def __init__(self, encode: Callable[[Collection[Hashable], dict], dict], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self.known: dict[Hashable, bytes] = {}

    def learn(self, segments: Collection[Hashable]) -> Callable[[Hashable], bytes]:
        """Encode those of the distinct ``segments`` that are new; what is returned gives the ids of each."""
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))
        new = [s for s in segments if s not in self.known]
        if new:
            self.known.update(self.encode(new, self.known))
        return self.known.__getitem__

    def ids(self, texts: list[list[Hashable]]) -> list[bytes]:
        """The ids of each text, given as its segments."""
        get = self.learn(set().union(*texts))
        return [b"".join(map(get, segments)) for segments in texts]


class ColumnCache(SegmentCache):
    """A cache for texts whose segments are Arrow strings: Python only sees each distinct one once."""

    def ids(self, texts: list[pa.Array]) -> list[bytes]:
        segments = pa.concat_arrays(texts).dictionary_encode()
        names = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = pa.array(list(map(self.learn(names), names)), pa.large_binary()).take(segments.indices)
        _, offsets, data = found.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, texts)])].tolist() if len(found) else [0] * (len(texts) + 1)
        return [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(bounds, bounds[1:])]
