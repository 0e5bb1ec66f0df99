"""Fast byte-level tokenisation by remembering space-led chunks.

Byte-level BPE splits a text by a pattern that lets one space lead the word
after it, so a text cut before its single spaces can be encoded chunk by chunk.
Most chunks repeat; each is encoded once for each worker process and the ids of
a text are the joined bytes of its chunks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

# A space between two white-space characters (or after one, at the end) may be
# matched together with its neighbours, so such texts are encoded whole.
_RUN_OF_SPACE = re.compile(r"\s (?!\S)")

MAX_CHUNKS = 300_000
LONGEST_KEPT = 64


class ChunkEncoder:
    """Encodes texts to packed ids, given a function that encodes a list of strings.

    ``encode_many`` returns the packed ids of each string.  The memory is
    bounded: at ``max_chunks`` remembered chunks it starts afresh, and chunks
    over :data:`LONGEST_KEPT` characters are not kept beyond their text.
    """

    def __init__(self, encode_many: Callable[[Sequence[str]], Sequence[bytes]], max_chunks: int = MAX_CHUNKS):
        self.encode_many = encode_many
        self.max_chunks = max_chunks
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if _RUN_OF_SPACE.search(text):
            return self.encode_many([text])[0]
        first, *rest = text.split(" ")
        known = self.known
        try:
            body = b"".join(map(known.__getitem__, rest))
        except KeyError:
            new = [c for c in dict.fromkeys(rest) if c not in known]
            if len(known) + len(new) > self.max_chunks:
                known.clear()
                new = list(dict.fromkeys(rest))
            known.update(zip(new, self.encode_many([" " + c for c in new])))
            body = b"".join(map(known.__getitem__, rest))
            for c in new:
                if len(c) > LONGEST_KEPT:
                    del known[c]
        return (self.encode_many([first])[0] if first else b"") + body
