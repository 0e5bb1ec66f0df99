"""Byte-level BPE encoding and decoding in time linear in the text.

Merging byte pairs by rank gives one result, and that result can be found left
to right: take the longest vocabulary entry at each position, keep it only if
merging would leave it and its left neighbour apart, and otherwise try shorter
entries, going back one entry when none is left.  Whether two entries stay apart
depends on the two alone, so it is worked out once and remembered.  An
Aho-Corasick automaton finds the longest entries; it works on strings, so bytes
are mapped to the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from marginscope.llm.chunks import LONGEST_KEPT, MAX_CHUNKS, ChunkEncoder

# How texts are split before merging: contractions, then letters, digits or
# other characters with at most one leading space, then white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_PAIRS = 1_000_000
_NEVER = 1 << 60


# A character of each class that splits like any other of the class.
_STAND_INS = {r"\p{L}": "\u00aa", r"\p{N}": "\u00b2", r"\s": "\u2003", "": "\u00a7"}


@lru_cache(maxsize=1)
def _stand_ins() -> dict[int, str]:
    """Stand-ins for characters, mostly recent letters, that tiktoken puts in another class
    than ``regex`` does, as the two know different versions of Unicode."""
    everything = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    moved: dict[int, str] = {}
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        of_class = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        theirs, ours = set(bytes(of_class.encode_ordinary(everything)).decode()), set(regex.findall(name, everything))
        moved |= {ord(c): _STAND_INS[""] for c in ours - theirs if ord(c) not in moved}
        moved |= {ord(c): _STAND_INS[name] for c in theirs - ours}
    return moved


@lru_cache(maxsize=1)
def _may_need_stand_ins() -> re.Pattern:
    """Finds characters with stand-ins.  Beyond the first 65536 any character is found, as
    a long list of those would make the search slow."""
    return re.compile(f"[{re.escape(''.join(chr(c) for c in _stand_ins() if c < 1 << 16))}\U00010000-\U0010ffff]")


class BytePairEncoding:
    """Encoder and decoder for a vocabulary of byte strings with merge ranks.

    Every single byte must be in the vocabulary.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.find_all = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self._apart: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, tuple[list, list]] = {}
        self._shorter: dict[int, int | None] = {}
        self._pieces: dict[str, bytes] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts that merging joins last to form ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min(
                (self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1)
            )
            if rank == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[-1]

    def _edge_parts(self, token: int) -> tuple[list, list]:
        """Parts that stand at the left and right end of a token while it forms,
        each with the rank of the merge that ends it."""
        edges = self._edges.get(token)
        if edges is None:
            whole = self.tokens[token]
            edges = ([(whole, _NEVER)], [(whole, _NEVER)])
            if len(whole) > 1:
                left, right = self._halves(whole)
                for side, part in ((0, left), (1, right)):
                    inner = self._edge_parts(self.ranks[part])[side]
                    edges[side].append((part, token))
                    edges[side].extend(inner[1:])
            self._edges[token] = edges
        return edges

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two.

        They join if a part at the inner end of each could merge before either
        is merged away; of equal ranks the leftmost merge comes first.
        """
        known = self._apart.get((left, right))
        if known is None:
            get = self.ranks.get
            known = True
            for a, a_ends in self._edge_parts(left)[1]:
                for b, b_ends in self._edge_parts(right)[0]:
                    rank = get(a + b, _NEVER)
                    if rank < a_ends and rank <= b_ends and rank != _NEVER:
                        known = False
            if len(self._apart) >= MAX_PAIRS:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self._shorter:
            whole = self.tokens[token]
            prefixes = (self.ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            self._shorter[token] = next((p for p in prefixes if p is not None), None)
        return self._shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        tokens, apart = self.tokens, self._apart
        longest = [0] * size
        for end, (length, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = token  # matches come by end, so the longest is last
        ids: list[int] = []
        dead = bytearray(size + 1)  # positions from which no continuation works
        at, token = 0, longest[0]
        while at < size:
            while token is not None:
                end = at + len(tokens[token])
                if not dead[end]:
                    if not ids:
                        break
                    fits = apart.get((ids[-1], token))
                    if self.stay_apart(ids[-1], token) if fits is None else fits:
                        break
                token = self._next_shorter(token)
            if token is None:
                dead[at] = 1
                last = ids.pop()
                at -= len(tokens[last])
                token = self._next_shorter(last)
            else:
                ids.append(token)
                at = end
                token = longest[at] if at < size else None
        return ids

    def split(self, text: str) -> list[str]:
        """Matches of the split pattern, as tiktoken finds them."""
        if text.isascii() or not _may_need_stand_ins().search(text):
            return self.find_all(text)
        pieces, at = [], 0
        for piece in self.find_all(text.translate(_stand_ins())):
            pieces.append(text[at : at + len(piece)])
            at += len(piece)
        return pieces

    def encode(self, text: str) -> list[int]:
        return [i for p in self.split(text) for i in self.encode_piece(p.encode("utf-8"))]

    def pack(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        pieces = self.split(text)
        known = self._pieces
        packed = [known.get(p) for p in pieces]
        if None in packed:
            for i, p in enumerate(pieces):
                if packed[i] is None:
                    ids = self.encode_piece(p.encode("utf-8"))
                    packed[i] = struct.pack(f"<{len(ids)}I", *ids)
                    if len(p) <= LONGEST_KEPT:
                        if len(known) >= MAX_CHUNKS:
                            known.clear()
                        known[p] = packed[i]
        return b"".join(packed)

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


_encoders: dict[int, tuple[dict, BytePairEncoding, ChunkEncoder]] = {}


def _worker_encoder(ranks: dict[bytes, int], pattern: str) -> tuple[BytePairEncoding, ChunkEncoder]:
    """One encoder for each worker process and vocabulary, kept between tasks."""
    key = hash((len(ranks), pattern, tuple(sorted(ranks.items())[:50])))
    if key not in _encoders or _encoders[key][0] != ranks:
        bpe = BytePairEncoding(ranks, pattern)
        _encoders.clear()
        _encoders[key] = (ranks, bpe, ChunkEncoder(lambda texts: [bpe.pack(t) for t in texts]))
    return _encoders[key][1:]


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, with_ids: bool = True) -> DataFrame:
    """Encode every text, then decode its ids.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded
    bytes), and with ``with_ids`` also ``ids`` as an array.  A null text is
    empty; an empty text has no ids.  Repeated rows are encoded each, very long texts
    whole, and an empty table gives no rows.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, chunks = _worker_encoder(shared.value, pattern)
        for batch in batches:
            counts, id_hashes, text_hashes, all_ids = [], [], [], []
            for text in batch.column(1):
                packed = chunks.encode(text.as_py() or "")
                ids = np.frombuffer(packed, dtype="<u4")
                counts.append(len(ids))
                id_hashes.append(hashlib.sha256(packed).hexdigest())
                text_hashes.append(hashlib.sha256(bpe.decode(ids.tolist())).hexdigest())
                if with_ids:
                    all_ids.append(ids.astype(np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()), pa.array(text_hashes, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))
