"""What each text operator should return, worked out row by row in plain Python."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def measures(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def simhash(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def components(prints: dict[int, int], distance: int = 4) -> dict[int, int]:
    """Smallest id reachable from each id by steps of at most ``distance`` bits."""
    by_print = defaultdict(list)
    for i, p in prints.items():
        by_print[p].append(i)
    left, found = np.array(sorted(by_print), dtype=np.uint64), {}
    while len(left):
        reached, left = [left[0]], left[1:]
        group = []
        while reached:
            at = reached.pop()
            group.append(int(at))
            near = np.bitwise_count(left ^ at) <= distance
            reached.extend(left[near])
            left = left[~near]
        smallest = min(i for p in group for i in by_print[p])
        found |= {i: smallest for p in group for i in by_print[p]}
    return found


def removed_words(texts: list[tuple[int, str | None]], size: int = 20) -> dict[int, tuple[int, int, str]]:
    """(words, words removed, digest of the kept words) of each document."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        out[doc_id] = (len(words), len(gone), sha256(" ".join(kept).encode()))
    return out


def archived(pages: list[tuple[int, str | None]]) -> dict[int, tuple]:
    latest: dict[bytes, int] = {}
    for page_id, html in pages:
        body = (html or "").encode()
        latest[body] = max(page_id, latest.get(body, page_id))
    out = {}
    for page_id, html in pages:
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        again = latest[body] != page_id
        out[page_id] = (len(body), digest, "revisit" if again else "response", latest[body] if again else None)
    return out


def site(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path


def url_margins(allowed: list[str], blocked: list[str], others: list[str]) -> dict[str, float]:
    """Margins of all URLs (ASCII) by models of the first two lists, less the fifth of
    each that is kept from learning."""
    counts = (Counter(), Counter())
    coded = lambda url: "\2" * 4 + url + "\3"
    for seen, urls in zip(counts, (blocked, allowed)):
        for text in (coded(u) for u in urls if struct.unpack("q", struct.pack("Q", xxhash.xxh64_intdigest(u.encode(), 42)))[0] % 5):
            for i in range(4, len(text)):
                for k in range(5):
                    seen[text[i - k : i], ""] += 1
                    seen[text[i - k : i], text[i]] += 1
    out = {}
    for url in allowed + blocked + others:
        text, total = coded(url), 0.0
        for i in range(4, len(text)):
            chance = [1 / 256, 1 / 256]
            for k in range(5):
                chance = [(n[text[i - k : i], text[i]] + 2 * c) / (n[text[i - k : i], ""] + 2) for n, c in zip(counts, chance)]
            total += np.log(chance[0] / chance[1])
        out[url] = total / (len(text) - 4)
    return out


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def check_pieces(ids_of: dict[int, list[int]], pieces: list, capacity: int) -> int:
    """Assert that ``pieces`` hold each id once, without gaps in any sequence;
    returns the padding, where a sequence whose length is a power of two needs none."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length > 0 and p.doc_tokens == len(ids_of[p.doc_id])
        part = ids_of[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(packed_ids(part))
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(by_doc) == set(ids_of)
    for doc_id, spans in by_doc.items():
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == len(ids_of[doc_id])
    padding = 0
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
        padding += capacity - at if at & (at - 1) else 0
    return padding


def targets(sizes: dict, weights: tuple, share: float, most: float) -> dict:
    """Targets by handing out what is left over and over, until none is over its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, open_sources = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        for s in open_sources:
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in sizes)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_sources = {s for s in open_sources if target[s] < most * sizes[s]}
    return target


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs: list[tuple[int, str | None]], queries: list[tuple[int, str | None]], top: int) -> dict:
    """(query, rank) -> (document, score), by scoring every document."""
    split = lambda text: TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = {}
    for item_id, text in queries:
        scores = []
        for doc_id, c in counts:
            score = 0
            for t in set(split(text)) & c.keys():
                weight = int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding[t] + 1))))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * c.total() * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1):
            out[item_id, rank] = (doc_id, -score)
    return out
