"""Plain single-process versions of the corpus operators, for comparison on small rows."""

from __future__ import annotations

import hashlib
import re

SPACE = " \t\n\x0b\x0c\r"
FOLD = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def space_words(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text or "")


def exact_duplicates(docs: list[tuple[int, str | None]]) -> set[tuple]:
    text = {d: re.sub(f"[{SPACE}]+", " ", t or "") for d, t in docs}
    groups: dict[str, list[int]] = {}
    for d, t in text.items():
        groups.setdefault(t, []).append(d)
    return {(d, min(groups[t]), len(groups[t]), d == min(groups[t]), sha256(t)) for d, t in text.items()}


def contamination(docs, items, window: int = 13) -> set[tuple]:
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))

    grams: dict[tuple, set[str]] = {}
    for item, text in items:
        w = words(text)
        k = min(window, len(w))
        for i in range(len(w) - k + 1 if w else 0):
            grams.setdefault(tuple(w[i:i + k]), set()).add(str(item))
    lengths = {len(g) for g in grams}
    out = set()
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for k in lengths:
            for i in range(len(w) - k + 1):
                if (g := tuple(w[i:i + k])) in grams:
                    hit.update(range(i, i + k))
                    found |= grams[g]
        out.add((d, len(w), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def kept_lines(docs, min_chars: int = 20, min_docs: int = 3) -> set[tuple]:
    held: dict[str, set[int]] = {}
    lines = {d: [(x, x.strip(SPACE).translate(FOLD)) for x in (t or "").split("\n")] for d, t in docs}
    for d, own in lines.items():
        for _, key in own:
            if len(key) >= min_chars:
                held.setdefault(key, set()).add(d)
    out = set()
    for d, own in lines.items():
        kept = [x for x, key in own if len(held.get(key, ())) < min_docs or d == max(held[key])]
        out.add((d, len(own), len(own) - len(kept), sha256("\n".join(kept))))
    return out


def kept_words(docs, window: int = 13) -> set[tuple]:
    first: dict[tuple, int] = {}
    words = {d: space_words(t) for d, t in docs}
    for d, w in words.items():
        for i in range(len(w) - window + 1):
            g = tuple(w[i:i + window])
            first[g] = min(first.get(g, d), d)
    out = set()
    for d, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < d for j in range(i, i + window)}
        out.add((d, len(w), len(gone), sha256(" ".join(x for j, x in enumerate(w) if j not in gone))))
    return out


def kept_bytes(docs, length: int = 200) -> set[tuple]:
    seen: dict[bytes, int] = {}
    texts = {d: (t or "").encode() for d, t in docs}
    for b in texts.values():
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    out = set()
    for d, b in texts.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(gone)))
        out.add((d, len(b), sum(gone), spans, sha256(bytes(x for x, g in zip(b, gone) if not g))))
    return out


def near_duplicates(docs, words: int = 3, radius: int = 3) -> set[tuple]:
    import xxhash

    prints = {}
    for d, t in docs:
        w = space_words((t or "").translate(FOLD))
        shingles = [" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    changed = True
    near = {p: [q for q in set(prints.values()) if (p ^ q).bit_count() <= radius] for p in set(prints.values())}
    least = {p: min(d for d, q in prints.items() if q == p) for p in near}
    while changed:
        new = {p: min(least[q] for q in near[p]) for p in near}
        changed, least = new != least, new
    return {(d, f"{prints[d]:016x}", least[prints[d]]) for d in root}
