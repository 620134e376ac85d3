"""Plain one-row-at-a-time versions of the corpus operators."""

import hashlib
import re

import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def cut_repeats(rows, length=100):
    """{doc_id: (bytes, removed, runs, hash of the rest)} for rows of (doc_id, text)."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        hit = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            part = raw[i:i + length]
            if part in seen:
                hit[i:i + length] = b"\1" * length
            seen.add(part)
        rest = bytes(b for b, h in zip(raw, hit, strict=True) if not h)
        out[doc] = (len(raw), sum(hit), len(re.findall(b"\1+", bytes(hit))), hashlib.sha256(rest).hexdigest())
    return out


def fingerprint(text):
    words = SPACED.findall(lowered(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, reach=3):
    """{doc_id: (fingerprint, smallest reachable doc_id)}."""
    prints = [(doc, fingerprint(text)) for doc, text in sorted(rows)]
    root = {doc: doc for doc, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(prints):
        for b, y in prints[:i]:
            if (x ^ y).bit_count() <= reach:
                a_, b_ = find(a), find(b)
                root[max(a_, b_)] = min(a_, b_)
    return {doc: (f"{bits:016x}", find(doc)) for doc, bits in prints}


def contaminated(rows, items, size=13):
    """{doc_id: (words, hit words, items, verdict)}."""
    windows = {}
    for item, text in items:
        words = TERMS.findall(lowered(text))
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    out = {}
    for doc, text in rows:
        words = TERMS.findall(lowered(text))
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        out[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def measures(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = SPACED.findall(text)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))
