"""Straightforward single-process versions of the corpus operators, which
compare everything with everything."""

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def repeated_bytes(rows, length=50):
    """rows: (doc_id, text) with unique ids."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            first[s] = min(first.get(s, doc), doc)
    out = set()
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.add((doc, len(data), sum(gone), spans, _sha(kept)))
    return out


def repeated_windows(rows, window=20):
    first = {}
    texts = {doc: WORD.findall(text or "") for doc, text in rows}
    for doc, words in texts.items():
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    out = set()
    for doc, words in texts.items():
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < (doc, i):
                gone[i : i + window] = [True] * window
        out.add((doc, len(words), sum(gone), _sha(" ".join(w for w, g in zip(words, gone, strict=True) if not g).encode())))
    return out


def shingle_sets(rows, size):
    out = {}
    for doc, text in rows:
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        out[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    return out


def components(rows, size, percent):
    """Every pair of documents is compared."""
    sets = shingle_sets(rows, size)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(d, len(sets[d]), find(d)) for d in docs}
