"""Plain restatements of what the text operators return, for small inputs."""

import hashlib
import re

import xxhash


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest reachable id of each id, by comparing all pairs."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {i: top(i) for i in ids}


def deduplicated(documents, min_chars=10):
    """(lines, dropped lines, hash of the kept text) by id."""
    key = lambda line: lower_ascii(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text in documents.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in documents.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id == min(holders.get(key(x), {doc_id}))]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out[doc_id] = (len(lines), len(lines) - len(kept), digest)
    return out


def contamination(text, items, length=13):
    """(words, hit words, ids of the items found)."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t or ""))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        wanted = split(item)
        size = min(length, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)
