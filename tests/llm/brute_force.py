"""Plain one-row-at-a-time versions of the text operators, to hold their results against."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def simhash(text, size=4):
    words = spaced_words(text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(rows, radius=4):
    """rows: (id, text) -> {id: (fingerprint, smallest id reachable)}"""
    prints = {i: simhash(t) for i, t in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (f"{prints[i]:016x}", root(i)) for i in ids}


def contamination(docs, items, size=10):
    """docs, items: (id, text) -> {id: (n_words, n_hit, items)}"""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(len(words) - size + 1, 1) if words else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    lengths, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = len(words), len(hit), sorted(found)
    return out


def repeated_bytes(rows, size):
    """rows: (id, text) -> {id: (n_bytes, n_removed, n_spans, digest of the rest)}"""
    raw = {i: (t or "").encode() for i, t in rows}
    count = Counter(b[p : p + size] for b in raw.values() for p in range(len(b) - size + 1))
    out = {}
    for i, b in raw.items():
        gone = [False] * len(b)
        for p in range(len(b) - size + 1):
            if count[b[p : p + size]] > 1:
                gone[p : p + size] = [True] * size
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return out


def bigram_scores(train, texts):
    """Interpolated modified Kneser-Ney over word pairs -> {id: (n_tokens, n_known, base, score)}"""
    sequence = lambda t: ["<s>", *spaced_words(t), None]
    pairs = Counter(p for _, t in train for p in zip(sequence(t), sequence(t)[1:]))
    count, follows = Counter(), Counter()
    for (_, w), n in pairs.items():
        count[w] += n
        follows[w] += 1

    def discounts(values):
        n = [sum(v == k for v in values) for k in range(5)]
        if not all(n[1:]):
            return [0, 0.5, 1, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        raw = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        return [0, *(d if 0 <= d <= k else k / 2 for k, d in enumerate(raw, 1))]

    d2, d1 = discounts(pairs.values()), discounts(follows.values())
    after = defaultdict(list)
    for (v, _), n in pairs.items():
        after[v].append(n)
    total, vocabulary = sum(count.values()), len(count)

    rest_of_words = sum(d1[min(n, 3)] for n in follows.values())

    def unigram(w):
        if not pairs:
            return 1 / (vocabulary + 1)
        return (follows[w] - d1[min(follows[w], 3)] + rest_of_words / (vocabulary + 1)) / len(pairs)

    def bigram(v, w):
        if not after[v]:
            return unigram(w)
        rest = sum(d2[min(n, 3)] for n in after[v])
        return (pairs[v, w] - d2[min(pairs[v, w], 3)] + rest * unigram(w)) / sum(after[v])

    out = {}
    for i, t in texts:
        s = sequence(t)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (vocabulary + 1))) for w in s[1:])
        out[i] = len(s) - 1, sum(count[w] > 0 for w in s[1:]), base, sum(math.log10(bigram(v, w)) for v, w in zip(s, s[1:]))
    return out
