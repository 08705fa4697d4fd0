"""Plain Python versions of the text measures, written for clarity and used on small tables only."""

import hashlib
import re
import string
from collections import Counter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def passages(text, items, length=10):
    """(words, words hit, sorted items with an occurring window) of a text against (id, text) items."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(length, len(w))
        wanted = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in wanted:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def quality(text):
    """(words, characters in words, symbols, repeated lines, words in repeated windows)."""
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            inside |= set(range(i, i + 5))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def secrets(text):
    """Sorted (start, order of the kind, end) of secrets of a known form."""
    text = text or ""
    found = []
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    found += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def similar(docs, threshold=0.8):
    """{doc_id: (smallest doc_id of its class, number of different similar shingle sets)}."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").translate(LOWER)
        words = SPACED.findall(words)
        n = min(5, len(words))
        found = frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else None
        sets.setdefault(found or ("alone", doc_id), []).append(doc_id)
    label = {s: s for s in sets}

    def root(s):
        while label[s] is not s:
            s = label[s]
        return s
    links, holders = Counter(), {}
    for s in sets:
        if isinstance(s, frozenset):
            near = Counter(o for x in s for o in holders.get(x, ()))
            for other, shared in near.items():
                if shared >= threshold * (len(s) + len(other) - shared):
                    links[s] += 1
                    links[other] += 1
                    label[root(s)] = root(other)
            for x in s:
                holders.setdefault(x, []).append(s)
    least = {}
    for s, ids in sets.items():
        least[root(s)] = min([*ids, *([least[root(s)]] if root(s) in least else [])])
    return {i: (least[root(s)], links[s]) for s, ids in sets.items() for i in ids}
