"""Plain Python versions of what the operators compute."""

import re
from collections import Counter


def words_of(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def repeated_words(texts, window):
    """Each text's words that no repeated window covers."""
    split = [(text or "").split() for text in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    left = []
    for w in split:
        covered = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        left.append([word for i, word in enumerate(w) if i not in covered])
    return left


def components(n, links):
    """The smallest member reachable from each of 0..n-1."""
    root = list(range(n))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(int(a)), top(int(b))))
        root[b] = a
    return [top(i) for i in range(n)]
