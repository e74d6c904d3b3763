"""Plain-Python statements of what the text operators must return, one text at a time."""

from __future__ import annotations

import hashlib
import re

SPACE = "\x20\x09-\x0D"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def joined(spans: list[tuple[int, int, str]], kinds: list[str]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], kinds.index(s[2])))
    return ",".join(f"{k}:{a}:{b}" for a, b, k in ordered)


def repetition(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside), failed)


def licenses(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def url(value: str | None, rules: list[tuple[str, str]]) -> tuple:
    host = path = ""
    if value and "://" in value:
        rest = value.split("://", 1)[1]
        host = lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
    fits = []
    for rule, verdict in rules:
        at, start = rule.split("/", 1)
        if (host == at or host.endswith("." + at)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def pii(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""

    def luhn(digits: str) -> bool:
        twice = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return [(m.start(), m.end(), kind) for kind, (rule, ok) in rules.items() for m in re.finditer(rule, text) if ok(m[0])]


def secrets(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), m.end(), "assign") for m in re.finditer(assign, text, re.A) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def shingles(text: str | None) -> frozenset:
    words = re.findall(f"[^{SPACE}]+", lower(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def components(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """doc_id to (set size, smallest doc_id reachable over links of similarity 0.75 or more)."""
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(sets)
    parent = {i: i for i in ids}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                ra, rb = sorted((root(a), root(b)))
                parent[rb] = ra
    return {i: (len(sets[i]), root(i)) for i in ids}


def repeated_bytes(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple]:
    """doc_id to (bytes, removed bytes, removed runs, checksum of the rest)."""
    data = {i: (t or "").encode() for i, t in rows}
    starts: dict[bytes, int] = {}
    for b in data.values():
        for s in range(len(b) - length + 1):
            starts[b[s:s + length]] = starts.get(b[s:s + length], 0) + 1
    out = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            if starts[b[s:s + length]] > 1:
                gone[s:s + length] = b"\x01" * length
        runs = len(re.findall(b"\x01+", bytes(gone)))
        out[i] = len(b), sum(gone), runs, sha(bytes(x for x, g in zip(b, gone) if not g))
    return out
