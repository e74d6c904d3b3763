"""Personal data: exact rules joined with a semi-Markov conditional random field.

The rules find e-mail addresses, IP addresses, card numbers that pass their checksum, and
international phone numbers.  The field finds what the rules miss: numbers with a wrong digit,
phones without the plus sign, addresses spelled with ``(at)`` and ``(dot)``.

Only stretches that could hold an entity are looked at.  A stretch is cut into atoms (digits,
letters, single signs), and every run of up to ``LONGEST`` atoms is a candidate segment.  Each
has features of the whole span (its shape, digit count, separators, neighbours) and a score per
kind.  Dynamic programming over segment ends then chooses boundaries and kinds together, in time
proportional to the stretch.  Rule matches have priority there and are always reported.

The weights are learned by maximum likelihood from examples rendered from templates, so no
document is needed for training.  Defined results: a null text has no findings; existing columns
with the output names are replaced.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# What the field adds is reported under kinds of its own.
LIKELY = {kind: f"likely_{kind}" for kind in KINDS}
# Atoms in a segment; an address spelled with four dots has 27.
LONGEST = 32
_RULE_BONUS = 1e3

# Each pattern starts only where a run of its characters starts, and never gives characters
# back, so long runs cost no more than their length.
_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL), re.compile(_LOCAL)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# After an at sign 80 characters are read, and then on to where no number, word or spelled address is cut.
_WHOLE = r"[A-Za-z0-9@()\[\].+_%-]*+(?: ++(?:(?=[0-9(\[.+-])|(?<=[)\]] ))[A-Za-z0-9@()\[\].+_%-]++)*+"
_STRETCH = re.compile(r"(?<![0-9(+])[+(]?[0-9][0-9 ().+-]{5,}[0-9]|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]])[^\n]{3,80}" + _WHOLE)
_ATOMS = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]", re.S)

# Made-up examples to learn from: # is a random digit, {kind:...} marks an entity.
TEMPLATES = ["call {phone:+# (###) ###-####} now", "{phone:(###) ###-####}", "{phone:###-###-####} or {phone:###-###-####}", "{phone:+## ### #######}",
             "card {card:#### #### #### ####} valid ##/##", "{card:################}", "{card:####-####-####-####}", "{card:#### ###### #####}",
             "host {ip:1##.##.1##.2#} up", "{ip:1#.#.#.##}", "mail {email:ann.lee@mail#.example.com} please", "{email:bob (at) example (dot) org} there",
             "{email:eva [at] mail [dot] example [dot] net}", "{email:li@example.org}. Then", "on ####-##-## at ##:##", "##.##.####", "version #.#.#", "pages ###-###",
             "########", "1#####.## 2#####.##", "in #### and #### there", "score 1#-1# (##)", "meet me (at) home", "user @ home in town", "####### ####### items"]


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _checksum(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def by_rule(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every match of the exact rules."""
    found, at = [], 0
    if "@" in text:
        start, again = _EMAIL
        while match := again.match(text, at) or start.search(text, at):
            found.append((match.start(), match.end(), "email"))
            at = match.end()
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and _checksum(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class SpanField:
    """Semi-Markov field without label transitions: a score per kind for each candidate segment."""

    def __init__(self) -> None:
        # one weight for each kind
        self.weights: dict[str, list[float]] = {}

    def scores(self, atoms: list[str]) -> Iterator[tuple[int, list[tuple[int, str, float, list[str]]]]]:
        """For each segment end in turn: (start, kind, score, features) of the candidates.

        Features tell of the whole span and of what stands beside it; they grow with the span from its end.
        """
        sides = ["d" if a.isdigit() else "a" if a.isalpha() else a for a in atoms]
        beside, none = ["^", *sides, "$"], [0.0] * len(KINDS)
        for j in range(1, len(atoms) + 1):
            out: list = []
            if atoms[j - 1] in " .-(+":
                yield j, out
                continue
            shape, loose, digits, at, dot = "", "", 0, False, False
            for i in range(j - 1, max(0, j - LONGEST) - 1, -1):
                atom, side = atoms[i], sides[i]
                size = len(atom) if side == "d" else 0
                shape, loose, digits = (f"d{size}" if size else side) + shape, side + loose, digits + size
                at, dot = at or atom in ("@", "at"), dot or atom in (".", "dot")
                if atom in " .-)":
                    continue
                found = ["any", f"shape{shape}", f"loose{loose}", f"digits{digits}", f"before{beside[i]}", f"after{beside[j + 1]}",
                         f"ends{side}{sides[j - 1]}", f"at{at}{dot}"]
                known = [self.weights[f] for f in found if f in self.weights]
                out.extend((i, k, s, found) for k, s in zip(KINDS, map(sum, zip(none, *known))))
            yield j, out

    def learn(self, atoms: list[str], gold: set[tuple[int, int, str]], rate: float) -> None:
        """One ascent step on the log-likelihood of a stretch, from forward and backward sums."""
        n, scores = len(atoms), dict(self.scores(atoms))
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        add = lambda values: max(values) + math.log(sum(math.exp(v - max(values)) for v in values))
        for j in range(1, n + 1):
            ahead[j] = add([ahead[j - 1], *(ahead[i] + s for i, _, s, _ in scores[j])])
        after: dict[int, list[tuple[int, float]]] = {}
        for j, found in scores.items():
            for i, _, s, _ in found:
                after.setdefault(i, []).append((j, s))
        for i in range(n - 1, -1, -1):
            behind[i] = add([behind[i + 1], *(behind[j] + s for j, s in after.get(i, []))])
        for j, found in scores.items():
            for i, kind, s, features in found:
                step = ((i, j, kind) in gold) - math.exp(ahead[i] + s + behind[j] - ahead[n])
                if abs(step) > 1e-4:
                    for f in features:
                        own = self.weights.setdefault(f, [0.0] * len(KINDS))
                        own[KINDS.index(kind)] = own[KINDS.index(kind)] * 0.9999 + rate * step

    def best(self, atoms: list[str], fixed: set[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """The best segmentation; ``fixed`` segments come first wherever they do not overlap."""
        best: list[tuple[float, int, str | None]] = [(0.0, 0, None)]
        ruled: dict[int, list[tuple[int, str]]] = {}
        for i, j, kind in fixed:
            ruled.setdefault(j, []).append((i, kind))
        for j, found in self.scores(atoms):
            here = (best[j - 1][0], j - 1, None)
            for i, kind, score in (*((i, k, s) for i, k, s, _ in found), *((i, k, _RULE_BONUS) for i, k in ruled.get(j, ()))):
                if best[i][0] + score > here[0]:
                    here = best[i][0] + score, i, kind
            best.append(here)
        out, j = [], len(atoms)
        while j:
            _, i, kind = best[j]
            if kind:
                out.append((i, j, kind))
            j = i
        return out


def train(rounds: int = 12, seed: int = 7) -> SpanField:
    """Fit the field to the rendered templates; the same seed gives the same weights."""
    field, chance = SpanField(), random.Random(seed)
    for turn in range(rounds):
        for template in chance.sample(TEMPLATES, len(TEMPLATES)):
            text = re.sub("#", lambda _: str(chance.randint(0, 9)), template)
            plain, marks = "", []
            for part in re.split(r"(\{\w+:[^}]*\})", text):
                if part.startswith("{"):
                    kind, value = part[1:-1].split(":", 1)
                    marks.append((len(plain), len(plain) + len(value), kind))
                    part = value
                plain += part
            atoms, at = _cut(plain)
            field.learn(atoms, {(at.index(a), at.index(b), kind) for a, b, kind in marks}, 0.5 / (1 + turn / 4))
    return field


def _cut(text: str) -> tuple[list[str], list[int]]:
    atoms = _ATOMS.findall(text)
    at = [0]
    for atom in atoms:
        at.append(at[-1] + len(atom))
    return atoms, at


def find(text: str, field: SpanField) -> list[tuple[int, int, str]]:
    """All findings of a text by start: every rule match and what the field adds between them."""
    rules = by_rule(text)
    found, starts = set(rules), sorted(rules)
    first = 0
    for stretch in _STRETCH.finditer(text):
        a, b = stretch.span()
        while first < len(starts) and starts[first][1] <= a:
            first += 1
        atoms, at = _cut(stretch[0])
        place = {a + offset: i for i, offset in enumerate(at)}
        inside = []
        for rule in starts[first:]:
            if rule[0] >= b:
                break
            inside.append(rule)
        fixed = {(place[s], place[e], k) for s, e, k in inside if s in place and e in place}
        found |= {(a + at[i], a + at[j], LIKELY[kind]) for i, j, kind in field.best(atoms, fixed)
                  if not any(a + at[i] < e and s < a + at[j] for s, e, _ in inside)}
    return sorted(found, key=lambda s: (s[0], [*KINDS, *LIKELY.values()].index(s[2])))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: array of (start, end, kind), in code points with the end exclusive, by start."""
    sent = docs.sparkSession.sparkContext.broadcast(train())

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in find(t or "", sent.value)] for t in texts], dtype=object)

    return docs.withColumn("pii", spans(F.col(text)))
