"""Find e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what stands alone. Numbers that run into each other, or are written in
another notation, need a decision on where each begins and ends. There a semi-Markov
conditional random field scores whole candidate spans (form, number of digits, check
digit, neighbours) and picks the best division into spans and types at once. It is trained
on a bounded number of spans that the patterns find, rewritten and joined in ways the
patterns miss, and on spoiled copies that must be left alone.
"""

from __future__ import annotations

import heapq
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*+")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NATIONAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[-. ][0-9]{4}|[0-9]{3}([-. ])[0-9]{3}\1[0-9]{4}")
#: Where a span may hide: digits with separators, or a word around an @.
NUMBERS = re.compile(r"[+(]?[0-9][\x20().0-9+-]*[0-9]")
UNITS = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
MOST_UNITS = 24
#: Units whose spans are scored at a time.
BLOCK_UNITS = 1000
TRAINING_SPANS = 200
EPOCHS = 6

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in found.split("."))
    digits = _digits(found) if kind in ("card", "phone") else ""
    return kind == "email" or (13 <= len(digits) <= 19 and luhn_valid(digits) if kind == "card" else 9 <= len(digits) <= 15)


def _email_spans(text: str) -> Iterator[Span]:
    """What the e-mail pattern finds, from each @ outwards: long words cost one pass only."""
    last, at = 0, text.find("@")
    while at >= 0:
        name = _MAIL_NAME.match(text[last:at][::-1]).end()
        host = _MAIL_HOST.match(text, at) if name else None
        if host:
            yield "email", at - name, host.end()
        last = host.end() if host else at + 1
        at = text.find("@", last)


def pattern_spans(text: str) -> list[Span]:
    """Valid matches of the fixed patterns, by kind and start."""
    kinds = (KINDS[1:3] if re.search("[0-9]", text) else []) + (["phone"] if "+" in text else [])
    return [*_email_spans(text), *((k, m.start(), m.end()) for k in kinds for m in PATTERNS[k].finditer(text) if _valid(k, m[0]))]


def _forms(span: str) -> list[bool]:
    """Which forms of personal data a whole span has; the fifth is a refinement of the third."""
    n = len(_digits(span))
    phone = 9 <= n <= 15 and PATTERNS["phone"].fullmatch(span) is not None
    return [
        "@" in span and PATTERNS["email"].fullmatch(span) is not None,
        span.count(".") == 3 and PATTERNS["ip"].fullmatch(span) is not None and _valid("ip", span),
        phone,
        13 <= n <= 19 and PATTERNS["card"].fullmatch(span) is not None and luhn_valid(_digits(span)),
        phone and n == 11 and NATIONAL_PHONE.fullmatch(span[2:].strip()) is not None,
        n == 10 and NATIONAL_PHONE.fullmatch(span) is not None,
    ]


def _features(text: str, start: int, end: int, forms: list[bool]) -> list[float]:
    """Features of a whole span and its neighbours."""
    beside = text[start - 1 : start] + text[end : end + 1]
    touches = any(c.isalnum() for c in beside)
    return [1.0, *forms, touches, end - start == 1, any(forms)]


class SemiMarkovCrf:
    """Divides a text into spans of the four kinds and single units of none.

    A span has at most 24 units (runs of digits or letters, or other characters). Label 0
    is for units outside; labels follow ``KINDS``.
    """

    def __init__(self):
        size = len(_features("", 0, 0, _forms("")))
        self.weights = np.zeros((len(KINDS) + 1, size))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def lattice(self, text: str, units: list[tuple[int, int]], first: int = 0, last: int | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Single units and longer intervals ``(i, j)`` with the form of a span; their features.

        Only those that start at the units from ``first`` up to ``last``.
        """
        edges, rows = [], []
        for i, (start, _) in enumerate(units[first:last], first):
            for j in range(i + 1, min(i + MOST_UNITS, len(units)) + 1):
                end = units[j - 1][1]
                forms = _forms(text[start:end])
                if j == i + 1 or any(forms):
                    edges.append((i, j))
                    rows.append(_features(text, start, end, forms))
        return edges, np.array(rows).reshape(len(edges), -1)

    def _scores(self, edges: list[tuple[int, int]], features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights.T
        scores[[j - i > 1 for i, j in edges], 0] = -np.inf
        scores[features[:, -1] == 0, 1:] = -np.inf  # without a form it is no span
        return scores

    def learn(self, edges: list, features: np.ndarray, truth: dict[tuple[int, int], int], state: list[np.ndarray]) -> None:
        """One step up the log-likelihood of the true division."""
        n, labels = max(j for _, j in edges), len(self.weights)
        scores = self._scores(edges, features)
        before, after = np.full((n + 1, labels), -np.inf), np.full((n + 1, labels), -np.inf)
        before[0, 0], after[n] = 0.0, 0.0
        for (_, j), score, (i, _) in zip(edges, scores, edges):
            before[j] = np.logaddexp(before[j], np.logaddexp.reduce(before[i][:, None] + self.moves, axis=0) + score)
        for e in range(len(edges) - 1, -1, -1):
            i, j = edges[e]
            after[i] = np.logaddexp(after[i], np.logaddexp.reduce(self.moves + scores[e] + after[j], axis=1))
        total = np.logaddexp.reduce(before[n])
        starts, ends = np.array(edges).T
        chance = np.exp(before[starts][:, :, None] + self.moves + (scores + after[ends])[:, None, :] - total)
        moved = -chance.sum(axis=0)
        weight = -chance.sum(axis=1).T @ features
        last = 0
        for e, edge in enumerate(edges):
            if edge in truth:
                moved[last, truth[edge]] += 1
                weight[truth[edge]] += features[e]
                last = truth[edge]
        for values, step, square in ((self.weights, weight, state[0]), (self.moves, moved, state[1])):
            square += step**2
            values += 0.5 * step / np.sqrt(square + 1e-6) - 1e-4 * values

    def divide(self, text: str) -> list[Span]:
        """The spans of the most likely division; memory for features does not grow with the text."""
        units = [m.span() for m in UNITS.finditer(text)]
        n, labels = len(units), len(self.weights)
        best, back = np.full((n + 1, labels), -np.inf), np.zeros((n + 1, labels, 2), np.int32)
        best[0, 0] = 0.0
        for first in range(0, n, BLOCK_UNITS):
            edges, features = self.lattice(text, units, first, first + BLOCK_UNITS)
            for (i, j), score in zip(edges, self._scores(edges, features)):
                ways = best[i][:, None] + self.moves + score
                top = ways.max(axis=0)
                for label in np.flatnonzero(top > best[j]):
                    best[j, label], back[j, label] = top[label], (i, ways[:, label].argmax())
        spans, at, label = [], n, int(best[n].argmax())
        while at:
            start, previous = back[at, label].tolist()
            if label:
                spans.append((KINDS[label - 1], units[start][0], units[at - 1][1]))
            at, label = start, previous
        return spans[::-1]


def _examples(found: list[tuple[str, str]]) -> Iterator[list[tuple[str | None, str]]]:
    """Texts in parts, each with its kind or None, made from spans that the patterns found."""
    rng = random.Random(3)
    for kind, span in found:
        other = rng.choice(found)
        yield [(kind, span)]
        yield [(kind, span), (None, " "), other]
        if kind == "phone":
            digits = _digits(span)
            area, local, line = digits[-10:-7], digits[-7:-4], digits[-4:]
            for form in (f"({area}) {local}-{line}", f"{area}-{local}-{line}", f"{area}.{local}.{line}"):
                yield [(kind, form), (None, rng.choice([" ", ", "])), other]
            yield [(None, f"{local}-{line}")]
        elif kind == "card":
            spoiled = span[:-1] + str((int(span[-1]) + rng.randint(1, 9)) % 10)
            yield [(None, spoiled)]
            yield [(None, span[:9])]
        elif kind == "ip":
            yield [(None, "9" + span.split(".", 1)[0].zfill(3) + "." + span.split(".", 1)[1])]
            yield [(None, span.rsplit(".", 2)[0])]
        else:
            yield [(None, span.split("@")[0] + "@" + span.split("@")[1].split(".")[0])]
        yield [(None, f"20{rng.randint(10, 39)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)} {rng.randint(10, 23)}")]


def train(found: list[tuple[str, str]]) -> SemiMarkovCrf | None:
    """Fit the field to spans ``(kind, text)``; None if there are none."""
    if not found:
        return None
    model, ready = SemiMarkovCrf(), []
    for parts in _examples(found):
        text, truth, at = "".join(p for _, p in parts), {}, 0
        for kind, part in parts:
            size = len(UNITS.findall(part))
            truth |= {(at, at + size): KINDS.index(kind) + 1} if kind else {(at + i, at + i + 1): 0 for i in range(size)}
            at += size
        edges, features = model.lattice(text, [m.span() for m in UNITS.finditer(text)])
        if set(truth) <= set(edges):
            ready.append((edges, features, truth))
    state = [np.zeros_like(model.weights), np.zeros_like(model.moves)]
    for epoch in range(EPOCHS):
        random.Random(epoch).shuffle(ready)
        for example in ready:
            model.learn(*example, state)
    return model


def _doubtful(text: str, taken: bytearray) -> Iterator[tuple[int, int]]:
    """Places with four digits or an @ outside the characters already taken."""
    places = [m.span() for m in NUMBERS.finditer(text)] if re.search("[0-9]", text) else []
    last, at = 0, text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start > last and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        places.append((start, end))
        last, at = end, text.find("@", end)
    for start, end in places:
        rest = "".join(c for c, used in zip(text[start:end], taken[start:end]) if not used)
        if len(_digits(rest)) >= 4 or "@" in rest:
            yield start, end


def find_spans(text: str | None, model: SemiMarkovCrf | None) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those the model adds where they leave something open."""
    text = text or ""
    base, added = pattern_spans(text), []
    if model is None or not re.search("[0-9@]", text):
        return base, added
    taken = bytearray(len(text))
    for _, start, end in base:
        taken[start:end] = b"\1" * (end - start)
    for start, end in _doubtful(text, taken):
        for kind, a, b in model.divide(text[start:end]):
            if not any(taken[start + a : start + b]):
                added.append((kind, start + a, start + b))
                taken[start + a : start + b] = b"\1" * (b - a)
    return base, sorted(added, key=lambda s: (KINDS.index(s[0]), s[1]))


def train_on(docs: DataFrame) -> SemiMarkovCrf | None:
    """Train on at most 200 spans, equally many of each kind, chosen by hash from all documents.

    None if the patterns find nothing in any document.
    """
    most = TRAINING_SPANS // len(KINDS)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[tuple[int, str]]] = {kind: set() for kind in KINDS}
        for batch in batches:
            for text in batch["text"].to_pylist():
                for kind, start, end in pattern_spans(text or ""):
                    if end - start < 100:
                        span = text[start:end]
                        kept[kind].add((xxhash.xxh3_64_intdigest(span.encode()) >> 1, span))
            kept = {kind: set(heapq.nsmallest(most, found)) for kind, found in kept.items()}
        rows = [{"kind": kind, "place": place, "span": span} for kind, found in kept.items() for place, span in found]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("place", pa.int64()), ("span", pa.string())]))

    found = docs.select(F.col("text").cast("string")).mapInArrow(spans, "kind string, place long, span string").distinct()
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("place", "span"))
    rows = found.withColumn("rank", rank).where(F.col("rank") <= most).collect()
    return train([(r.kind, r.span) for r in sorted(rows, key=lambda r: (KINDS.index(r.kind), r.rank))])


def find_personal_data(docs: DataFrame, model: SemiMarkovCrf | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``added``: arrays of ``(kind, start, end)`` in code points.

    ``base`` has the patterns' matches, ``added`` what the model finds besides; both are
    ordered by kind and start, and no added span overlaps another. Without a model one is
    trained on what the patterns find in ``docs``. Input columns with these names are replaced. A NULL
    text has no spans; an empty table stays empty.
    """
    model = model or train_on(docs)
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"base {spans}, added {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [[[dict(zip(("kind", "start", "end"), s)) for s in part] for part in find_spans(text, model)] for text in texts]
        return pd.DataFrame(rows, columns=["base", "added"])

    packed = docs.select(F.struct("*").alias("doc"), find(F.col("text").cast("string")).alias("found"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("base", "added")]
    return packed.select(*own, "found.base", "found.added")
