"""Finding personal data in texts: e-mail addresses, IP addresses, payment cards and
phone numbers.

Strict patterns find what is written plainly. Beyond them, loose patterns propose
candidates (numbers with other separators or without a country code, spelled-out
addresses), and boosted trees judge each by its format and context.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small

KINDS = ("email", "ip", "card", "phone")
STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # Begins at the first digit of a number and takes it whole, so that long ones cost no more.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ ()./‐-―-]{1,3}[0-9]+)*")
LOOSE_IP = re.compile(
    r"(?<![0-9])(?=([0-9]{1,3}(?: ?(?:[.,]|\[\.\]|\(\.\)|\(dot\)|\[dot\]|\bdot\b) ?[0-9]{1,3}){3})(?![0-9]))", re.IGNORECASE)
_AT = re.compile(r" ?(?:\(at\)|\[at\]) ?| at ", re.IGNORECASE)
_LOOSE_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
_LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{2,63}){1,4}", re.IGNORECASE)
CUES = re.compile(r"(?:tel|phone|call|mobile|fax|cell|whatsapp|card|visa|credit|mail|contact|write|ip|host)\W{0,3}$", re.IGNORECASE)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the strict address pattern, found from their @ signs, which keeps
    the time linear in texts with long words."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[Span]:
    """Plainly written personal data, by start and then in the order of KINDS."""
    spans = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        for kind, holds in (
            ("ip", lambda own: all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in own.split("."))),
            ("card", lambda own: 14 <= len(_digits(own)) <= 19 and luhn(_digits(own))),
            ("phone", lambda own: 10 <= len(_digits(own)) <= 15),
        ):
            spans += [(kind, *m.span()) for m in STRICT[kind].finditer(text) if holds(m[0])]
    return ordered(spans)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


class Taken:
    """Stretches of a text that are spoken for, apart from each other and in order."""

    def __init__(self, spans: list[Span] = ()):
        self.spans = []
        for span in sorted(spans, key=lambda span: span[1:]):
            if self.spans and span[1] < self.spans[-1][1]:  # as of two kinds
                self.spans[-1] = (self.spans[-1][0], max(span[2], self.spans[-1][1]))
            else:
                self.spans.append(span[1:])

    def meets(self, span: Span) -> bool:
        at = bisect_left(self.spans, (span[2],))
        return at > 0 and self.spans[at - 1][1] > span[1]

    def add(self, span: Span) -> None:
        insort(self.spans, span[1:])


def _numbers(text: str) -> Iterator[Span]:
    """Every run of neighbouring digit groups with as many digits as a card or a phone
    number has, with a bracket or plus sign before it."""
    for match in DIGIT_GROUPS.finditer(text):
        groups = [m.span() for m in re.compile("[0-9]+").finditer(text, *match.span())]
        for i, (start, _) in enumerate(groups):
            size, start = 0, start - (text[start - 1:start] in ("(", "+"))
            for first, end in groups[i:i + 19]:
                size += end - first
                if 13 <= size <= 19:
                    yield "card", start, end
                if 7 <= size <= 15:
                    yield "phone", start, end


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data; candidates may overlap."""
    found = []
    if re.search("[0-9]", text):
        found += _numbers(text)
        found += [("ip", *match.span(1)) for match in LOOSE_IP.finditer(text)]
    for at in _AT.finditer(text):
        before = max(0, at.start() - 64)
        local, domain = _LOOSE_LOCAL.search(text[before:at.start()]), _LOOSE_DOMAIN.match(text, at.end())
        if local and domain:
            found.append(("email", before + local.start(), domain.end()))
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, without what the strict patterns go by
    alone (a plus sign, an @)."""
    kind, start, end = span
    own, digits = text[start:end], _digits(text[start:end])
    groups = re.findall("[0-9]+", own)
    before, after = text[max(0, start - 20):start], text[end:end + 1]
    return [
        KINDS.index(kind), len(digits), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        own.count("("), own.count("-") + own.count("."), own.count("/"), own.count(" "),
        float(bool(digits) and luhn(digits)), len(set(digits)), float(bool(CUES.search(before))),
        float(before[-1:].isalnum() or before[-1:] in tuple("=\"'/_-.,")), float(after.isalnum() or after in tuple("\"'/_-")),
        float(bool(re.search(r"\b(?:at|dot)\b", own, re.IGNORECASE))), len(own) - len(digits),
        len(groups[0]) if groups else 0, float(any(len(group) > 3 or int(group) > 255 for group in groups)),
    ]


@dataclass
class BoostedTrees:
    """Gradient-boosted trees of depth two for a yes-or-no question.

    ``trees``: the splits (feature, limit) of the root and of its two branches, and
    the four leaves' values. ``limit`` is the least probability that counts as yes.
    """

    trees: list[tuple[list[tuple[int, float]], list[float]]] = field(default_factory=list)
    start: float = -20.0
    limit: float = 0.9

    @staticmethod
    def _leaf(x: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
        (f, at), *branches = splits
        right = (x[:, f] > at).astype(int)
        inner = np.where(right, x[:, branches[1][0]] > branches[1][1], x[:, branches[0][0]] > branches[0][1])
        return 2 * right + inner

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for splits, values in self.trees:
            total += np.array(values)[self._leaf(x, splits)]
        return 1 / (1 + np.exp(-total))


def _best_split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float]:
    """The (feature, limit) that lowers the loss most."""
    best, found = -1.0, (0, np.inf)
    for f in range(x.shape[1]):
        values, place = np.unique(x[:, f], return_inverse=True)
        g, h = (np.cumsum(np.bincount(place, w, len(values)))[:-1] for w in (slope, bend))
        gain = g**2 / (h + 1) + (slope.sum() - g)**2 / (bend.sum() - h + 1)
        if len(gain) and gain.max() > best:
            best, found = gain.max(), (f, float(values[gain.argmax()]))
    return found


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3, precision: float = 0.99) -> BoostedTrees:
    """Boost on three quarters of the rows; on the others choose the least limit (0.5
    or more) at which ``precision`` of what counts as yes is right."""
    if not 0 < y.sum() < len(y):
        return BoostedTrees()
    held = np.arange(len(y)) % 4 == 3
    model = BoostedTrees(start=float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    a, b = x[~held], y[~held]
    for _ in range(rounds):
        p = model.probability(a)
        slope, bend = b - p, p * (1 - p)
        root = _best_split(a, slope, bend)
        right = a[:, root[0]] > root[1]
        splits = [root, *(_best_split(a[side], slope[side], bend[side]) if side.any() else (0, np.inf) for side in (~right, right))]
        leaf = model._leaf(a, splits)
        values = rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, bend, 4) + 1)
        model.trees.append((splits, values.tolist()))
    p, truth = model.probability(x[held]), y[held]
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    fine = np.flatnonzero((right >= precision) & (p[order] >= 0.5))
    model.limit = float(p[order][fine[-1]]) if len(fine) else 1.1
    return model


def examples_of(text: str) -> list[tuple[list[float], int]]:
    """Candidates of a text with whether they are personal data.

    Strict matches are examples for, also in other forms that people write: phone
    numbers as at home and two in a row, addresses spelled out. Other candidates are
    examples against, as are parts of these forms and the digits of strict matches in
    forms that no one writes.
    """
    strict, rows = strict_spans(text), []
    for kind, start, end in strict:
        own = text[start:end]
        forms, pairs = [(own, 1)], []
        if kind == "phone":
            short = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", own)
            pairs = [short, "-".join(re.findall("[0-9]+", short))]
            forms = [(own.removeprefix("+"), 1), (short, 1), (short.replace(") ", ")"), 1), (pairs[1], 1), (_digits(own), 0)]
        elif kind == "card":
            digits = _digits(own)
            forms += [(".".join(re.findall("[0-9]{1,4}", digits)), 1), (digits[:-1] + str((int(digits[-1]) + 1) % 10), 0)]
        elif kind == "ip":
            forms = [(own.replace(".", dot), 1) for dot in ("[.]", " dot ", " . ")] + [(own.rpartition(".")[0] + "[.]999", 0)]
        else:
            forms = [(own.replace("@", " at ").replace(".", " dot "), 1), (own.replace("@", " at "), 1), (own.replace("@", " (at) "), 1)]
        before, after = text[max(0, start - 30):start], text[end:end + 30]
        for form, good in forms:
            at = len(before)
            rows += [(features(before + form + after, (kind, at, at + len(form))), good)]
        for form in pairs:
            twice = f"{before}{form} {form}{after}"
            for span in candidates(twice):
                if span[1] < len(before) + 2 * len(form) + 1 and span[2] > len(before):
                    rows.append((features(twice, span), int(span[0] == kind and twice[span[1]:span[2]] == form)))
    plain = Taken(strict)
    for span in candidates(text):
        if not plain.meets(span):
            rows.append((features(text, span), 0))
    return rows


def learn_personal_data(docs: DataFrame, max_documents: int = 4000) -> BoostedTrees:
    """Fit the trees on the candidates of up to ``max_documents`` texts that have a
    digit and a separator, chosen by a hash of the id. Their examples, not the texts,
    go to the driver."""
    chosen = (
        docs.where(F.col("text").rlike(r"@|[0-9]{3}")).select("doc_id", F.xxhash64("doc_id").alias("order"))
        .orderBy("order").limit(max_documents))
    keep_batches_small(docs.sparkSession)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for text in batch["text"] for row in examples_of(text or "")]
            if rows:
                yield pd.DataFrame(rows, columns=["x", "y"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").mapInPandas(gather, "x array<double>, y int")
    rows = sorted((tuple(row.x), row.y) for row in found.collect())
    if not rows:
        return BoostedTrees()
    np.random.default_rng(0).shuffle(rows)
    return fit_trees(np.array([x for x, _ in rows]), np.array([y for _, y in rows], float))


def further_spans(text: str, strict: list[Span], model: BoostedTrees) -> list[Span]:
    """Candidates that the trees accept, the likeliest first where they overlap, and
    none that overlaps a strict match."""
    plain = Taken(strict)
    free = [span for span in candidates(text) if not plain.meets(span)]
    if not free or not model.trees:
        return []
    chances, accepted, taken = model.probability(np.array([features(text, s) for s in free])), [], Taken()
    for i in np.argsort(-chances, kind="stable"):
        if chances[i] < model.limit:
            break
        if not taken.meets(free[i]):
            taken.add(free[i])
            accepted.append(free[i])
    return accepted


def find_personal_data(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with ``strict`` and ``found``: arrays of (kind, start, end) in code
    points, end exclusive, the second with what the trees add. Null texts have none.
    Columns of these names in the input are replaced."""
    keep_batches_small(docs.sparkSession)
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"strict {spans}, found {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        strict = [strict_spans(text or "") for text in texts]
        found = [ordered(own + further_spans(text or "", own, model)) for text, own in zip(texts, strict)]
        as_rows = lambda all_spans: [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in all_spans]
        return pd.DataFrame({"strict": as_rows(strict), "found": as_rows(found)})

    kept = [c for c in docs.columns if c not in ("strict", "found")]
    return docs.select(*kept, find("text").alias("__spans")).select(*kept, "__spans.strict", "__spans.found")


def redact(docs: DataFrame) -> DataFrame:
    """Replace the spans in ``found`` by their kind in angle brackets in ``text``."""
    @F.pandas_udf("string")
    def cover(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, found):
            end = None
            for span in sorted(spans, key=lambda s: -s["start"]):
                last = span["end"] if end is None else min(span["end"], end)
                text, end = f"{text[:span['start']]}<{span['kind']}>{text[last:]}", span["start"]
            out.append(text)
        return pd.Series(out)

    return docs.withColumn("text", cover("text", "found"))
