"""Personal data in texts: addresses, card and phone numbers.

Strict patterns find well-formed e-mail addresses, IP addresses, card numbers and international phone
numbers.  Loose patterns then propose further spans, such as phone numbers without country code or
addresses written with "at" and "dot".  Boosted trees judge those by their format and the words around
them, and a span is added when its score passes a threshold calibrated for few false alarms.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoutbook.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
#: An e-mail address is a run of the first characters, "@", and a domain.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Loose patterns: numbers in groups, and addresses with words for their signs.
NUMBER = re.compile(r"(?<![\w+.,/:@-])\(?[0-9][0-9 ()./-]{5,26}[0-9](?![\w@/-]|[.,:][0-9])")
#: Single card and phone numbers that other numbers may stand beside; matches of a lookahead can overlap.
BEFORE, AFTER = r"(?<![\w.@-])(?<![^0-9]/)", r"(?![\w@-]|/[^0-9]|[.,:][0-9])"
SINGLE_CARD = re.compile(rf"{BEFORE}(?=([0-9]{{12,19}}{AFTER}|[2-6][0-9]{{3}}([ -])(?:[0-9]{{4}}\2[0-9]{{4}}\2[0-9]{{4}}|[0-9]{{6}}\2[0-9]{{4,5}}){AFTER}))")
SINGLE_PHONE = re.compile(rf"{BEFORE}(?=((?:\+1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{AFTER}))")
ABROAD = re.compile(r"\+(?!1[^0-9])[0-9][ ().0-9-]+[0-9]")
SPELLED = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63} ?(?:\[at\]|\(at\)|\{at\}|\bat\b) ?[A-Za-z0-9-]{1,63}"
                     r"(?: ?(?:\[dot\]|\(dot\)|\{dot\}|\bdot\b|\.) ?[A-Za-z0-9-]{2,63}){1,4}", re.I)
SPELLED_SIGN = re.compile(r"[\[({ ]at[\])} ]", re.I)
#: Words before a span that speak for a phone number, a card number, an address, or something else.
CUES = tuple(re.compile(rf"\b(?:{words})\b\W*(?:\w+\W+)?$", re.I) for words in (
    r"tel|telephone|phone|call|fax|mobile|cell|whatsapp|telefon|t[eé]l[eé]fono|t[eé]l[eé]phone|ring",
    r"card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    r"mail|e-mail|email|contact|write|reach|address|kontakt|correo",
    r"order|invoice|isbn|version|id|no|nr|number|serial|ref|account|date|total|item|code|lot|patent|article|page|of"))
CONTEXT = 40
#: Labelled spans made for fitting and for calibration, and the share of right ones above a threshold.
TRAINING_SPANS, PRECISION = 4000, 0.99


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from each "@" so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


class Covered:
    """Spans of a text, to ask whether others overlap them without comparing each with each."""

    def __init__(self, spans: list[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [a for a, _ in spans]
        self.ends = list(accumulate((b for _, b in spans), max))

    def overlaps(self, start: int, end: int) -> bool:
        k = bisect_left(self.starts, end)
        return k > 0 and self.ends[k - 1] > start

    def reaches_past(self, start: int, end: int) -> bool:
        """Whether a span begins before start and goes on to end or further."""
        k = bisect_left(self.starts, start)
        return k > 0 and self.ends[k - 1] >= end

    def add(self, start: int, end: int) -> None:
        """Add a span that overlaps no other."""
        k = bisect_left(self.starts, start)
        self.starts.insert(k, start)
        self.ends.insert(k, end)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed personal data: (start, kind number, end); matches of one kind do not overlap."""
    spans = []
    if "@" in text:
        spans += [(a, 0, b) for a, b in email_spans(text)]
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans to judge; they may overlap, as a number can stand beside others in one run of digits."""
    found = []
    if DIGIT.search(text):
        found = [m.span() for m in NUMBER.finditer(text) if 7 <= len(DIGIT.findall(m[0])) <= 19]
        found += [m.span(1) for m in SINGLE_CARD.finditer(text) if luhn("".join(DIGIT.findall(m[1])))]
        phones = [m.span(1) for m in SINGLE_PHONE.finditer(text)]
        if "+" in text:
            for m in ABROAD.finditer(text):  # its end is unclear, so every group may be the last
                ends = [m.start() + g.end() for g in re.finditer(r"[0-9]+(?= |$)", m[0][:32])]
                phones += [(m.start(), b) for b in ends if 9 <= len(DIGIT.findall(text[m.start():b])) <= 15]
        whole = Covered([(a, b) for a, b in phones if text[a] == "+"])
        found = [(a, b) for a, b in dict.fromkeys(found + phones) if not whole.reaches_past(a, b)]
    if SPELLED_SIGN.search(text) and re.search(r"dot|\.[A-Za-z]", text, re.I):
        found += [m.span() for m in SPELLED.finditer(text)]
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and cues around it."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    return [len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes), span.count(" "), span.count("-"), span.count("."),
            span.count("/"), "(" in span and ")" in span, digits[:1] == "0", bool(digits) and luhn(digits),
            sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups), re.search(r"[A-Za-z]", span) is not None,
            re.search(r"[\[({]at[\])}]", span, re.I) is not None, re.search(r"\bdot\b", span, re.I) is not None,
            re.search(r"(?:com|org|net|edu|de|fr|es|io|gov|info)$", span, re.I) is not None,
            *(cue.search(before) is not None for cue in CUES), before[-1:] in "#$€£", text[end:end + 1] in "%€$£"]


def made_up_span(pick: random.Random) -> tuple[str, int, int, int]:
    """A made-up text, a span in it and its kind number, or -1 for something harmless."""
    def d(n: int) -> str:
        return "".join(pick.choices("0123456789", k=n))

    def word() -> str:
        return "".join(pick.choices("abcdefghiklmnoprstuvw", k=pick.randint(3, 9)))

    kind = pick.choice([0, 2, 3, -1, -1, -1])
    if kind == 0:
        at, dot = pick.choice([("[at]", "[dot]"), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", " (dot) "), (" at ", " dot ")])
        span, cues = f"{word()}{at}{word()}{dot}{pick.choice(['com', 'org', 'net', 'de', 'fr', 'es', 'edu'])}", ["mail", "contact", "write to", "", ""]
    elif kind == 2:
        body = pick.choice("3456") + d(14)
        body += next(c for c in "0123456789" if luhn(body + c))
        span, cues = pick.choice([".", "/", " - ", "", " ", "-"]).join(body[i:i + 4] for i in range(0, 16, 4)), ["card", "visa", "credit card", "", ""]
    elif kind == 3:
        span = pick.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"0{d(2)} {d(4)} {d(4)}",
                            f"0{d(3)}/{d(6)}", f"0{d(1)} {d(2)} {d(2)} {d(2)} {d(2)}", f"0{d(10)}",
                            f"+1 ({d(3)}) {d(3)}-{d(4)}", f"+{pick.randint(20, 99)} {d(2)} {d(4)} {d(4)}"])
        cues = ["phone", "call", "tel", "fax", "mobile", "tel"] if re.fullmatch(r"0?\d+|[\d/]+", span) else ["phone", "call", "tel", "", ""]
    else:
        span = pick.choice([f"20{d(2)}-0{pick.randint(1, 9)}-{pick.randint(10, 28)}", f"{pick.randint(10, 28)}.{pick.randint(10, 12)}.20{d(2)}",
                            d(pick.randint(7, 19)), f"978-{d(1)}-{d(4)}-{d(4)}-{d(1)}", f"{d(3)} {d(3)} {d(3)}", f"{d(1)}.{d(2)}.{d(4)}",
                            f"{d(4)}-{d(4)}", f"{d(4)} {d(4)} {d(4)} {d(4)}", f"{d(4)}/{d(5)}", f"19{d(2)} - 20{d(2)}",
                            f"{word()} at {word()}. {word().title()}", f"{word()} at {word()} dot {word()}"])
        digits = "".join(DIGIT.findall(span))
        if len(digits) >= 12 and span[-1].isdigit() and luhn(digits):  # that would be a card number
            span = span[:-1] + str((int(span[-1]) + 1) % 10)
        cues = ["order", "invoice", "isbn", "version", "date", "", "", "", "total"]
    before = " ".join(word() for _ in range(pick.randint(1, 6))) + " " + pick.choice(cues)
    before = before.rstrip() + pick.choice([" ", " ", ": "])
    return before + span + pick.choice([" ", ". ", ", "]) + word(), len(before), len(before) + len(span), kind


def fit_judges(seed: int = 1) -> dict[int, tuple[BoostedTrees, float]]:
    """For each kind with loose spans: trees and the least log odds at which a span is added."""
    pick = random.Random(seed)
    made = [made_up_span(pick) for _ in range(2 * TRAINING_SPANS)]
    rows = np.array([features(text, a, b) for text, a, b, _ in made], float)
    kinds = np.array([k for *_, k in made])
    judges = {}
    for kind in (0, 2, 3):
        labels = (kinds == kind).astype(float)
        trees = BoostedTrees(trees=30).fit(rows[:TRAINING_SPANS], labels[:TRAINING_SPANS])
        odds, right = trees.score(rows[TRAINING_SPANS:]), labels[TRAINING_SPANS:]
        order = np.argsort(-odds)
        precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(precision >= PRECISION)
        judges[kind] = trees, max(float(odds[order[enough[-1]]]), 0.0) if len(enough) else np.inf
    return judges


def added_spans(texts: list[str], strict: list[list[tuple[int, int, int]]],
                judges: dict[int, tuple[BoostedTrees, float]]) -> list[list[tuple[int, int, int]]]:
    """Further spans of each text that the judges accept; the surest wins where spans overlap."""
    sure = [Covered([(a, b) for a, _, b in spans]) for spans in strict]
    proposed = [(i, a, b) for i, text in enumerate(texts) for a, b in candidates(text) if not sure[i].overlaps(a, b)]
    taken = [Covered([]) for _ in texts]
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if proposed:
        rows = np.array([features(texts[i], a, b) for i, a, b in proposed], float)
        scored = []
        for kind, (trees, least) in judges.items():
            odds = trees.score(rows)
            scored += [(-odds[k], kind, *proposed[k]) for k in np.flatnonzero(odds >= least)]
        for _, kind, i, a, b in sorted(scored):
            if not taken[i].overlaps(a, b):
                taken[i].add(a, b)
                added[i].append((a, kind, b))
    return added


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, spans), one for each row of documents.

    spans: array of (kind, start, end, strict) by start and then kind, in characters with the end
    exclusive; strict tells well-formed spans from those the trees added.  documents: doc_id, text and
    any other columns, which are ignored; a null or empty text has no spans.
    """
    judges = fit_judges()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                texts = [t or "" for t in part.column(1).to_pylist()]
                strict = [strict_spans(t) for t in texts]
                rows = [sorted([(*s, True) for s in own] + [(*s, False) for s in more])
                        for own, more in zip(strict, added_spans(texts, strict, judges))]
                found = [[{"kind": KINDS[k], "start": a, "end": b, "strict": s} for a, k, b, s in row] for row in rows]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind:string,start:long,end:long,strict:boolean>>")
