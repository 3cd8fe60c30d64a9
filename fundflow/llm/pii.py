"""Personal data: patterns find e-mail and IP addresses, card and phone numbers; a skip-chain
conditional random field finds the places where the same person's data recur in another form.

The patterns' matches are observed labels.  The field's other variables are the words that repeat or
resemble a matched one: the name part of a known address, or a known number written another way.
Neighbouring words share a potential, and so do words that resemble each other, however far apart;
loopy message passing then agrees on labels across the document.  All potentials are learned from
how often shapes, neighbours and look-alikes have a label in a sample of the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
TRAINING_DOCUMENTS = 2000
ROUNDS = 10
LEAST_CHANCE = 0.5

Span = tuple[int, int, int]  # kind, start, end

# Possessive repeats keep the search linear on very long runs; what they find is the same.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_DIGITS = re.compile(r"[0-9]+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns, by kind and place; ends are exclusive."""
    spans: list[Span] = []
    last = 0
    for match in _DOMAIN.finditer(text):
        start = at = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            spans.append((0, start, match.end()))
            last = match.end()
    if not _DIGITS.search(text):
        return spans
    for match in _IP.finditer(text):
        if all(len(part := number.lstrip("0")) <= 3 and int(part or 0) <= 255 for number in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = "".join(_DIGITS.findall(match[0]))
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15:
            spans.append((3, *match.span()))
    return spans


def _likeness(word: str) -> str:
    """What look-alikes have in common: a number's digits, or the part of a word before an at sign."""
    digits = "".join(_DIGITS.findall(word))
    if len(digits) >= 6 and "@" not in word:
        return digits
    return word.partition("@")[0].strip(".,;:!?()[]<>\"'").lower()


def _shape(word: str) -> tuple[int, bool, bool]:
    digits = sum(map(len, _DIGITS.findall(word)))
    return min(digits, 20), any(c in "._%+-" for c in word.strip(".,;:!?")), digits < len(word.strip(".,;:!?"))


def _words(text: str, spans: list[Span]) -> list[tuple[int, int, str, int]]:
    """(start, end, likeness, label) of the words that match a pattern or resemble one that does."""
    labelled, known = [], set()
    for kind, start, end in spans:
        labelled.append((start, end, _likeness(text[start:end]), kind))
        known.add(labelled[-1][2])
    taken = np.zeros(0, np.int64) if not spans else np.array(sorted(x for _, s, e in spans for x in (s, e)))
    for match in _WORD.finditer(text):
        if (like := _likeness(match[0])) in known and like:
            first, final = np.searchsorted(taken, [match.start() + 1, match.end()])
            if first == final and first % 2 == 0:
                labelled.append((*match.span(), like, OTHER))
    return sorted(labelled)


class Field:
    """Potentials of the skip-chain field, as logarithms."""

    def __init__(self, texts: list[str]):
        """Counts how labels go with shapes, neighbours and look-alikes in ``texts``, one added to each count."""
        shapes: dict[tuple, Counter] = {}
        self.near = np.ones((OTHER + 1, OTHER + 1))
        self.alike = np.ones((OTHER + 1, OTHER + 1)) + 8 * np.eye(OTHER + 1)
        for text in texts:
            spans = pattern_spans(text)
            places = {s: k for k, s, _ in spans}
            for match in _WORD.finditer(text) if spans else ():
                label = next((k for s, k in places.items() if match.start() <= s < match.end()), OTHER)
                shapes.setdefault(_shape(match[0].partition("@")[0]), Counter())[label] += 1
            words = _words(text, spans)
            for a, b in zip(words, words[1:], strict=False):
                self.near[a[3], b[3]] += 1
            last: dict[str, int] = {}
            for _, _, like, label in words:
                if label != OTHER:
                    if like in last:
                        self.alike[last[like], label] += 1
                    last[like] = label
        self.shapes = {s: np.log([(c[k] + 0.2) / (c.total() + 1) for k in range(OTHER + 1)]) for s, c in shapes.items()}
        self.near, self.alike = (np.log(m * m.sum() / np.outer(m.sum(1), m.sum(0))) for m in (self.near, self.alike))

    def added_spans(self, text: str, spans: list[Span]) -> list[Span]:
        """Words that no pattern matches, but whose likely label is one of the kinds."""
        words = _words(text, spans) if spans else []
        if all(label != OTHER for *_, label in words):
            return []
        unsure = np.log(np.full(OTHER + 1, 1 / (OTHER + 1)))
        own = np.array([self.shapes.get(_shape(text[s:e]), unsure) if label == OTHER else np.where(np.arange(OTHER + 1) == label, 0, -50.0)
                        for s, e, _, label in words])
        links, last = [], {}
        for k, (_, _, like, _) in enumerate(words):
            if k:
                links.append((k - 1, k, 0))
            if like in last:
                links.append((last[like], k, 1))
            last[like] = k
        a, b, which = np.array(links).T
        tables = np.stack([self.near, self.alike])[which]
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        sent = np.zeros((len(source), OTHER + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + tables, axis=1)
            sent = 0.5 * sent + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
        chance = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
        return [(int(p.argmax()), s, e) for (s, e, _, label), p in zip(words, chance, strict=True)
                if label == OTHER and p.argmax() != OTHER and p.max() >= LEAST_CHANCE]


def fit_field(documents: DataFrame, size: int = TRAINING_DOCUMENTS) -> Field:
    """A field whose potentials come from about ``size`` documents, picked by a hash of their ids."""
    one_in = max(1, documents.count() // size)
    picked = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("doc_id", F.col("text"))
    sample = picked.where(F.octet_length("text") <= 20_000).orderBy("doc_id", "text").limit(size)
    return Field([r.text for r in sample.collect()])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def _scan(field: Field):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = np.zeros((len(batch), len(KINDS)), np.int64), [], []
            for k, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                base = pattern_spans(text)
                for kind, _, _ in base:
                    counts[k, kind] += 1
                digests.append(sha256(_listed(base).encode()).hexdigest())
                spans.append(_listed(base + field.added_spans(text, base)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in counts.T), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return scan


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every row.

    ``spans`` lists all finds as kind:start:end in code points, ends exclusive, by kind and place.
    The counts and ``base_sha256``, the digest of such a list, cover the patterns' matches alone.
    Null texts count as empty.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan(field), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    documents = read(spark, root, "documents")
    return find_personal_data(documents, fit_field(documents))
