"""Find and mask e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the well-formed cases.  A linear-chain conditional random
field over word shapes, trained from a small labelled table, adds the looser
ones: phone numbers without a country code, cards with a mistyped digit.  Its
tags tell the first word of an item from the others, so that neighbouring items
stay apart.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.chain_field import ChainField
from riskframe.llm.words import blocks, exact_id, restored_id

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@][^ \t\n\r\f\v]*")
_RUNS = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^0-9A-Za-z]")

#: Sentences of the labelled table. {phone}, {card}, {ip} and {email} are personal; the rest is not.
SENTENCES = [
    "call me at {phone} today", "phone {phone} or write", "tel {phone}", "my number is {phone} thanks",
    "reach us on {phone}", "fax {phone} please", "and {phone} then", "mobile {phone}",
    "card {card} expires soon", "pay with {card} now", "visa {card}", "the account {card} was charged",
    "the {card} of", "server {ip} is down", "from {ip} port", "host {ip}", "in {ip} and",
    "mail {email} for help", "write to {email} now", "contact {email}", "that {email} the",
    "call {phone}, {phone} today", "phones {phone} {phone}", "{phone}; {phone}; {phone}", "{phone}, {phone}, {phone}, {phone}",
    "cards {card}, {card} expire", "visa {card} {card}", "hosts {ip}, {ip}, {ip} are down", "from {ip} {ip} port",
    "mail {email}, {email} now", "to {email} {email} {email}", "contact {email}, {phone}", "{phone} {email}",
    "in {year} we moved", "since {year} and {year} it grew", "about {count} people", "costs {price} each",
    "version {version} is out", "on {date} at {time}", "order {order} shipped", "page {count} of {count}",
    "see section {section} below", "scores {count} {count} {count} {count}", "follow {handle} online",
    "room {count} floor {count}", "population {thousands} in {year}", "chapter {section} from {year}",
    "isbn {isbn}", "between {date} and {date}", "grew {percent} in {year}", "code {mixed} here",
]
#: Formats of the slots; 9 is any digit and a any letter.
FORMATS = {
    "phone": ["(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "+99 999 999999",
              "+9 (999) 999-9999", "0999 999999", "(0999) 999999", "1-999-999-9999", "99 99 99 99 99"],
    "card": ["9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "999999999999999"],
    "ip": ["99.999.99.9", "999.999.9.99", "999.99.999.999", "9.99.99.999"],
    "email": ["aaaa@aaaaaa.aaa", "aaaa.aaaaa@aaaa.aa", "99@aaaa9.aaaaaaa.aaa", "aa9@aaaaa.aaa"],
    "year": ["1999", "2099"], "count": ["9", "99", "999", "9999"], "price": ["$99.99", "$9", "999.99"],
    "version": ["9.9", "9.9.9", "99.9.9"], "date": ["99/99/9999", "9999-99-99", "99.99.9999"],
    "time": ["99:99", "9:99"], "order": ["#99999", "99-99999", "A999999"], "section": ["9.9", "9.9.9"],
    "handle": ["@aaaaa", "@aaaa99"], "thousands": ["99,999", "9,999,999", "999999"], "percent": ["99%", "9.9%"],
    "isbn": ["999-9-99-999999-9"], "mixed": ["a9a99a9", "99aa99"],
}


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and without overlap within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            found += [("ip", run.start() + m.start(), run.start() + m.end())
                      for m in _IP.finditer(run[0]) if all(_at_most_255(x) for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and _passes_luhn(m[0]):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
                  if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _passes_luhn(card: str) -> bool:
    digits = [int(c) for c in reversed(card) if c.isdigit()]
    return 13 <= len(digits) <= 19 and (
        sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def marked_chains(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an at sign.

    Every other word is outside of personal data by definition, so the runs
    are independent given the model and can be decoded one by one.
    """
    chains: list[list[tuple[int, int]]] = []
    end = 0
    for m in _MARKED.finditer(text):
        start = m.start()
        while start > end and text[start - 1] not in " \t\n\r\f\v":
            start -= 1
        if chains and text[end:start].isspace() and "\n" not in text[end:start]:
            chains[-1].append((start, m.end()))
        else:
            chains.append([(start, m.end())])
        end = m.end()
    return chains


def _shape(word: str) -> str:
    """Digits as 9 and their count, letters as a or A; ``(212)`` becomes ``(93)``."""
    return "".join(f"9{len(x)}" if x[0].isdigit() else "a" if x.islower() else "A" if x.isupper() else x
                   for x in _RUNS.findall(word[:40]))


def features(text: str, chain: list[tuple[int, int]]) -> list[list[str]]:
    """Word-shape features of each word of a chain, with its neighbours' shapes."""
    shapes = [_shape(text[a:b].strip(",;:!?\"'")) for a, b in chain]
    digits = [sum(map(str.isdigit, text[a:b])) for a, b in chain]
    before = (text[max(0, chain[0][0] - 30):chain[0][0]].split() or ["^"])[-1].lower()
    out = []
    for i, shape in enumerate(shapes):
        apart = text[chain[i - 1][1] - 1] in ",;" if i else False
        out.append([f"shape={shape}", f"apart={apart}", f"digits={min(digits[i], 20)}", f"total={min(sum(digits), 24)}",
                    f"dots={shape.count('.')}", f"at={'@' in shape[1:]}",
                    f"last={shapes[i - 1] if i else before}",
                    f"next={shapes[i + 1] if i + 1 < len(shapes) else '$'}"])
    return out


def labelled_table(copies: int = 12, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Invented sentences with the spans of their personal data."""
    rng, rows = random.Random(seed), []
    for _ in range(copies):
        for sentence in SENTENCES:
            text, spans = "", []
            for part in re.split(r"(\{\w+\})", sentence):
                if part.startswith("{"):
                    kind = part[1:-1]
                    value = re.sub(r"a|9", lambda m: rng.choice("aeionrst" if m[0] == "a" else "0123456789"),
                                   rng.choice(FORMATS[kind]))
                    if kind in KINDS:
                        spans.append((kind, len(text), len(text) + len(value)))
                    part = value
                text += part
            rows.append((text, spans))
    return rows


@lru_cache(maxsize=1)
def trained_field() -> ChainField:
    """The field fitted to the labelled table; the same on every machine."""
    chains, tags = [], []
    for text, spans in labelled_table():
        for chain in marked_chains(text):
            chains.append(features(text, chain))
            tags.append([next((1 + 2 * KINDS.index(k) + (s < a) for k, s, e in spans if a < e and s < b), 0)
                         for a, b in chain])
    return ChainField(["other", *(f"{part} {kind}" for kind in KINDS for part in ("first", "further"))]).fit(chains, tags)


#: Digits that a span of the field must hold to count.
_DIGITS = {"email": (0, 99), "ip": (4, 12), "card": (13, 19), "phone": (7, 15)}


def _items(text: str, words: list[tuple[int, int]], kind: str) -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """First and last word of each item: one item, or several of equal shape where one would hold too many digits.

    Rows of numbers look like cards in a row, so those must also have valid check digits.
    """
    low, high = _DIGITS[kind]
    digits = [sum(map(str.isdigit, text[a:b])) for a, b in words]
    if sum(digits) > high:
        for size in range(len(words) // 2, 0, -1):
            pieces = range(0, len(words), size)
            if (len(words) % size == 0 and low <= sum(digits[:size]) <= high
                    and all(digits[p:p + size] == digits[:size] for p in pieces)
                    and (kind != "card" or all(_passes_luhn(text[words[p][0]:words[p + size - 1][1]]) for p in pieces))):
                return [(words[p], words[p + size - 1]) for p in pieces]
    return [(words[0], words[-1])]


def find_spans(texts: list[str], model: ChainField) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns, and these with the ones that the field adds."""
    base = [pattern_spans(t) for t in texts]
    owners, chains = [], []
    for i, text in enumerate(texts):
        for chain in marked_chains(text):
            owners.append(i)
            chains.append(chain)
    decoded = model.decode([features(texts[i], c) for i, c in zip(owners, chains)])
    found = [list(spans) for spans in base]
    for i, chain, tags in zip(owners, chains, decoded):
        at = 0
        while at < len(tags):
            stop = at + 1
            further = tags[at] + tags[at] % 2  # odd tags begin an item, the even one above continues it
            while stop < len(tags) and tags[at] and tags[stop] == further:
                stop += 1
            for first, last in _items(texts[i], chain[at:stop], KINDS[(tags[at] - 1) // 2]) if tags[at] else []:
                kind, (start, end) = KINDS[(tags[at] - 1) // 2], (first[0], last[1])
                while start < end and not (texts[i][start].isalnum() or texts[i][start] in "+("):
                    start += 1
                while end > start and not texts[i][end - 1].isalnum():
                    end -= 1
                low, high = _DIGITS[kind]
                value = texts[i][start:end]
                if (low <= sum(map(str.isdigit, value)) <= high
                        and (kind == "email" or not any(map(str.isalpha, value)))
                        and not any(start < e and s < end for _, s, e in base[i])):
                    found[i].append((kind, start, end))
            at = stop
    order = lambda spans: sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return [(order(b), order(f)) for b, f in zip(base, found)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def personal_data_report(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Counts and code-point spans of personal data for every row of ``docs``.

    Whole texts are read, in blocks, without a shuffle.  Null and empty texts
    have no spans; null ids and repeated rows pass through.  ``base_sha256``
    is the digest of the pattern spans, ``spans`` lists all.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            spans = find_spans(part["text"].tolist(), model)
            out = pd.DataFrame({"id": part["id"]})
            for kind in KINDS:
                out[f"n_{kind}"] = [sum(k == kind for k, _, _ in base) for base, _ in spans]
            out["base_sha256"] = [hashlib.sha256(_listed(b).encode()).hexdigest() for b, _ in spans]
            out["spans"] = [_listed(found) for _, found in spans]
            yield out

    model = trained_field()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    pairs = docs.select(exact_id(docs[id_column]), docs[text_column].alias("text"))
    return restored_id(pairs.mapInPandas(run, f"id string, {counts}, base_sha256 string, spans string"), docs, id_column)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text; null texts and other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pandas()
            clean = [masked(t, found) for part in blocks([texts.to_frame("text")])
                     for t, (_, found) in zip(part["text"], find_spans(part["text"].tolist(), model))]
            column = pa.array(clean, batch.schema.field(place).type, mask=texts.isna().to_numpy())
            yield batch.set_column(place, batch.schema.field(place), column)

    model, place = trained_field(), docs.columns.index(text_column)
    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document under ``root``."""
    return personal_data_report(spark.read.parquet(f"{root}/documents.parquet"))
