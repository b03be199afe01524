"""Personal data in text: plain identifiers, and disguised ones found by deobfuscation.

Two transducers rewrite a text while recording where each piece came from: the
first undoes look-alike and invisible characters, the second spelled digits and
"at"/"dot" disguises.  Identifiers found in the rewritten text are mapped back
to the characters of the source.  Spans count code points, ends are exclusive.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from coursecast.llm.words import with_text_results

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SOME_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the card checksum holds."""
    doubled = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    return found


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers written openly, leftmost and non-overlapping within a kind."""
    found = _emails(text) if "@" in text else []
    if not _SOME_DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdecimal() for c in m[0]) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=_span_order)


def _span_order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


class Rewritten:
    """A rewritten text and, piece by piece, the source characters it stands for."""

    def __init__(self, source: str, pattern: re.Pattern, rewrite: Callable[[re.Match], str]):
        pieces, self.at, self.source, self.copied, size, done = [], [], [], [], 0, 0

        def add(piece: str, start: int, end: int, copied: bool) -> None:
            nonlocal size
            if piece:
                self.at.append(size)
                self.source.append((start, end))
                self.copied.append(copied)
                pieces.append(piece)
                size += len(piece)

        for m in pattern.finditer(source):
            new = rewrite(m)
            if new != m[0]:
                add(source[done:m.start()], done, m.start(), True)
                add(new, m.start(), m.end(), False)
                done = m.end()
        self.changed = done > 0
        add(source[done:], done, len(source), True)
        self.text = "".join(pieces)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind text[start:end]; a rewritten piece counts whole."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        low = self.source[first][0] + (start - self.at[first]) * self.copied[first]
        high = self.source[last][0] + end - self.at[last] if self.copied[last] else self.source[last][1]
        return low, high


# Cyrillic and Greek letters that look like Latin ones, paired by position.
_LOOK_ALIKE = dict(zip("аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВНαοερνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhkmtbhAEOPCYXIJSKMTBHaoepvikABEZHIKMNOPTYX", strict=True))
# Signs used in place of a full stop, a hyphen and a space.
_SIGNS = {**dict.fromkeys("․。。·∙•", "."), **dict.fromkeys("‐‑‒–—−", "-"), **dict.fromkeys("\u00a0\u2007\u2009\u202f", " ")}
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
_ODD_CHARACTER = re.compile(f"[{''.join(_LOOK_ALIKE)}{''.join(_SIGNS)}{_INVISIBLE}\uff01-\uff5e]"
                            "|[^\\W\\x00-\\x7fa-zA-Z](?<=\\d)|[\U0001d400-\U0001d7ff]")


def _plain_character(m: re.Match) -> str:
    char = m[0]
    if char in _INVISIBLE:
        return ""
    digit = unicodedata.digit(char, None)
    return _LOOK_ALIKE.get(char) or _SIGNS.get(char) or (unicodedata.normalize("NFKC", char) if digit is None else str(digit))


_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = f"(?a:{'|'.join(_DIGITS)})"
# Last labels that make bare "at" and "dot" words an address rather than prose.
_ENDINGS = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|eu|us|ca|ch|at|be|pl|ru|br|in|jp|cn|au|me|dev|ai"
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|\s+dot\s+)"
_DISGUISE = re.compile(
    rf"(?=[\s\[({{<])(?:(?P<at>(?<!\s){_OPEN}(?:at|@){_CLOSE}(?=[a-z0-9])"
    rf"|(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)*{_DOT}(?:{_ENDINGS})\b))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9])))"
    rf"|\b(?=[efnopstz])(?:(?P<plus>plus\s+(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<digits>{_DIGIT}(?:[\s,-]+{_DIGIT})*\b(?:\s+(?=[0-9]))?))", re.IGNORECASE)


def _plain_words(m: re.Match) -> str:
    if m["digits"]:
        return "".join(_DIGITS[w.lower()] for w in re.findall("[A-Za-z]+", m[0]))
    return "@" if m["at"] else "." if m["dot"] else "+"


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are undone and that touch no plain one."""
    layers, now = [], text
    if not text.isascii() and _ODD_CHARACTER.search(text):
        layers.append(Rewritten(now, _ODD_CHARACTER, _plain_character))
        now = layers[-1].text
    layers.append(Rewritten(now, _DISGUISE, _plain_words))
    now = layers[-1].text
    if not any(layer.changed for layer in layers):
        return []
    found: list[Span] = []
    taken = sorted((start, end) for start, end, _ in plain)
    for start, end, kind in plain_identifiers(now):
        for layer in reversed(layers):
            start, end = layer.span(start, end)
        near = bisect_right(taken, (start, len(text) + 1))
        if not any(s < end and start < e for s, e in taken[max(0, near - len(KINDS)):near + 1]):
            found.append((start, end, kind))
    return found


def find_identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain and disguised identifiers of one text; NULL is an empty text."""
    plain = plain_identifiers(text or "")
    return plain, disguised_identifiers(text or "", plain)


def mask(text: str, spans: list[Span]) -> str:
    """Put ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each span; overlapping ones become one."""
    pieces, done = [], 0
    merged: list[list] = []
    for start, end, kind in sorted(spans, key=_span_order):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end, kind])
    for start, end, kind in merged:
        pieces += [text[done:start], f"[{kind.upper()}]"]
        done = end
    return "".join([*pieces, text[done:]])


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=_span_order))


def _report(texts: pa.Array) -> dict[str, list]:
    out: dict[str, list] = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_disguised")}
    for scalar in texts:
        plain, disguised = find_identifiers(scalar.as_py())
        for kind in KINDS:
            out[f"n_{kind}"].append(sum(s[2] == kind for s in plain))
        out["base_sha256"].append(hashlib.sha256(written(plain).encode()).hexdigest())
        out["spans"].append(written(plain + disguised))
        out["n_disguised"].append(len(disguised))
    return out


def report_personal_data(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add counts of plain identifiers, a digest of their spans, all spans, and the number of disguised ones.

    NULL and empty texts have none.  Columns of these names already there are replaced.
    """
    return with_text_results(docs, _report, "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                             "base_sha256 string, spans string, n_disguised bigint", keep, text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every identifier in ``text`` by its kind; NULL stays NULL, all other columns are kept."""
    def masked(texts: pa.Array) -> dict[str, list]:
        out = []
        for scalar in texts:
            value = scalar.as_py()
            plain, disguised = find_identifiers(value)
            out.append(mask(value, plain + disguised) if plain or disguised else value)
        return {text: out}

    return with_text_results(docs, masked, f"`{text}` string", text=text).select(*docs.columns)
