"""Personal data and secrets are replaced by made-up values of the same form.

Every letter or digit of a detected value is turned within its own alphabet
(digits, vowels or consonants of its script, hexadecimal letters), by an amount
that depends on a secret key and on all characters before it.  So a value always
gets the same surrogate, in every text, and different values of one form get
different ones.  Case, length and separators stay, as do what tells the form
apart: a phone's country code, a card's first digit and check digit, an address's
valid numbers, and the last letter of a name, which carries its gender in many
languages.  Common names change places with others of their gender, script and length
(see ``names``).  Without the key the values can't be told from the surrogates.

A person's name is recognised behind a title.  All further mentions of its parts in
the same text get the same surrogates.

Every step is a one-to-one exchange, so different values of a kind can't meet.  A check
over the whole corpus confirms it; if two did, the next key derived from the given one is taken.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.names import interchangeable
from tierline.llm.text import pack, slices

ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñýÿ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
HEX_LETTERS = "abcdef"
NAME = r"[^\W\d_a-z][^\W\d_]+(?:[-'](?!s\b)[^\W\d_]+)*"
# Numbers are sought only in stretches of digits and the marks between them.
STRETCH = re.compile(r"[+(]?\d[\d().+ /-]{5,}\d")
NUMBERS = re.compile(
    r"(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d))"
    r"|(?P<phone>(?:\+|(?<![\d.,])00(?=[1-9]\d{0,2}[ .(-]))\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)"
    # National forms: 555.123.4567, 01 23 45 67 89, 01711234567, and 030 1234567 with an area code of any length.
    r"|(?<![\d.,+-])(?:[2-9]\d\d(?P<dot>[ .])\d{3}(?P=dot)\d{4}|0[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}|0[1-9]\d{8,9}"
    r"|(?=(?:[() /-]*\d){9})(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}(?: ?[/-] ?| ))\d{3,8}(?:[ -]\d{2,5}){0,2})(?!\d))"
    r"|(?P<card>(?<![\d.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?:\d{3})?(?!\d))")
DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
MAILBOX = re.compile(r"[\w.+-]*\w$")
LONGEST_MAILBOX = 64
IBAN = re.compile(r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b")
SHORTEST_IBAN = 15
KEY = re.compile(r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b")
SECRET = re.compile(r"\b(?:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
                    r"[^\s\"']{5,}[^\s\"'.,;:]", re.IGNORECASE)
TITLES = "Mr Mrs Ms Miss Dr Prof Professor Herr Herrn Frau Monsieur Madame Mme Señor Señora Sr Sra Г-жа Г-н".split()
PERSON = re.compile(rf"\b(?:{'|'.join(TITLES)})\b\.?\s{NAME}(?:\s{NAME})?")
# A text without any of these has no secret or no titled name, which is quicker to see.
SECRET_HINTS = ("password", "passwd", "pwd", "token", "secret", "key")
TITLE_HINTS = ("Mr", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Mons", "Mada", "Mme", "Se\u00f1or", "Sr", "\u0413-")


def detect(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every personal value or secret, in order.

    Of values that overlap, the first counts, and of those with one start the longest.
    """
    found = []
    if "@" in text:
        for m in DOMAIN.finditer(text):
            if box := MAILBOX.search(text, max(0, m.start() - LONGEST_MAILBOX), m.start()):
                found.append((box.start(), m.end(), "email"))
    if "AKIA" in text or "ASIA" in text:
        found += [(*m.span(), "key") for m in KEY.finditer(text)]
    if "=" in text or ":" in text:
        lower = text.lower()
        if any(hint in lower for hint in SECRET_HINTS):
            found += [(*m.span(), "secret") for m in SECRET.finditer(text)]
    for m in IBAN.finditer(text):
        # A word or number behind it may look like one more group of it.
        ends = [m.end(), *(k for k in range(m.end() - 1, m.start() + SHORTEST_IBAN - 1, -1) if text[k] == " ")]
        end = next((end for end in ends if _iban_rest(text[m.start():end]) == 1), None)
        if end:
            found.append((m.start(), end, "iban"))
    for part in STRETCH.finditer(text):
        found += [(*m.span(), m.lastgroup) for m in NUMBERS.finditer(text, *part.span())]
    if any(hint in text for hint in TITLE_HINTS):
        people = [(*m.span(), "person") for m in PERSON.finditer(text)]
        found += people
        names = {name for start, end, _ in people for name in text[start:end].split()[1:]}
        if names:
            forms = sorted(names | {name.upper() for name in names}, key=len, reverse=True)
            # An s may follow, as in a genitive.
            mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, forms))})(?=s?\b)")
            found += [(*m.span(), "name") for m in mention.finditer(text)]
    out, last = [], 0
    for start, end, kind in sorted(found, key=lambda value: (value[0], -value[1])):
        if start >= last:
            out.append((start, end, kind))
            last = end
    return out


def _check_digit(digits: list[int]) -> int:
    """The digit that completes a card number (every second digit doubled, from the right)."""
    doubled = (d * 2 - 9 * (d > 4) if k % 2 == 0 else d for k, d in enumerate(reversed(digits)))
    return -sum(doubled) % 10


def _iban_rest(value: str) -> int:
    """An account number's remainder by its checking rule: 1 if it is valid."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _again(step: Callable[[str], str], value: str, fits: Callable[[str], bool]) -> str:
    """``step`` repeated until the result fits as ``value`` does; one-to-one if ``step`` is."""
    value = step(value)
    while not fits(value):
        value = step(value)
    return value


def _is_hexadecimal(value: str) -> bool:
    return not re.search(r"[^\W\da-f_]", value.lower())


def _keeps_case(text: str) -> bool:
    """False for signs that share a small letter with another one, like that of the unit kelvin."""
    return all(c in (c.lower(), c.lower().upper()) for c in text)


class Surrogates:
    """Surrogates under one key."""

    def __init__(self, key: bytes):
        self.key = key
        self.names = {}
        for name, group in interchangeable().items():
            # In an order that only the key gives, each name stands for the one before it.
            order = sorted(group, key=lambda n: blake2b(n.encode(), key=key, digest_size=16).digest())
            self.names[name] = order[order.index(name) - 1]

    def _turn(self, kind: str, value: str, fixed: set[int], hexadecimal: bool = False) -> str:
        """``value`` with each character turned within its alphabet, but for the ``fixed`` places."""
        state = blake2b(kind.encode(), key=self.key, digest_size=8)
        out = []
        for k, char in enumerate(value):
            lower = char.lower()
            alphabet = next((a for a in ([HEX_LETTERS] if hexadecimal else []) + ALPHABETS
                             if lower in a and _keeps_case(char)), None)
            if alphabet and k not in fixed:
                step = 1 + int.from_bytes(state.digest()) % (len(alphabet) - 1)
                new = alphabet[(alphabet.index(lower) + step) % len(alphabet)]
                out.append(new if char == lower else new.upper())
            else:
                out.append(char)
            state.update((lower if kind == "name" else char).encode())
        return "".join(out)

    def _address(self, value: str) -> str:
        """Each number is turned among those of as many digits, so all stay valid."""
        state, out = blake2b(b"address", key=self.key, digest_size=8), []
        for part in value.split("."):
            low, high = {1: (0, 9), 2: (10, 99), 3: (100, 255)}[len(part)]
            step = 1 + int.from_bytes(state.digest()) % (high - low)
            out.append(str(low + (int(part) - low + step) % (high - low + 1)))
            state.update(part.encode() + b".")
        return ".".join(out)

    def _card(self, value: str) -> str:
        places = [k for k, c in enumerate(value) if c.isdigit()]
        new = list(self._turn("card", value, {places[0], places[-1]}))
        digits = [[int(text[k]) for k in places] for text in (value, new)]
        off = digits[0][-1] - _check_digit(digits[0][:-1])
        new[places[-1]] = str((_check_digit(digits[1][:-1]) + off) % 10)
        return "".join(new)

    def _iban(self, value: str) -> str:
        new = value[:2] + "00" + self._turn("iban", value[4:], set())
        return f"{value[:2]}{98 - _iban_rest(new):02d}{new[4:]}"

    def _common(self, name: str) -> str | None:
        """The common name that takes the place of ``name``, if that is one too."""
        return self.names.get(name.lower()) if _keeps_case(name) else None

    def _name(self, value: str) -> str:
        known = self._common(value)
        if known:
            return "".join(new.upper() if old.isupper() else new for old, new in zip(value, known))
        return "-".join(map(self._name, value.split("-"))) if "-" in value else _again(
            lambda name: self._turn("name", name, {len(name) - 1}), value, lambda name: not self._common(name))

    def replace(self, kind: str, value: str) -> str:
        if kind == "iban":
            return self._iban(value)
        if kind == "address":
            return self._address(value)
        if kind == "card":
            return self._card(value)
        if kind == "secret":
            start = re.match(r"\w+(?:-\w+)?\s*[=:]\s*[\"']?", value).end()
            secret = value[start:]
            if _is_hexadecimal(secret):
                return value[:start] + self._turn(kind, secret, set(), hexadecimal=True)
            # Other secrets don't become hexadecimal, where they could meet those.
            return value[:start] + _again(lambda text: self._turn(kind, text, set()), secret,
                                          lambda text: not _is_hexadecimal(text))
        if kind == "key":
            return value[:4] + self._turn(kind, value[4:], set())
        if kind == "phone":
            return self._turn(kind, value, set(range(re.match(r"(?:\+|00)\d{1,3}(?=\D)|\+|\(?0?\d", value).end())))
        if kind == "email":
            return self._turn(kind, value, set(range(value.rindex("."), len(value))))
        if kind == "name":
            return self._name(value)
        title, *names = re.split(r"(\s)", value)
        return title + "".join(map(self._name, names))

    def find(self, text: str) -> list[tuple[int, int, str, str]]:
        """(start, end, kind, surrogate) of every detected value, in order."""
        return [(start, end, kind, self.replace(kind, text[start:end])) for start, end, kind in detect(text)]


def detected(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """(kind, value, surrogate) of each different value in the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Surrogates(key)
        for batch in slices(batches, "text"):
            found = {(kind, value[a:b], new) for value in batch.column(0).to_pylist()
                     for a, b, kind, new in made.find(value)}
            kinds, values, new = zip(*found) if found else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (kinds, values, new)],
                                             ["kind", "value", "surrogate"])

    return (docs.select(F.col(f"`{text}`").alias("text")).where("text is not null")
            .mapInArrow(run, "kind string, value string, surrogate string").distinct())


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``, default all but the text), ``n_replaced`` and ``replaced``.

    ``replaced`` is the text with surrogates; null stays null.  Repeated rows come
    out alike, and different values of the corpus get different surrogates.
    """
    while detected(docs, key, text).groupBy("kind", "surrogate").count().where("count > 1").first():
        key = blake2b(key).digest()
    rows = pack(docs, keep or [c for c in docs.columns if c != text], _text=F.col(f"`{text}`"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Surrogates(key)
        for batch in slices(batches, "_text"):
            counts, texts = [], []
            for value in batch.column(1):
                value = value.as_py()
                found = made.find(value) if value else []
                parts, last = [], 0
                for start, end, _, new in found:
                    parts += [value[last:start], new]
                    last = end
                counts.append(len(found))
                texts.append("".join([*parts, value[last:]]) if found else value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(texts, pa.string())],
                                             ["row", "n_replaced", "replaced"])

    schema = rows.select("row", F.lit(0).cast("long").alias("n_replaced"), F.col("_text").alias("replaced")).schema
    return rows.mapInArrow(run, schema)


def documents_with_surrogates(spark: SparkSession, base: str, key: str | None = None) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets.

    Give the same secret key again to get the same surrogates in another run.  Without
    one, a random key is used and forgotten, so nobody can turn them back.
    """
    done = replace_personal_data(spark.read.parquet(f"{base}/documents.parquet"),
                                 key.encode() if key else secrets.token_bytes(32), keep=["doc_id"])
    return done.select("row.doc_id", "n_replaced", F.col("replaced").alias("text"))
