"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, account numbers, addresses, social security numbers
and dates are found by pattern and validated.  A keyed Feistel permutation then
maps each value to another valid value of the same format, so texts keep their
length and look, and equal values stay equal across all documents.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.texts import column, each_text, free_name
from tessera.sources.tables import load_table

# The session's secret key.  Without it every call draws a new one, and equal
# values stay linked within that call's result only.
KEY_CONF = "spark.tessera.pseudonyms.key"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of the numbers below ``size``: a Feistel network, repeated until it lands there."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed = hashlib.blake2b(f"{kind}:{size}:{turn}:{right}".encode(), digest_size=32, key=key).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, alphabets: list[str], key: bytes, kind: str) -> str:
    """Permute all texts whose characters come from these alphabets, place by place."""
    value = 0
    for character, alphabet in zip(text, alphabets):
        value = value * len(alphabet) + alphabet.index(character)
    value = permute(value, math.prod(map(len, alphabets)), key, kind)
    changed = []
    for alphabet in reversed(alphabets):
        value, place = divmod(value, len(alphabet))
        changed.append(alphabet[place])
    return "".join(reversed(changed))


def _refill(form: str, characters: str, replaces: Callable[[str], bool]) -> str:
    """``form`` with the characters that ``replaces`` accepts taken from ``characters`` in turn."""
    new = iter(characters)
    return "".join(next(new) if replaces(c) else c for c in form)


def _luhn(digits: str) -> int:
    """Sum of the Luhn scheme; a multiple of ten for valid numbers."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))


def card(text: str, key: bytes) -> str | None:
    """Another card number of the same network digit, with a right check digit."""
    digits = "".join(c for c in text if c in DIGITS)
    if _luhn(digits) % 10 or not digits.strip("0"):
        return None
    body = digits[0] + permute_text(digits[1:-1], [DIGITS] * (len(digits) - 2), key, "card" + digits[0])
    return _refill(text, body + str(-_luhn(body + "0") % 10), str.isdigit)


def phone(text: str, key: bytes) -> str | None:
    """Another number with the same country code; North American rules hold for ten digits."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])", text)
    rest = text[code.end() if code else 0 :]
    digits = "".join(c for c in rest if c in DIGITS)
    if not 7 <= len(digits) <= 12:
        return None
    # Digits that may not be 0, or 0 and 1, stay so: area codes and exchanges keep their form.
    alphabets = [d if d in "01" and k in (0, 3) else "23456789" if k in (0, 3) else DIGITS for k, d in enumerate(digits)]
    return text[: len(text) - len(rest)] + _refill(rest, permute_text(digits, alphabets, key, "phone"), str.isdigit)


def address(text: str, key: bytes) -> str | None:
    """Another IPv4 address whose numbers are as long."""
    numbers = text.split(".")
    if any(int(n) > 255 or str(int(n)) != n for n in numbers):
        return None
    ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
    bounds = [ranges[len(n)] for n in numbers]
    value = 0
    for number, (low, size) in zip(numbers, bounds):
        value = value * size + int(number) - low
    form = "".join(str(len(n)) for n in numbers)
    value = permute(value, math.prod(size for _, size in bounds), key, "address" + form)
    changed = []
    for low, size in reversed(bounds):
        value, place = divmod(value, size)
        changed.append(str(low + place))
    return ".".join(reversed(changed))


def date(text: str, key: bytes) -> str | None:
    """Another day from 1900 to 2099 in the same notation; a real date only."""
    parts = re.split(r"\D", text)
    if len(parts[0]) == 4:
        orders = ["ymd"]
    else:
        orders = ["mdy", "dmy"] if "/" in text else ["dmy"]
    for order in orders:
        at = {c: k for k, c in enumerate(order)}
        try:
            day = dt.date(*(int(parts[at[c]]) for c in "ymd")).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        short = [len(p) == 1 for p in parts]
        size = LAST_DAY - FIRST_DAY + 1
        # Go on to the next day in the cycle until it fits the notation's widths and reading order.
        while True:
            day = FIRST_DAY + permute(day - FIRST_DAY, size, key, "date")
            new = dt.date.fromordinal(day)
            fields = [str(getattr(new, {"y": "year", "m": "month", "d": "day"}[c])) for c in order]
            written = [f if brief else f.zfill(len(p)) for f, brief, p in zip(fields, short, parts)]
            fits = all(len(w) == len(p) for w, p in zip(written, parts))
            if fits and (order != "dmy" or "/" not in text or new.day > 12):
                return _refill(text, "".join(written), str.isdigit)
    return None


def security_number(text: str, key: bytes) -> str | None:
    """Another US social security number; areas 000, 666 and from 900 don't exist."""
    area, group, serial = text.split("-")

    def valid(number: int) -> bool:
        return number // 10**6 not in (0, 666) and number < 900 * 10**6 and number // 10**4 % 100 > 0 and number % 10**4 > 0

    number = int(area + group + serial)
    if not valid(number):
        return None
    while not valid(number := permute(number, 900 * 10**6, key, "security")):
        pass
    return _refill(text, f"{number:09d}", str.isdigit)


def account(text: str, key: bytes) -> str | None:
    """Another IBAN of the same country with right check digits."""
    compact = text.replace(" ", "")

    def remainder(iban: str) -> int:
        return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97

    if not 15 <= len(compact) <= 34 or remainder(compact) != 1:
        return None
    body = compact[4:]
    body = permute_text(body, [DIGITS if c in DIGITS else UPPER for c in body], key, "account" + compact[:2])
    check = 98 - remainder(compact[:2] + "00" + body)
    return _refill(text, f"{compact[:2]}{check:02d}{body}", str.isalnum)


def email(text: str, key: bytes) -> str | None:
    """The same domain with a local part of the same shape."""
    local, _, domain = text.rpartition("@")
    alphabets = [next((a for a in (DIGITS, LOWER, UPPER) if c in a), c) for c in local]
    return permute_text(local, alphabets, key, "email") + "@" + domain


_EMAIL_START = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_EMAIL_END = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", re.ASCII)
_ACCOUNT_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NUMBER_START = re.compile(r"(?<![\w+])(?:\+|\()?[0-9]")
# Tried in turn where a number starts; the first that matches and is valid counts.
NUMBERS = [
    ("address", address, re.compile(r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])")),
    ("date", date, re.compile(r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})(?![\w-])")),
    ("security", security_number, re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    ("card", card, re.compile(r"[0-9](?:[ -]?[0-9]){12,18}(?!\w)")),
    ("phone", phone, re.compile(r"(?:\+[0-9]{1,3}[ .-]?)?\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?!\w)")),
    ("phone", phone, re.compile(r"\+[0-9]{1,15}(?:(?=[ .()-])\)?[ .-]?\(?[0-9]{1,12}){0,6}(?!\w)")),
]
# Digits of a number by how it starts: cards by network, phones by country code (which is not counted).
CARD_DIGITS = dict.fromkeys(["2", "35", "4", "51", "52", "53", "54", "55", "60", "64", "65"], 16)
CARD_DIGITS |= {"30": 14, "36": 14, "38": 14, "34": 15, "37": 15}
PHONE_DIGITS = dict.fromkeys(["1", "7", "44", "91"], 10) | dict.fromkeys(["31", "33", "34", "41", "48", "61"], 9)
_SEPARATOR = re.compile(r"(?<=[0-9A-Z)])[ .-]")
_GOES_ON = re.compile(r"[./-][0-9]")
_LONE_DIGITS = re.compile(r"(?<![0-9])[0-9]{1,2}(?![0-9])")


def _usual_end(kind: str, number: str) -> bool:
    """Whether a card or phone number has just the digits that its network or country gives it."""
    if kind == "card":
        digits = re.sub(r"\D", "", number)
        return len(digits) in (CARD_DIGITS.get(digits[0]), CARD_DIGITS.get(digits[:2]))
    code, *groups = re.findall(r"[0-9]+", number)
    return sum(map(len, groups)) == PHONE_DIGITS.get(code)


def _ends(kind: str, pattern: re.Pattern, match: re.Match) -> list[int]:
    """Where a number can end if its match may have run on into the next number, likeliest end first.

    An end that gives the usual count of digits comes first, then ends that
    don't cut a date or address in two, then longer matches.
    """
    text, (start, end) = match.string, match.span()
    ends = [end]
    for separator in _SEPARATOR.finditer(text, start, end):
        at = separator.start()
        # Rows of small numbers would often have a right check digit at one of many ends.
        if pattern.fullmatch(text, start, at) and not (kind == "card" and _LONE_DIGITS.search(text, start, at)):
            ends.append(at)
    if len(ends) == 1 or kind == "account":
        return sorted(ends, reverse=True)
    return sorted(ends, key=lambda e: (not _usual_end(kind, text[start:e]), bool(_GOES_ON.match(text, e)), -e))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        # A local part has 64 characters at most.
        start = _EMAIL_START.search(text, max(free, at - 64), at)
        end = _EMAIL_END.match(text, at)
        if start and end:
            yield start.start(), end.end()
            free = end.end()
        at = text.find("@", max(at + 1, free))


def find_personal(text: str) -> Iterator[tuple[int, int, str, Callable[[str, bytes], str | None]]]:
    """Candidate places of personal data: start, end, kind and pseudonym function.

    Of those with the same start, the first that is valid counts.
    """
    for start, end in _emails(text):
        yield start, end, "email", email
    for begin in _ACCOUNT_START.finditer(text):
        if match := _ACCOUNT.match(text, begin.start()):
            for end in _ends("account", _ACCOUNT, match):
                yield match.start(), end, "account", account
    for begin in _NUMBER_START.finditer(text):
        for kind, function, pattern in NUMBERS:
            if match := pattern.match(text, begin.start()):
                for end in _ends(kind, pattern, match) if kind in ("card", "phone") else [match.end()]:
                    yield match.start(), end, kind, function


def pseudonymize(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of replacements."""
    parts, free, count = [], 0, 0
    for start, end, _, function in sorted(find_personal(text), key=lambda x: x[0]):
        if start >= free and (new := function(text[start:end], key)) is not None:
            parts += [text[free:start], new]
            free, count = end, count + 1
    return "".join([*parts, text[free:]]), count


def pseudonyms(text: Column, key: str) -> Column:
    """Struct of the pseudonymized ``text`` and the number ``replaced``; a null text stays null."""
    secret = hashlib.sha256(key.encode()).digest()

    @arrow_udf("text string, replaced long")
    def of_texts(column: pa.Array) -> pa.Array:
        done = [(None, 0) if t is None else pseudonymize(t, secret) for t in each_text(column)]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
            names=["text", "replaced"],
        )

    return of_texts(text)


def replace_personal_data(docs: DataFrame, text_col: str = "text", key: str | None = None) -> DataFrame:
    """The documents with personal data in ``text_col`` replaced and ``n_replaced`` added.

    Column names ignore case.  Texts keep their length.  Without a key, that of the session is used, or a
    new one.  A column named ``n_replaced`` is replaced.
    """
    key = key or docs.sparkSession.conf.get(KEY_CONF, None) or secrets.token_hex(32)
    done = free_name(docs.columns, "done")
    rows = docs.withColumn(done, pseudonyms(column(text_col), key))
    is_text = {c: c.lower() == text_col.lower() for c in docs.columns if c.lower() != "n_replaced"}
    kept = [F.col(f"{done}.text").alias(c) if text else column(c) for c, text in is_text.items()]
    return rows.select(*kept, F.col(f"{done}.replaced").alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and how often."""
    return replace_personal_data(load_table(spark, sf_dir, "documents").select("doc_id", "text"))
