"""Replaces personal numbers, dates and names of accounts by pseudonyms of the same form.

A value is read as a number within its format and moved by a keyed Feistel
permutation, so equal values get equal pseudonyms in all documents, different
values different ones, and the key's holder can undo it.  A pseudonym never equals
its value: it is the next one on a single keyed cycle through the format.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.tables import corpus_table

ROUNDS = 8
#: Characters that are read as one number.
PIECE = 64

_DIGITS, _HEX = string.digits, string.digits + "abcdef"
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099


class Cycle:
    """One keyed cycle through 0 .. size - 1."""

    def __init__(self, key: bytes, kind: str, size: int):
        self.size = size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)
        self.mask = (1 << self.half) - 1
        self.hash = blake2b(f"{kind}/{size}".encode(), key=key[:64], digest_size=(self.half + 7) // 8)

    def _round(self, i: int, x: int) -> int:
        h = self.hash.copy()
        h.update(bytes([i]) + x.to_bytes((self.half + 7) // 8, "big"))
        return int.from_bytes(h.digest(), "big") & self.mask

    def _there(self, x: int) -> int:
        while True:  # walks on until it is back within the format
            left, right = x >> self.half, x & self.mask
            for i in range(ROUNDS):
                left, right = right, left ^ self._round(i, right)
            x = left << self.half | right
            if x < self.size:
                return x

    def _back(self, x: int) -> int:
        while True:
            left, right = x >> self.half, x & self.mask
            for i in reversed(range(ROUNDS)):
                left, right = right ^ self._round(i, left), left
            x = left << self.half | right
            if x < self.size:
                return x

    def step(self, x: int, by: int = 1) -> int:
        return self._back((self._there(x) + by) % self.size)


def luhn_valid(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _alphabets(kind: str, text: str) -> list[str]:
    """The characters that each position may take; one for those that stay."""
    if kind == "secret" and re.fullmatch(r"[0-9a-f]{12,}", text):
        return [_HEX] * len(text)
    classes = (_DIGITS, string.ascii_lowercase, string.ascii_uppercase)
    return [next((a for a in classes if c in a), c) for c in text]


class Pseudonymizer:
    """Finds and replaces values; `step` -1 undoes what 1 has done."""

    def __init__(self, key: bytes, step: int = 1):
        self.key, self.by, self.cycles = key, step, {}

    def _move(self, kind: str, x: int, size: int) -> int:
        cycle = self.cycles.get((kind, size))
        if cycle is None:
            cycle = self.cycles[kind, size] = Cycle(self.key, kind, size)
        return cycle.step(x, self.by)

    def text(self, kind: str, value: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Move `value` among the texts with letters and digits in the same places.

        Long ones are moved piece by piece, so that the work grows with their length only.
        """
        if len(value) > PIECE:
            return "".join(self.text(kind, value[i:i + PIECE]) for i in range(0, len(value), PIECE))
        alphabets, size, x = _alphabets(kind, value), 1, 0
        for a, c in zip(alphabets, value, strict=True):
            x, size = x * len(a) + a.index(c), size * len(a)
        if size == 1:
            return value
        shape = "".join(a[0] if len(a) > 1 else "-" for a in alphabets)
        while True:
            x = self._move(kind + shape, x, size)
            rest, out = x, []
            for a in reversed(alphabets):
                rest, i = divmod(rest, len(a))
                out.append(a[i])
            if valid(moved := "".join(reversed(out))):
                return moved

    def email(self, m: re.Match) -> str:
        return f"{self.text('email', m[1])}@{m[2]}"

    def secret(self, m: re.Match) -> str:
        return m[1] + self.text("secret", m[2])

    def card(self, m: re.Match) -> str:
        digits = re.sub(r"\D", "", m[0])
        if not 13 <= len(digits) <= 19 or not luhn_valid(digits):
            return m[0]
        moved = self.text("card", digits[1:], lambda d: luhn_valid(digits[0] + d))
        return _refill(m[0], digits[0] + moved)

    def phone(self, m: re.Match) -> str:
        before, number = (m[1], m[2]) if m[2] else (m[3], m[4])
        digits = re.sub(r"\D", "", number)
        if not 7 <= len(digits) <= 14:
            return m[0]
        # Area and exchange begin with 2-9 where the original's do.
        area, exchange = digits[0] > "1", m[4] and before != "0"
        return before + _refill(number, self.text(
            "phone", digits, lambda d: (d[0] > "1") == area and (not exchange or d[3] > "1")))

    def address(self, m: re.Match) -> str:
        octets = [int(o) for o in m[0].split(".")]
        if max(octets) > 255 or re.search(r"\b0\d", m[0]):
            return m[0]
        moved = self._move("ip", int.from_bytes(bytes(octets), "big"), 1 << 32)
        return ".".join(map(str, moved.to_bytes(4, "big")))

    def national_id(self, m: re.Match) -> str:
        def valid(d: str) -> bool:
            return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        digits = m[0].replace("-", "")
        return _refill(m[0], self.text("id", digits, valid)) if valid(digits) else m[0]

    def slashed_day(self, m: re.Match) -> str:
        """Month first where that can be; parts of one digit keep it."""
        month_first = int(m[7]) <= 12
        month, day = (int(m[7]), int(m[8])) if month_first else (int(m[8]), int(m[7]))
        try:
            x = date(int(m[9]), month, day).toordinal() - _FIRST_DAY
        except ValueError:
            return m[0]
        if not 0 <= x < _DAYS:
            return m[0]
        while True:
            x = self._move("day", x, _DAYS)
            new = date.fromordinal(_FIRST_DAY + x)
            a, b = (new.month, new.day) if month_first else (new.day, new.month)
            if (month_first or a > 12) and a < 10 ** len(m[7]) and b < 10 ** len(m[8]):
                return f"{a:0{len(m[7])}}/{b:0{len(m[8])}}/{new.year}"

    def day(self, m: re.Match) -> str:
        if m[7]:
            return self.slashed_day(m)
        order = (1, 2, 3) if m[1] else (6, 5, 4)
        year, month, day = (int(m[i]) for i in order)
        try:
            x = date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            return m[0]
        if not 0 <= x < _DAYS:
            return m[0]
        moved = date.fromordinal(_FIRST_DAY + self._move("day", x, _DAYS))
        return moved.isoformat() if m[1] else moved.strftime("%d.%m.%Y")

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with its values replaced, and how many of each kind there were."""
        counts: dict[str, int] = {}
        kinds: list[str] = []

        def moved(m: re.Match) -> str:
            kind = m.lastgroup
            new = getattr(self, kind)(PATTERNS[kind].fullmatch(m[0]))
            if new != m[0]:
                kinds.append(kind)
            return new

        if _WORTH_A_LOOK.search(text):
            text = _ANY.sub(moved, text)
        for k in kinds:
            counts[k] = counts.get(k, 0) + 1
        return text, counts


def _refill(form: str, digits: str) -> str:
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), form)


#: What each kind looks like; its method validates it.
PATTERNS = {
    "email": re.compile(r"([A-Za-z0-9][A-Za-z0-9._%+-]*)@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", re.ASCII),
    "secret": re.compile(r"((?:AKIA|(?i:password|passwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?))"
                         r"([A-Za-z0-9_/+-]{8,})", re.ASCII),
    "address": re.compile(r"\d{1,3}(?:\.\d{1,3}){3}", re.ASCII),
    "day": re.compile(r"(\d{4})-(\d\d)-(\d\d)|(\d\d)\.(\d\d)\.(\d{4})|(\d\d?)/(\d\d?)/(\d{4})", re.ASCII),
    "national_id": re.compile(r"\d{3}-\d\d-\d{4}", re.ASCII),
    "phone": re.compile(r"(\+\d{1,3}[ .-]?|(?=\(\d{3}\) ))(\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4})"
                        # National forms: 1-415-555-2671 and (415)555-2671; 01 23 45 67 89 and 020 7946 0958.
                        r"|(?<!\d-)(1[ .-]?|0|)((?<!0)(?:\([2-9]\d\d\) ?[2-9]\d\d[ .-]?|[2-9]\d\d(?:-[2-9]\d\d-"
                        r"|\.[2-9]\d\d\.| [2-9]\d\d ))\d{4}|(?<=0)(?:\d(?:[ .-]\d\d){4}"
                        r"|\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}))(?!-\d)", re.ASCII),
    "card": re.compile(r"\d(?:[ -]?\d){12,18}", re.ASCII),
}
#: One scan for all kinds.  A value doesn't begin or end within a longer word or number.
_ANY = re.compile("|".join(
    f"(?<![A-Za-z0-9])(?<![0-9]\\.)(?P<{kind}>{re.sub(r'(?<!\\)\((?!\?)', '(?:', p.pattern)})(?![A-Za-z0-9]|\\.[0-9])"
    for kind, p in PATTERNS.items()), re.ASCII)
_WORTH_A_LOOK = re.compile(r"[0-9@=:]")


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """One row per document: doc_id, text, found (values replaced, by kind).

    Replaces e-mail accounts, phone numbers, payment cards with a right check digit,
    IPv4 addresses, national ids, calendar dates and secrets; all other text stays
    as it is.  NULL texts stay NULL; repeated rows keep their number; other columns
    are ignored.  Work is spread by document, so shared values need no shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cipher = Pseudonymizer(key)
        for batch in batches:
            done = [(None, {}) if t is None else cipher.replace(t) for t in (t.as_py() for t in batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t for t, _ in done], pa.string()),
                 pa.array([list(c.items()) for _, c in done], pa.map_(pa.string(), pa.int64()))],
                ["doc_id", "text", "found"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, text string, found map<string,long>")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """`documents` with pseudonyms under the key in the setting custodian.pseudonym.key.

    Without that setting a new key is drawn, and pseudonyms agree within this result only.
    """
    from secrets import token_hex

    key = spark.conf.get("custodian.pseudonym.key", None) or token_hex(32)
    return pseudonymize(corpus_table(spark, root, "documents"), key.encode())
