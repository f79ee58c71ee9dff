"""Personal data replaced by format-preserving pseudonyms.

Numbers, dates, addresses and secrets that pass their kind's validation are
permuted within their own format by a keyed Feistel network. The permutation
is one to one, so equal values stay equal (and linked) in all documents, and a
card number stays a valid card number. Everything else in a text is kept.
"""

from __future__ import annotations

import bisect
import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
#: Days after the twelfth of a month: written with numbers, they can be read in one order only.
CLEAR_DAYS = [n for n in range(FIRST_DAY, LAST_DAY + 1) if datetime.date.fromordinal(n).day > 12]


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed one-to-one map of 0..size-1 onto itself: a Feistel network on two digits, walked until it stays in range."""
    if size < 2:
        return value
    left = 1 << (size.bit_length() + 1) // 2
    right = -(-size // left)
    width = (size.bit_length() + 7) // 8

    def digest(turn: int, half: int) -> int:
        data = kind.encode() + bytes([turn]) + half.to_bytes(width, "little")
        out = hashlib.blake2b(data, key=key, digest_size=64).digest()
        for more in range(1, -(-width // 48)):  # long values need more bits than one digest has
            out += hashlib.blake2b(data + bytes([more]), key=key, digest_size=64).digest()
        return int.from_bytes(out, "little")

    while True:
        a, b = value % left, value // left
        for turn in range(0, ROUNDS, 2):
            a = (a + digest(turn, b)) % left
            b = (b + digest(turn + 1, a)) % right
        value = a + left * b
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Digits, a-z and A-Z change within their class and place; other characters stay."""
    classes = [("0", 10) if "0" <= c <= "9" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else None for c in text]
    value, size = 0, 1
    for c, k in zip(text, classes, strict=True):
        if k:
            value, size = value * k[1] + ord(c) - ord(k[0]), size * k[1]
    # The layout of classes is part of the format, so texts of unlike layout have permutations of their own.
    value = permute(value, size, key, kind + "".join(k[0] if k else c for c, k in zip(text, classes, strict=True)))
    out = []
    for c, k in zip(reversed(text), reversed(classes), strict=True):
        if k:
            value, digit = divmod(value, k[1])
            c = chr(ord(k[0]) + digit)
        out.append(c)
    return "".join(reversed(out))


def _refill(form: str, digits: str) -> str:
    """The digits (and capitals) put in the places of those in ``form``."""
    left = iter(digits)
    return re.sub(r"[0-9A-Z]", lambda _: next(left), form)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _card(m: str, key: bytes) -> str | None:
    d = _digits(m)
    if len(d) < 13 or d[0] == "0" or luhn_digit(d[:-1]) != d[-1]:
        return None
    new = d[0] + permute_text(d[1:-1], key, "card")
    return _refill(m, new + luhn_digit(new))


#: Country calling codes of one or two digits; all others have three.
SHORT_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)


def _phone(m: str, key: bytes) -> str | None:
    d = _digits(m)
    code = next((n for n in (1, 2) if d[:n] in SHORT_CODES), 3) if m.startswith("+") else 0
    if not 7 <= len(d) <= 15 or len(d) - code < 4:
        return None
    return _refill(m, d[:code] + permute_text(d[code:], key, "phone"))


def _ip(m: str, key: bytes) -> str | None:
    parts = [int(x) for x in m.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _ssn(m: str, key: bytes) -> str | None:
    if m[:3] in ("000", "666") or m[0] == "9" or m[4:6] == "00" or m[7:] == "0000":
        return None
    return _refill(m, permute_text(_digits(m), key, "ssn"))


def _iban(m: str, key: bytes) -> str | None:
    country, check, account = m[:2], m[2:4], re.sub(r"[ -]", "", m[4:])
    if _iban_check(country, account) != check:
        return None
    account = permute_text(account, key, "iban")
    return _refill(m, country + _iban_check(country, account) + account)


def _date(m: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.split(r"([-./])", m)
    usual, other = ("ymd", "") if len(a) == 4 else ("mdy", "dmy") if mark == "/" else ("dmy", "mdy")
    for order in filter(None, (usual, other)):
        part = dict(zip(order, (a, b, c), strict=True))
        try:
            day = datetime.date(int(part["y"]), int(part["m"]), int(part["d"])).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        if order == usual:
            day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        else:  # the pseudonym must not be readable in the usual order, where it is another date's
            day = CLEAR_DAYS[permute(bisect.bisect_left(CLEAR_DAYS, day), len(CLEAR_DAYS), key, "clear date")]
        new = datetime.date.fromordinal(day)
        part = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
        return mark.join(part[k] for k in order)
    return None


def _email(m: str, key: bytes) -> str:
    name, _, host = m.partition("@")
    return f"{permute_text(name, key, 'email')}@{host}"


def _secret(m: str, key: bytes) -> str | None:
    return permute_text(m, key, "secret") if re.search(r"[0-9]", m) else None


def _access_key(m: str, key: bytes) -> str:
    return m[:4] + permute_text(m[4:], key, "access key")


#: Pattern and replacement of each kind; at one place in a text the first that validates counts.
#: Repeats are possessive or bounded, so that a long run of characters is read once.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "secret": (r"(?i:(?<=password=)|(?<=password:)|(?<=token=)|(?<=token = \")|(?<=token: )|(?<=secret=)|(?<=api_key=)|(?<=apikey=))[A-Za-z0-9_+/.-]{8,}+", _secret),
    "access_key": (r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])", _access_key),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{10,30}+|(?:[ -][A-Z0-9]{4}){2,7}(?:[ -][A-Z0-9]{1,3})?)(?![A-Za-z0-9])", _iban),
    "ip": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _ip),
    "date": (r"(?<![0-9./-])(?:[0-9]{4}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2[0-9]{4})(?![0-9]|[./-][0-9])", _date),
    "ssn": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])", _ssn),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])", _card),
    "phone": (r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![0-9])", _phone),
}


def _shorter(m: re.Match) -> list[str]:
    """The match, then what is left of it without its last groups."""
    ends = [x.start() for x in re.finditer(r"[ .-]", m[0])]
    return [m[0], *(m[0][:end] for end in reversed(ends) if m.re.fullmatch(m.string, m.start(), m.start() + end))]


def _card_runs(m: re.Match) -> list[str]:
    """Runs of digit groups from the match's start that may be a card number, likeliest first.

    Card numbers are printed with four or more digits in each group, except the
    last of long ones. Any other layout counts only where no further digits
    adjoin, or every table of small numbers would have some.
    """
    runs = [x for x in _shorter(m) if re.fullmatch(r"(?:[0-9]{4,}[ -])*[0-9]+", x)]
    runs.sort(key=lambda x: len(re.split(r"[ -]", x)[-1]) < 4)
    around = m.string[max(0, m.start() - 2) : m.start()], m.string[m.end() : m.end() + 2]
    alone = not re.search(r"[0-9][ -]$", around[0]) and not re.match(r"[ -][0-9]", around[1])
    return [*runs, m[0]] if alone else runs


#: Kinds whose numbers are written in groups, which neighbouring groups can join: what to try at the place of a match.
GROUPED: dict[str, Callable[[re.Match], list[str]]] = {"iban": _shorter, "card": _card_runs, "phone": _shorter}


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds of what was replaced, in the order of KINDS."""
    found: list[str] = []
    taken: list[tuple[int, int, str]] = []
    rest = text  # with blanks of another kind in place of what is taken
    for kind, (pattern, replace) in KINDS.items():
        search, at, known = re.compile(pattern).search, 0, len(taken)
        while m := search(rest, at):
            at = m.start() + 1
            for part in GROUPED[kind](m) if kind in GROUPED else [m[0]]:
                new = replace(part, key)
                if new is not None:
                    at = m.start() + len(part)
                    taken.append((m.start(), at, new))
                    found.append(kind)
                    break
        if len(taken) > known:
            out, at = [], 0
            for s, e, _ in taken[known:]:
                out += [rest[at:s], "\0" * (e - s)]
                at = e
            rest = "".join([*out, rest[at:]])
    out, at = [], 0
    for s, e, new in sorted(taken):
        out += [text[at:s], new]
        at = e
    return "".join([*out, text[at:]]), found


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs(text, ...)`` with pseudonyms in ``text`` and the column ``pii_kinds``, the kinds of the values replaced.

    ``pii_kinds`` replaces a column of that name. Texts without personal data,
    null and empty texts stay as they are, with no kinds. Keep ``key`` secret:
    whoever has it can undo the pseudonyms.
    """
    secret = hashlib.blake2b(key.encode()).digest()
    docs = docs.drop("pii_kinds")
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(at)
            likely = pc.fill_null(pc.match_substring_regex(text, "[0-9@]"), False)
            rows = pc.indices_nonzero(likely).to_pylist()
            new, kinds = [], [[]] * len(text)
            for k in rows:
                changed, kinds[k] = pseudonymise(text[k].as_py(), secret)
                new.append(changed)
            text = pc.replace_with_mask(text, likely, pa.array(new, text.type))
            columns = [*batch.columns[:at], text, *batch.columns[at + 1 :], pa.array(kinds, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "pii_kinds"])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return docs.mapInArrow(replace, f"{schema}, pii_kinds array<string>")
