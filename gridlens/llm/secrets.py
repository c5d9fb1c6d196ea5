"""Secrets in text: known key shapes, and literals assigned to sensitive names.

Assignments of source code and configuration (`name = "literal"`, `name: literal`) are
lexed into name-literal pairs, in one pass whose time grows with the text's length alone. A
name assigned from another name takes over that one's literal, so `KEY = "..."` followed by
`api_token = KEY` marks the literal of `KEY`, and a field such as `value` counts under the
name of the object that holds it. A literal is reported if its target name and its own
make-up together score high enough.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known shapes; each match must have at least this many characters in the named group.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""(?P<value>[A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_LENGTH = 6
ACCESS = re.compile(r"(?P<value>AKIA[A-Z0-9]{16,})")
HEX = re.compile(r"(?P<value>[0-9a-f]{24,})")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

#: How strongly a part of a target name, or two neighbouring parts, suggest a secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0, "secretkey": 1.0, "authkey": 1.0,
    "encryptionkey": 1.0, "signingkey": 1.0, "masterkey": 1.0, "accountkey": 1.0, "auth": 0.7, "bearer": 0.9, "signature": 0.6,
}
#: Fields that say nothing of their own about what they hold.
HOLDERS = {"value", "data", "default", "content", "raw", "string", "text", "current"}
#: Least product of name weight and literal weight.
LEAST_SCORE = 0.45
SHORTEST_LITERAL = 8

_EVENT = re.compile(r":=|=>|[=:{}]")
#: Read backwards from an operator: blanks, a closing quote, the name.
_NAME_BACKWARDS = re.compile(r"""[ \t]*["']?([\w.-]*)""", re.ASCII)
_BLANKS = re.compile(r"[ \t]*+")
_QUOTED = {
    '"""': re.compile(r'"""(.*?)(\Z|""")', re.DOTALL), "'''": re.compile(r"'''(.*?)(\Z|''')", re.DOTALL),
    '"': re.compile(r'"((?:[^"\\\n]|\\.)*+)("?)'), "'": re.compile(r"'((?:[^'\\\n]|\\.)*+)('?)"),
}
#: An unquoted value ends where the next assignment or argument begins; it may end in the padding of base64.
_BARE = re.compile(r"""[^\s,;"'#(){}\[\]&=]++(?:={1,2}(?![^\s,;"'#)}\]&]))?""")
#: A path of names, such as `row.created_at`, which is code and no literal.
_PATH = re.compile(r"(?:[A-Za-z_]\w{0,19}\.)+[A-Za-z_]\w{0,19}", re.ASCII)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_PLACEHOLDER = re.compile(r"\$\{|<|example|changeme|your[-_ ]|placeholder|x{4}|\*{3}", re.IGNORECASE)
#: Characters of a line read back for a name.
_NAME_REACH = 160


@lru_cache(maxsize=4096)
def name_weight(name: str) -> float:
    """The weight of the most telling part, or pair of neighbouring parts, of an identifier."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    pairs = [a + b for a, b in zip(parts, parts[1:])]
    return max((NAME_WEIGHTS.get(p, 0.0) for p in parts + pairs), default=0.0)


def literal_weight(literal: str) -> float:
    """0 for words, sentences and placeholders, up to 1 for long varied strings."""
    if len(literal) < SHORTEST_LITERAL or re.search(r"\s", literal) or _PLACEHOLDER.search(literal):
        return 0.0
    kinds = sum(bool(re.search(k, literal)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    if kinds < 2:
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, entropy / 3.5)


def _value(text: str, at: int, unclosed: dict[str, int]) -> tuple[int, int, bool] | None:
    """Span of the literal or name that starts at `at`, and whether it is quoted.

    `unclosed` remembers up to where a kind of quote is known to have no end.
    """
    quote = text[at : at + 1]
    if quote not in _QUOTED:
        bare = _BARE.match(text, at)
        return bare and (*bare.span(), False)
    quote = quote * 3 if text.startswith(quote * 3, at) else quote
    if at < unclosed.get(quote, 0):
        return None
    quoted = _QUOTED[quote].match(text, at)
    if not quoted[2]:
        unclosed[quote] = quoted.end()
        return None
    return *quoted.span(1), True


def _is_code(text: str, low: int, high: int) -> bool:
    """Whether an unquoted value is a call, an element or a path of names."""
    return text[high : high + 1] in ("(", "[") or bool(_PATH.fullmatch(text, low, high))


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly, through other names or inside an object of that name."""
    constants: dict[str, tuple[int, int]] = {}
    unclosed: dict[str, int] = {}
    owners, owner = [""], ""  # names of the objects around this place; name of an object about to open
    found, at = [], 0
    while event := _EVENT.search(text, at):
        at = event.end()
        if event[0] == "{":
            owners.append(owner or owners[-1])
            owner = ""
            continue
        if event[0] == "}":
            if len(owners) > 1:
                owners.pop()
            continue
        start = event.start()
        name = _NAME_BACKWARDS.match(text[max(0, start - _NAME_REACH) : start][::-1])[1][::-1].lstrip("0123456789.-")
        if not name:
            continue
        begin = _BLANKS.match(text, at).end()
        value = _value(text, begin, unclosed)
        if not value:
            owner = name if text[begin : begin + 1] == "{" else ""
            continue
        low, high, quoted = value
        span = (low, high)
        if not quoted:
            at = high  # nothing in an unquoted value is assigned anew
            span = constants.get(text[low:high], span)
        constants[name] = span
        weight = name_weight(owners[-1] if name.lower() in HOLDERS else name)
        if weight and (quoted or span != (low, high) or not _is_code(text, low, high)) and weight * literal_weight(text[slice(*span)].strip()) >= LEAST_SCORE:
            found.append(span)
    return found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch made one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def secret_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself), by start and kind; offsets count code points.

    Assigned literals are added unless known shapes cover all of them; they may overlap these.
    """
    if not text:
        return []
    found = []
    assigns = ":" in text or "=" in text
    if assigns:
        found += [("assign", *m.span(), m.start("value")) for m in ASSIGN.finditer(text)
                  if len(m["value"]) >= ASSIGN_LENGTH]
    for kind, shape in (("access", ACCESS), ("hex", HEX)):
        found += [(kind, *m.span(), m.start()) for m in shape.finditer(text)]
    if assigns:
        known = _joined([(s[1], s[2]) for s in found])
        for start, end in sorted(set(assigned_literals(text))):
            place = bisect_right(known, (start, math.inf)) - 1
            if place < 0 or known[place][1] < end:
                found.append(("literal", start, end, start))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _texts(text: str) -> Column:
    """A text column as bytes: a batch of texts is then decoded one by one, not held twice."""
    return F.col(text).cast("binary")


def _decoded(data: bytes | None) -> str | None:
    return None if data is None else data.decode("utf-8", "replace")


def spans(text: str = "text") -> Column:
    """The secrets of a text column as an array of `kind`, `start`, `end`, `value`; empty for null texts."""
    names = ("kind", "start", "end", "value")

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, value: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(names, s)) for s in secret_spans(_decoded(t))])

    return find(_texts(text))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by `[secret]`."""
    done, out = 0, []
    for _, _, end, value in sorted(secret_spans(text), key=lambda s: s[3]):
        if value >= done:
            out += [text[done:value], "[secret]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def redacted(text: str = "text") -> Column:
    """A text column without its secrets; other texts, and null, stay as they are."""
    @F.pandas_udf("binary")
    def cut(texts: pd.Series) -> pd.Series:
        def one(data: bytes | None) -> bytes | None:
            whole = _decoded(data)
            rest = redact(whole)
            return data if rest is whole else rest.encode()
        return texts.map(one)

    return cut(_texts(text)).cast("string")


def find_secrets(documents: DataFrame) -> DataFrame:
    """`doc_id` and `secrets` (kind, start, end, value) of every row; an empty list for null and empty texts."""
    return documents.select("doc_id", spans().alias("secrets"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and places of the secrets of every document (`doc_id`, `text`).

    Returns `doc_id`, `n_assign`, `n_access`, `n_hex`, `base_sha256` (of the places of these
    three kinds), `spans` (all places as kind:start:end, joined by commas) and `n_literal`.
    """
    def places(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"),
                                                                     s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != "literal")
    return find_secrets(documents).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(known), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"), count("literal"))
