"""Find personal data in texts, and replace it.

Patterns propose spans.  Checks on their digits then confirm or drop them: the
range of address parts, the Luhn sum of card numbers, the mod-97 sum of bank
accounts.  Words just before a span raise or lower its score.  E-mail and IP
addresses, cards and international phone numbers stay whatever their score;
kinds that look like ordinary numbers, such as local phone numbers, stay only if
a word nearby speaks for them.

Offsets count characters.  A null or empty text has no spans.  Spans of one
kind never overlap; one of the weaker kinds gives way to any other it overlaps.
Every pattern takes time in proportion to the text, also on long runs of digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.arrays import flat_bytes, map_text
from geoweave.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "national_id")
SURE = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Length of bank account numbers by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: What follows the country and check digits; other countries' numbers end where the capitals and digits do.
IBAN_REST = {country: re.compile(r"(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (length - 4)) for country, length in IBAN_LENGTHS.items()}
OTHER_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

#: A kind's score without context; words that raise it by RAISE when they stand
#: among the CONTEXT characters before the span.
START = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "national_id": 0.3}
SPEAKS_FOR = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp"),
    "national_id": ("ssn", "social", "security", "insurance", "national"),
}
#: Words after which a number is rather an example, a part or a version.
SPEAKS_AGAINST = ("version", "example", "isbn", "serial", "order", "part")
CONTEXT, RAISE, ENOUGH = 40, 0.2, 0.5

WORD = re.compile(r"[A-Za-z]+")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod_97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards; the part before it can't reach into an earlier address."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, cut to their country's length, so that a word or number after them doesn't join in."""
    end = 0
    for m in IBAN.finditer(text):
        rest = IBAN_REST.get(m[0][:2], OTHER_REST).match(text, m.end()) if m.start() >= end else None
        if rest and passes_mod_97(text[m.start():rest.end()]):
            end = rest.end()
            yield m.start(), end


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Proposed spans that pass their kind's check."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for kind, pattern in (("local_phone", LOCAL_PHONE), ("national_id", NATIONAL_ID)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _score(text: str, kind: str, start: int) -> float:
    before = [w.lower() for w in WORD.findall(text, max(0, start - CONTEXT), start)]
    score = START[kind]
    if any(w.startswith(SPEAKS_FOR[kind]) for w in before):
        score += RAISE
    if any(w in SPEAKS_AGAINST for w in before):
        score -= RAISE
    return round(min(max(score, 0.0), 1.0), 2)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in a text, by kind, then start."""
    found: list[tuple[str, int, int, float]] = []
    taken: set[int] = set()
    for kind, start, end in _confirmed(text):
        score = _score(text, kind, start)
        if kind not in SURE and (score < ENOUGH or not taken.isdisjoint(range(start, end))):
            continue
        if end - start <= 500:  # the weaker kinds are far shorter than this
            taken.update(range(start, end))
        found.append((kind, start, end, score))
    return found


def redact(text: str) -> str:
    """The text with <KIND> in place of its personal data; spans that overlap become one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


MAY_HOLD = np.zeros(256, bool)
MAY_HOLD[[*range(48, 58), 64]] = True


def _rows_to_search(texts: pa.Array) -> np.ndarray:
    """Rows with a digit or an @; no other text can hold any of the kinds."""
    raw, rows = flat_bytes(texts)
    return np.unique(np.searchsorted(rows, np.flatnonzero(MAY_HOLD[raw]), "right") - 1)


def find_personal_data(documents: DataFrame, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``found``: the personal data in each text, with kind, start, end and score."""
    def compute(batch: pa.RecordBatch) -> dict:
        texts = batch.column(text)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for row in _rows_to_search(texts).tolist():
            found[row] = [dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(texts[row].as_py())]
        return {"found": pa.array(found, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))}

    return map_text(documents, text, compute, "found array<struct<kind:string,start:int,end:int,score:double>>",
                    documents.columns if keep is None else keep)


def remove_personal_data(documents: DataFrame, *, text: str = "text", size: str = "n_chars") -> DataFrame:
    """The same rows with <KIND> in place of personal data; column ``size``, if there is one, follows the text."""
    def compute(batch: pa.RecordBatch) -> dict:
        texts = batch.column(text)
        changed = texts.to_pylist()
        for row in _rows_to_search(texts).tolist():
            changed[row] = redact(changed[row])
        return {text: pa.array(changed, pa.string())}

    kept = [c for c in documents.columns if c != text]
    out = map_text(documents, text, compute, f"`{text}` string", kept)
    if size in documents.columns:
        out = out.withColumn(size, F.length(text).cast(documents.schema[size].dataType))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many spans of each sure kind it has, a digest of these, and all spans."""
    found = find_personal_data(read_table(spark, base, "documents"), keep=["doc_id"])

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    sure = F.filter("found", lambda s: s["kind"].isin(*SURE))
    return found.select("doc_id", *map(count, SURE), F.sha2(written(sure), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
