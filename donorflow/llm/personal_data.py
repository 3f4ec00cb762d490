"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers. The field then labels looser mentions, such as the
same number written without its country code or an address written with "(at)".
Each has some evidence of its own, from its spelling and the word before it. Mentions
are linked to their neighbours and, however far apart, to the last earlier mention of the
same or a similar value; loopy message passing makes the labels of linked mentions agree.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.llm.texts import text_udf, with_fields

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind and the possessive repeats change no match; they keep long digit runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looser spellings. An address is searched outwards from its sign: at most 64 characters to the left, as addresses allow.
AT_SIGN = re.compile(r" ?(@|[(\[]at[)\]]) ?", re.I)
LOOSE_LOCAL = re.compile(r"[\w.%+-]+\Z")
LOOSE_DOMAIN = re.compile(r"[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)+", re.I)
LOOSE_NUMBER = re.compile(r"[0-9](?:[ ()./-]{0,2}[0-9]){6,18}")
AREA_CODE = re.compile(r"\([0-9]{2,5}\) ?[0-9]")
NAMED_NUMBER = re.compile(r"(?:tel|phone|mobile|fax|call|whatsapp)[a-z]{0,5}[ .:#]{1,3}\Z", re.I)

Span = tuple[str, int, int]


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def loose_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses in any spelling, such as "jane (at) example (dot) org", found from their signs."""
    free, lowered = 0, text.lower()
    if not any(sign in lowered for sign in ("@", "at)", "at]")):
        return
    for sign in AT_SIGN.finditer(text):
        if sign.start() < free:
            continue
        left = max(free, sign.start() - 64)
        local = LOOSE_LOCAL.search(text[left : sign.start()])
        domain = LOOSE_DOMAIN.match(text, sign.end()) if local else None
        if domain:
            free = domain.end()
            yield left + local.start(), free


def loose_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Numbers of 7 to 19 digits in any layout, with the bracket before them."""
    for m in LOOSE_NUMBER.finditer(text):
        bracket = m.start() > 0 and text[m.start() - 1] == "("
        yield m.start() - bracket, m.end()


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then by start."""
    found = [("email", *span) for span in email_spans(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


# Potentials of the field, as logarithms. Label 0 is "not personal"; the others follow KINDS.
OWN_PATTERN = 8.0  # a mention that a pattern found keeps its kind
LOOSE = -2.5  # a loose mention is not personal by itself
SPELLED_OUT = 4.0  # unless an address hides its sign as "(at)",
NUMBER_CUE = 3.0  # or a number has an area code in brackets or follows a word like "phone"
IMPOSSIBLE = -20.0  # an address can't be a number
SAME_VALUE = 4.0  # two mentions of one value agree
SIMILAR_VALUE = 2.0  # so do addresses of one domain, and numbers that end alike
NEIGHBOURS = 0.3  # so do neighbours, a little


def value_key(kind: str, text: str) -> tuple[str, str]:
    """Mentions with the same key are linked: an address in plain spelling, or a number's last nine digits."""
    if kind == "email":
        plain = re.sub(r"[(\[]at[)\]]", "@", text.lower())
        return "email", re.sub(r"[(\[]dot[)\]]|\s", lambda m: "" if m[0].isspace() else ".", plain)
    return ("ip", text) if kind == "ip" else ("number", digits_of(text)[-9:])


def similar_key(key: tuple[str, str]) -> tuple[str, str]:
    """What similar values share: the domain of an address, the last six digits of a number."""
    kind, value = key
    return f"like {kind}", value.rpartition("@")[2] if kind == "email" else value if kind == "ip" else value[-6:]


def own_evidence(text: str, start: int, end: int, kind: str) -> np.ndarray:
    """How much a loose mention's spelling and the words before it speak for each label."""
    scores = np.array([0.0] + [LOOSE if (k == "email") == (kind == "email") and k != "ip" else IMPOSSIBLE for k in KINDS])
    if kind == "email" and "@" not in text[start:end]:
        scores[1 + KINDS.index("email")] += SPELLED_OUT
    if kind == "number" and (AREA_CODE.match(text, start) or NAMED_NUMBER.search(text[max(0, start - 20) : start])):
        scores[1 + KINDS.index("phone")] += NUMBER_CUE
    return scores


def label_marginals(unary: np.ndarray, edges: np.ndarray, strength: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Most likely labels by loopy sum-product message passing.

    unary: (mention, label). edges: (edge, 2) mentions. An edge adds its strength where both ends have
    the same label. Messages travel both ways along every edge.
    """
    ends = np.concatenate((edges, edges[:, ::-1]))
    agree = np.exp(np.concatenate((strength, strength)))[:, None]
    back = np.roll(np.arange(len(ends)), len(edges))
    messages = np.zeros((len(ends), unary.shape[1]))
    for _ in range(rounds):
        belief = unary.copy()
        np.add.at(belief, ends[:, 1], messages)
        sent = belief[ends[:, 0]] - messages[back]
        weight = np.exp(sent - sent.max(1, keepdims=True))
        fresh = np.log(weight.sum(1, keepdims=True) + (agree - 1) * weight)
        messages = 0.5 * messages + 0.5 * (fresh - fresh.max(1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, ends[:, 1], messages)
    return belief.argmax(1)


def added_spans(text: str, base: list[Span]) -> list[Span]:
    """Loose mentions outside the base spans that the field labels as personal data."""
    taken = sorted((start, end) for _, start, end in base)
    starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    mentions = [(start, end, kind, True) for kind, start, end in base]
    loose = [(*span, "email") for span in loose_emails(text)]
    loose += [(*span, "number") for span in loose_numbers(text)]
    for start, end, kind in loose:
        before = bisect_left(starts, end) - 1
        if before < 0 or reach[before] <= start:
            mentions.append((start, end, kind, False))
    if len(mentions) == len(base):
        return []
    mentions.sort()
    unary = np.zeros((len(mentions), 1 + len(KINDS)))
    edges, strength, last = [], [], {}
    for i, (start, end, kind, certain) in enumerate(mentions):
        if certain:
            unary[i, 1 + KINDS.index(kind)] = OWN_PATTERN
        else:
            unary[i] = own_evidence(text, start, end, kind)
        key = value_key(kind, text[start:end])
        alike = similar_key(key)
        if key in last:
            edges.append((last[key], i))
            strength.append(SAME_VALUE)
        elif alike in last:
            edges.append((last[alike], i))
            strength.append(SIMILAR_VALUE)
        if i and start - mentions[i - 1][1] < 40:
            edges.append((i - 1, i))
            strength.append(NEIGHBOURS)
        last[key] = last[alike] = i
    if not (unary[:, 1:] > 0).any():
        return []  # links only make labels agree, and nothing speaks for personal data
    labels = label_marginals(unary, np.array(edges, np.int64).reshape(-1, 2), np.array(strength))
    return [
        (KINDS[label - 1], start, end)
        for label, (start, end, _, certain) in zip(labels, mentions)
        if label and not certain
    ]


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, by kind and then by start, joined by commas."""
    ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, free = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join(parts) + text[free:] if spans else text


def inspect(value: bytes) -> tuple:
    text = value.decode("utf-8", "replace")
    base = pattern_spans(text)
    spans = base + added_spans(text, base)
    counts = [sum(kind == k for k, *_ in base) for kind in KINDS]
    return *counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans), masked(text, spans)


FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, masked_text string"


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts, spans and the masked text to every document.

    n_email, n_ip, n_card and n_phone count what the fixed patterns find, and
    base_sha256 is a digest of those spans. spans lists all spans, the
    field's included, as kind:start:end in code points. A null text is treated
    as an empty one. Columns named like the added ones are replaced.
    """
    return with_fields(docs, text_udf(FOUND, inspect)(text))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span in their text replaced by its kind; null texts stay null."""
    found = text_udf(FOUND, inspect)(text)["masked_text"]
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), found))
