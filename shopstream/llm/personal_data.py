"""Personal data and secrets in text: exact patterns, and a semi-Markov model for what they miss.

Four kinds have exact patterns: e-mail and IP addresses, card numbers (Luhn
checked) and international phone numbers.  A semi-Markov conditional random
field adds what has no fixed form: phone numbers without a country code, spelled
out e-mail addresses and secrets.  It scores whole candidate spans and picks
boundaries and kinds together, over spans of at most ``LONGEST`` atoms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
BASE = KINDS[:4]
Span = tuple[int, int, int]  # start, place in KINDS, end

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their ``@``, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and then kind; other kinds may overlap them."""
    found = [(s, 0, e) for s, e in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


# The semi-Markov model.

LONGEST = 15
ATOM = re.compile(r"[^\W_]+|\s+|[\W_]")
#: What every added span has at its core: a long code, a spelled-out address, or seven digits with separators.
CORE = re.compile(r"[A-Za-z0-9_-]{16,}|\b(?:at|AT)\b[\])}]? ?\w+ ?[\[({]?\b(?:dot|DOT)\b|[0-9](?:[ ().-]{0,3}[0-9]){6,}")
CONTEXT = 30
#: Characters that are decoded at a time, and those at their end that are decoded again with what follows.
STRETCH, OVERLAP = 200, 60
#: A code, and as much of a longer one as the model reads.
CODE, CODE_START = re.compile(r"[A-Za-z0-9_-]+"), 40
KEYWORD = re.compile(r"(?:token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|key)\W{0,6}$", re.I)
CALL = re.compile(r"(?:phone|tel|call|mobile|cell|fax)\W{0,4}$", re.I)
SPELLED = re.compile(r"[\w.]+ ?[\[({]?at[\])}]? ?\w+(?: ?[\[({]?dot[\])}]? ?\w+)+", re.I)
GROUPED_PHONE = re.compile(r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}")


def features(text: str, start: int, end: int) -> list[float]:
    """Properties of a whole span and of what stands next to it."""
    span, before = text[start:end], text[max(0, start - 20) : start]
    n_digits = len(DIGIT.findall(span))
    code = span.isascii() and re.fullmatch(r"[\w-]+", span) is not None
    return [
        1.0,
        end - start == 1,
        span.isspace(),
        span[0].isspace() or span[-1].isspace(),
        not (span[0].isalnum() or span[0] in "(+") or not span[-1].isalnum(),
        before[-1:].isalnum() or text[end : end + 1].isalnum(),
        n_digits == 0,
        n_digits in (10, 11),
        n_digits > 15,
        GROUPED_PHONE.fullmatch(span) is not None,
        CALL.search(before) is not None and n_digits >= 7,
        SPELLED.fullmatch(span) is not None,
        " " in span and n_digits == 0,
        code and len(span) >= 16 and 0 < n_digits < len(span),
        code and len(span) >= 16 and KEYWORD.search(before) is not None,
        before[-1:] in ("'", '"') and text[end : end + 1] == before[-1:],
        "\n" in span,
        (end - start) / 40,
    ]


def lattice(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Atoms of a text and its candidate spans: first atom, atom after the last, features."""
    atoms = [m.span() for m in ATOM.finditer(text)]
    first, last, rows = [], [], []
    for j in range(1, len(atoms) + 1):
        for i in range(max(0, j - LONGEST), j):
            s, e = atoms[i][0], atoms[j - 1][1]
            if j - i > 1 and (text[s].isspace() or text[e - 1].isspace()):
                continue
            first.append(i)
            last.append(j)
            rows.append(features(text, s, e))
    return np.array(first), np.array(last), np.array(rows, dtype=float), atoms


def span_scores(first: np.ndarray, last: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores by span and label; label 0, no personal data, holds single atoms only."""
    scores = rows @ weights
    scores[last - first > 1, 0] = -np.inf
    return scores


def decode(text: str, weights: np.ndarray) -> list[Span]:
    """The best division of a text into single atoms and labelled spans."""
    first, last, rows, atoms = lattice(text)
    if not atoms:
        return []
    scores = span_scores(first, last, rows, weights)
    label, value = scores.argmax(1), scores.max(1)
    best, back = np.zeros(len(atoms) + 1), [0] * (len(atoms) + 1)
    edges = np.searchsorted(last, np.arange(1, len(atoms) + 2))
    for j in range(1, len(atoms) + 1):
        a, b = edges[j - 1], edges[j]
        total = best[first[a:b]] + value[a:b]
        k = int(total.argmax())
        best[j], back[j] = total[k], a + k
    found, j = [], len(atoms)
    while j:
        k = back[j]
        if label[k]:
            found.append((atoms[first[k]][0], int(label[k]) - 1, atoms[j - 1][1]))
        j = int(first[k])
    return found[::-1]


def likelihood_slope(example: tuple, weights: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of one labelled text, by the forward-backward sums."""
    first, last, rows, n, gold = example
    scores = span_scores(first, last, rows, weights)
    value = np.logaddexp.reduce(scores, axis=1)
    forward, backward = np.zeros(n + 1), np.full(n + 1, -np.inf)
    edges = np.searchsorted(last, np.arange(1, n + 2))
    for j in range(1, n + 1):
        a, b = edges[j - 1], edges[j]
        forward[j] = np.logaddexp.reduce(forward[first[a:b]] + value[a:b])
    backward[n] = 0
    for j in range(n, 0, -1):
        a, b = edges[j - 1], edges[j]
        backward[first[a:b]] = np.logaddexp(backward[first[a:b]], value[a:b] + backward[j])
    chance = np.exp(scores + (forward[first] + backward[last] - forward[n])[:, None])
    return rows.T @ (gold - chance)


def made_up_examples(n: int, seed: int = 7) -> Iterator[tuple[str, list[Span]]]:
    """Invented sentences with labelled personal data, and look-alikes that are none."""
    r = Random(seed)

    def digits(k: int) -> str:
        return "".join(r.choices("0123456789", k=k))

    def word() -> str:
        return "".join(r.choices("abcdefghilmnoprstu", k=r.randint(2, 9)))

    def code() -> str:
        letters = r.choice(("0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789_-"))
        return "a1" + "".join(r.choices(letters[:-2] if len(letters) > 20 else letters, k=r.randint(16, 44)))

    for _ in range(n):
        kind = r.choice(("phone", "email", "secret", "secret", "", "", ""))
        lead, tail, span = r.choice(("", word() + " ")), "", ""
        if kind == "phone":
            sep = r.choice("-. ")
            span = r.choice((f"({digits(3)}) ", digits(3) + sep)) + digits(3) + sep + digits(4)
            lead += r.choice(("", "", "phone ", "call ", "tel: "))
        elif kind == "email":
            a, d = r.choice(((" at ", " dot "), (" [at] ", " [dot] "), (" (at) ", " (dot) ")))
            span = f"{word()}{a}{word()}{d}{r.choice(('com', 'org', 'net'))}"
            lead = ""
        elif kind == "secret":
            name, q = r.choice(("token", "password", "api_key", "secret", "key")), r.choice(('"', "'", ""))
            lead, span, tail = f"{lead}{name}{r.choice((' = ', '=', ': '))}{q}", code(), q
        else:
            lead += r.choice((
                digits(16), digits(4) + "-" + digits(2) + "-" + digits(2), "order " + digits(8), word() * 4,
                f"{digits(1)}.{digits(2)}.{digits(3)}.{digits(4)}", "commit " + code(), code(), digits(20),
                f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}", f"{word()} at {word()}", digits(7), word() + "_" + word() * 3,
            ))
        start = len(lead)
        text = lead + span + tail + r.choice(("", ".", ",", "")) + r.choice(("", " " + word(), "\n" + word()))
        yield text, [(start, KINDS.index(kind), start + len(span))] if kind else []


@lru_cache(maxsize=1)
def trained_weights(n: int = 700, rounds: int = 30, decay: float = 1e-3) -> np.ndarray:
    """Weights by feature and label that make the invented examples most likely."""
    examples = []
    for text, spans in made_up_examples(n):
        first, last, rows, atoms = lattice(text)
        gold, labels = np.zeros((len(first), len(KINDS) + 1)), {(s, e): k + 1 for s, k, e in spans}
        inside = {i for i, (s, e) in enumerate(atoms) for a, _, b in spans if a <= s and e <= b}
        for k, (i, j) in enumerate(zip(first, last)):
            at = (atoms[i][0], atoms[j - 1][1])
            if at in labels:
                gold[k, labels[at]] = 1
            elif j - i == 1 and i not in inside:
                gold[k, 0] = 1
        examples.append((first, last, rows, len(atoms), gold))
    weights = np.zeros((len(features("a", 0, 1)), len(KINDS) + 1))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for a in range(0, len(examples), 10):
            g = sum(likelihood_slope(x, weights) for x in examples[a : a + 10]) / 10 - decay * weights
            squares += g * g
            weights += 0.5 * g / np.sqrt(squares)
    return weights


def between(text: str, base: list[Span]) -> Iterator[tuple[int, int]]:
    """The stretches of a text outside the base spans."""
    done = 0
    for s, _, e in sorted(base):
        if s > done:
            yield done, s
        done = max(done, e)
    if done < len(text):
        yield done, len(text)


def decode_around(text: str, start: int, end: int, low: int, high: int, weights: np.ndarray) -> Iterator[Span]:
    """Spans that touch ``start`` to ``end``, decoded with some context from ``low`` to ``high``.

    A long stretch is decoded in windows.  Each gives the spans that begin before
    its last ``OVERLAP`` characters, and the next one goes on from there.  A long
    code without a gap is one span or none, and its beginning tells which.
    """
    if end - start > STRETCH and CODE.fullmatch(text, start, end):
        a, more = max(low, start - CONTEXT), end - start - CODE_START
        short = text[a:start] + re.sub("[_-]", "x", text[start : start + CODE_START]) + text[end : min(high, end + 12)]
        for s, kind, e in decode(short, weights):
            if a + s <= start and start + CODE_START <= a + e:
                yield a + s, kind, a + e + more
        return
    at = start
    while at < end:
        last = end - at <= STRETCH
        stop = end if last else at + STRETCH
        a, fresh = max(low, at - CONTEXT), stop if last else stop - OVERLAP
        for s, kind, e in decode(text[a : min(high, stop + 12)], weights):
            if a + s < fresh and at < a + e and (at == start or a + s >= at):
                yield a + s, kind, a + e
                low = a + e
        at = end if last else max(fresh, low)


def added_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """Spans that the model finds around long codes and digit groups, outside the base spans."""
    found, done = [], 0
    for low, high in between(text, base):
        for core in CORE.finditer(text, low, high):
            if core.start() >= done:
                for span in decode_around(text, *core.span(), max(done, low), high, weights):
                    found.append(span)
                    done = span[2]
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: spans of the exact patterns and all spans.

    ``base_spans`` and ``spans`` are lists ``kind:start:end``, comma-joined, by
    start and then kind, in code points with the end exclusive.  ``n_<kind>``
    counts the spans of each exact pattern.  A null text counts as empty, has
    no spans and gives empty lists.  Repeated rows are treated one by one, and
    other columns are left out.
    """
    weights = trained_weights()
    fields = [F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")]

    @F.pandas_udf("n array<bigint>, base string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = base_spans(text or "")
            more = added_spans(text, base, weights) if text else []
            rows.append(([sum(k == i for _, k, _ in base) for i in range(4)], written(base), written(base + more)))
        return pd.DataFrame(rows, columns=["n", "base", "spans"])

    return docs.select(*fields).select("id", found("text").alias("f")).select(
        F.col("id").alias(id_col),
        *[F.col("f.n")[i].alias(f"n_{kind}") for i, kind in enumerate(BASE)],
        F.col("f.base").alias("base_spans"),
        "f.spans",
    )
