"""Licence findings in documents: notice phrases, identifier tags and the expressions behind them.

One Aho-Corasick automaton finds all phrases in a single pass over a text's
words. Where it meets an identifier tag, the expression after it (such as
``(MIT OR GPL-3.0-only WITH Classpath-exception-2.0)``) is parsed by the
shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

#: Phrases that grant a licence by themselves, as lower-case words, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Names of further licences, as lower-case words, and their labels.
NOTICE_PHRASES = {
    "mit license": "mit",
    "apache license 2": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
}
TAG = "spdx license identifier"
#: How far a licence restricts reuse, from 0 (not at all) to 1.
RESTRICTIONS = {
    "cc0": 0.05, "mit": 0.1, "bsd": 0.1, "apache-2": 0.15, "mpl": 0.4, "cc-by-sa": 0.5, "lgpl": 0.5,
    "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.9, "cc-by-nc": 0.95,
}
#: Further licence identifiers, without version, in lower case.
OTHER_LICENSES = {
    "0bsd", "afl", "apache", "apsl", "artistic", "blueoak", "boost", "bsl", "busl", "cc-by", "cddl", "cecill", "cecill-b", "cecill-c",
    "cpal", "cpl", "ecl", "elastic", "epl", "eupl", "fsfap", "ftl", "gfdl", "hpnd", "ijg", "intel", "ipl", "isc", "libpng", "lppl", "ms-pl",
    "ms-rl", "mulanpsl", "ncsa", "odbl", "ofl", "openssl", "osl", "php", "postgresql", "psf", "python", "qpl", "ruby", "sleepycat", "sspl",
    "unicode", "unlicense", "upl", "vim", "w3c", "wtfpl", "x11", "zlib", "zpl",
}
#: What identifiers of other licences begin with, and what marks the names of exceptions.
OWN_LICENSE = "licenseref-"
EXCEPTIONS = ("exception", "syscall-note")
UNKNOWN_RESTRICTION = 0.6
#: An exception ("with") takes this share off a licence's restriction.
EXCEPTION_RELIEF = 0.5
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: ASCII letters in lower case, other ASCII characters but digits as blanks; bytes of other characters stay.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
SEPARATOR = re.compile(r"[ \t:=]*")
FINDINGS = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
            "labels string, score double, expressions array<string>")


def license_label(identifier: str) -> str:
    """The label of an identifier such as ``Apache-2.0``: its family's, or its own lower-case name."""
    name = identifier.lower()
    return max((label for label in RESTRICTIONS if name == label or name.startswith((f"{label}-", f"{label}."))),
               key=len, default=name)


def is_known(identifier: str, is_exception: bool = False) -> bool:
    """Whether a name in an expression is a licence's, or an exception's, and no word of the text that goes on."""
    name = identifier.lower()
    if is_exception:
        return any(mark in name for mark in EXCEPTIONS)
    family = re.sub(r"-v?[0-9].*$", "", name)
    return license_label(name) in RESTRICTIONS or family in OTHER_LICENSES or name.startswith(OWN_LICENSE)


def _tokens(text: str, at: int = 0, end: int | None = None) -> list[str]:
    """The expression that ``text`` holds from ``at`` on, up to where it stops being one."""
    out, depth, wants_name, end = [], 0, True, len(text) if end is None else end
    while found := TOKEN.match(text, at, end):
        token = found[1]
        is_name = token.lower() not in PRECEDENCE and token not in "()"
        if wants_name != (token == "(" or is_name) or token == ")" and not depth:
            break
        if is_name and not is_known(token.rstrip("."), bool(out) and out[-1].lower() == "with"):
            break
        depth += (token == "(") - (token == ")")
        wants_name = token == "(" or token.lower() in PRECEDENCE
        out.append(token.rstrip("."))
        at = found.end()
    while out and (out[-1] == "(" or out[-1].lower() in PRECEDENCE):
        out.pop()
    return out


def evaluate_expression(text: str, at: int = 0, end: int | None = None) -> tuple[str, set[str], float] | None:
    """The licence expression that ``text`` holds from ``at`` on, its labels and its restriction; None if there is none.

    "or" leaves the choice of the freer side, "and" binds to both, and "with"
    names an exception. A missing closing bracket is taken as set at the end.
    The expression ends before the first name of no known licence; other licences' names begin with ``LicenseRef-``.
    """
    tokens = _tokens(text, at, end)
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, (right, y), (left, x) = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, x * (1 - EXCEPTION_RELIEF)))
        else:
            values.append((left | right, min(x, y) if operator == "or" else max(x, y)))

    for token in tokens:
        operator = token.lower()
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif operator in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[operator]:
                apply()
            operators.append(operator)
        else:
            label = license_label(token)
            values.append(({label}, RESTRICTIONS.get(label, UNKNOWN_RESTRICTION)))
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return (" ".join(tokens), *values[0]) if values else None


def phrase_automaton() -> ahocorasick.Automaton:
    """An automaton over all phrases, each with a blank on both sides."""
    automaton = ahocorasick.Automaton()
    for phrase in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: None}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def find_licenses(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """One document's findings, in the order of ``FINDINGS`` after doc_id."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(TO_WORDS).split()
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places, base, labels, expressions, score = [], set(), set(), [], 0.0
    at = counted = 0
    plain, word_ends = None, []
    for end, phrase in automaton.iter(line):
        start = end - len(phrase) - 1
        # Words are counted from one phrase to the next, which may begin a little before it.
        at += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
        counted = start
        if phrase == TAG:
            if plain is None:
                plain, word_ends = raw.decode("latin-1"), [m.end() for m in WORD.finditer(raw)]
            begin = SEPARATOR.match(plain, word_ends[at + 2]).end()
            if found := evaluate_expression(plain, begin):
                expressions.append(found[0])
                labels |= found[1]
                score = max(score, found[2])
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        if phrase in BASE_PHRASES:
            places.append(at)
            base.add(label)
        labels.add(label)
        score = max(score, RESTRICTIONS[label])
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, expressions)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that every document of ``docs`` (doc_id, text) names.

    Words are runs of digits, ASCII letters (in lower case) and all characters
    beyond ASCII. A null or empty text has no words and no findings. Repeated
    rows give repeated results, other columns are ignored, and an empty table
    gives no rows.

    Returns doc_id; n_words; n_base, the places of ``BASE_PHRASES``, and the
    first and last word they begin at (null without any); base_labels and
    labels, sorted and joined by commas; score, how far the strictest licence
    restricts reuse (0 without any); expressions, those found behind tags.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = phrase_automaton()
        for batch in batches:
            rows = [(doc_id, *find_licenses(text, automaton)) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            out = pd.DataFrame(rows, columns=[field.split()[0] for field in FINDINGS.split(", ")])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, FINDINGS)
