"""Finding licence notices in whole texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass over a
text's words; the licence expression behind a tag is read with a shunting-yard parser.
"""

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, with its label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Phrases from licence notices, with the labels they stand for.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "isc license": "isc",
    "boost software license": "boost",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier\s*:?[ \t]*([^\r\n]*)", re.I)

#: First parts of licence identifiers that forbid commercial use, changes or closed copies.
RESTRICTIVE = ("gpl", "agpl", "lgpl", "cc-by-nc", "cc-by-nd", "cc-by-sa", "all-rights-reserved", "proprietary")

BINDS = {"or": 1, "and": 2, "with": 3}
#: Bytes of words stay, A-Z in lower case; ASCII bytes that are neither letter nor digit part words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "expressions array<string>, free boolean, score double"
)


def to_postfix(expression: str) -> list[str]:
    """Licence expression in postfix order; an empty list if it isn't well formed."""
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+", expression):
        word = token.lower()
        if word in BINDS:
            if operand_next:
                return []
            while held and held[-1] != "(" and BINDS[held[-1]] >= BINDS[word]:
                out.append(held.pop())
            held.append(word)
            operand_next = True
        elif token == "(":
            if not operand_next:
                return []
            held.append(token)
        elif token == ")":
            while held and held[-1] != "(":
                out.append(held.pop())
            if not held or operand_next:
                return []
            held.pop()
        elif operand_next:
            out.append(word)
            operand_next = False
        else:  # text after the expression, such as the end of a comment
            break
    if operand_next or "(" in held:
        return []
    return out + held[::-1]


def is_free(postfix: list[str]) -> bool:
    """Whether the expression lets a reader choose terms without restrictions.

    ``or`` needs one free side, ``and`` both; an exception behind ``with`` frees its licence.
    """
    stack: list[bool] = []
    for token in postfix:
        if token in BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append(left and right if token == "and" else left or right)
        else:
            stack.append(not token.startswith(RESTRICTIVE))
    return bool(stack) and stack[0]


@cache
def _phrases() -> ahocorasick.Automaton:
    found: dict[str, list[tuple[str, str]]] = {f" {TAG} ": [("tag", "")]}
    for kind, phrases in (("name", NAMES), ("notice", NOTICES)):
        for phrase, label in phrases.items():
            found.setdefault(f" {phrase} ", []).append((kind, label))
    automaton = ahocorasick.Automaton()
    for phrase, labels in found.items():
        automaton.add_word(phrase, (len(phrase), labels))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None) -> tuple:
    """The fields of ``RESULT`` for one text; a null text counts as empty."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, tagged = [], set(), set(), False
    counted = word = 0
    for end, (length, found) in _phrases().iter(line):
        start = end - length + 1
        for kind, label in found:
            if kind == "name":
                # Matches come by their end; starts may step back a little.
                word += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
                counted = start
                places.append(word)
                base.add(label)
            elif kind == "notice":
                labels.add(label)
            else:
                tagged = True
    parsed = [p for p in map(to_postfix, TAG_LINE.findall(text)) if p] if tagged else []
    for postfix in parsed:
        operands = [t for t in postfix if t not in BINDS]
        labels.update(operands)
    labels |= base
    free = all(map(is_free, parsed)) if parsed else not any(x.startswith(RESTRICTIVE) for x in labels)
    # Each kind of evidence leaves half of the remaining doubt; a tag leaves a tenth.
    doubt = 0.5 ** (len(places) + len(labels - base)) * (0.1 if parsed else 1.0)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        [" ".join(p) for p in parsed],
        free if labels else None,
        1.0 - doubt,
    )


def scan_texts(text: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in RESULT.split(", ")]
    found = pd.DataFrame([scan_text(t) for t in text], columns=names)
    return found.astype({"first_word": "Int64", "last_word": "Int64", "free": "boolean"})


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence evidence of every row of ``docs`` (doc_id, text): its words, the places of
    licence names, labels, tag expressions in postfix order, whether all terms are free of
    restrictions, and a score from 0 (no notice) towards 1.

    Null and empty texts have no words and no labels.  Repeated rows give repeated rows.
    """
    scan = F.pandas_udf(scan_texts, RESULT)
    return docs.select("doc_id", scan("text").alias("scan")).select("doc_id", "scan.*")
