"""Licence notices in texts: notice phrases, identifier tags and the expressions after them.

One automaton finds all phrases in the words of a text, another the tags in its
characters. Behind a tag stands an expression such as `MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)`, which is turned into postfix order and evaluated against
the licences that a corpus may use.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.text import encoded, read_table, words

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
OTHER_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "creative commons": "cc",
    "released into the public domain": "public-domain",
}
TAGS = ("spdx-license-identifier:", "license-expression:")
#: Label of an identifier by how it starts; longer starts first.
FAMILIES = {
    "apache-": "apache", "agpl-": "agpl", "lgpl-": "lgpl", "gpl-": "gpl", "mit": "mit", "bsd-": "bsd", "0bsd": "bsd", "mpl-": "mpl",
    "epl-": "epl", "isc": "isc", "cc0-": "public-domain", "unlicense": "public-domain", "cc-by": "cc",
}
PERMITTED = frozenset({"apache", "mit", "bsd", "isc", "public-domain"})

_BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*)")


def family(identifier: str) -> str | None:
    """The label of a licence identifier, None if it isn't known."""
    return next((label for start, label in FAMILIES.items() if identifier.lower().startswith(start)), None)


def postfix(text: str) -> list[str]:
    """The expression that a text starts with, operators behind their operands.

    Reading stops where the expression can't go on, such as at a plain word, and at the
    end of the line at the latest. Open brackets are closed and an operator without a right side is left out.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next, at = True, 0
    while found := _TOKEN.match(text, at):
        token = found[1]
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or word in _BINDING or not (family(token) or re.search("[-0-9]", token)):
                break
            else:
                output.append(token.rstrip("."))
                operand_next = False
        elif word in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        else:
            break
        at = found.end()
    if operand_next:
        while waiting and waiting.pop() == "(":
            pass
    return output + [operator for operator in reversed(waiting) if operator != "("]


def evaluate(expression: list[str], permitted: frozenset[str] = PERMITTED) -> tuple[bool, set[str]]:
    """(whether the permitted licences satisfy a postfix expression, labels of all its licences).

    `and` needs both sides and `or` one. An exception after `with` only adds rights, so
    the licence before it decides.
    """
    stack: list[bool] = []
    labels = set()
    for token in expression:
        if token in _BINDING:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left and right if token == "and" else left or right)
        else:
            label = family(token)
            stack.append(label in permitted)
            labels |= {label} - {None}
    return bool(stack) and stack[-1], labels


@cache
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float, bool | None]:
    """What `license_notices` gives for one text."""
    found = words(text)
    # Latin-1 keeps one character per byte; blanks around every word make phrases match whole words.
    joined = " " + b" ".join(found).decode("latin-1") + " "
    phrases = {f" {phrase} ": label for phrase, label in (BASE_PHRASES | OTHER_PHRASES).items()}
    hits = sorted((end - len(phrase) + 1, phrase) for end, phrase in _automaton(tuple(phrases)).iter(joined))
    base, labels, base_labels, at, word = [], set(), set(), 0, 0
    for start, phrase in hits:
        word += joined.count(" ", at, start)
        at = start
        labels.add(phrases[phrase])
        if phrase.strip() in BASE_PHRASES:
            base.append(word)
            base_labels.add(phrases[phrase])
    permitted, tags = None, 0
    raw = text.decode("latin-1")
    for end, _ in _automaton(TAGS).iter(text.lower().decode("latin-1")):
        line_end = raw.find("\n", end)
        if expression := postfix(raw[end + 1 : line_end if line_end >= 0 else len(raw)]):
            allowed, named = evaluate(expression)
            tags += 1
            labels |= named
            permitted = allowed if permitted is None else permitted and allowed
    score = 1 - 0.5 ** (len(hits) + 2 * tags)
    return (len(found), len(base), min(base, default=None), max(base, default=None), ",".join(sorted(base_labels)), ",".join(sorted(labels)), score, permitted)


_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permitted"]


def license_notices(text: Column) -> Column:
    """A struct of what a text says about its licence; a null text counts as empty.

    n_words; n_base, first_word and last_word: places of the three base phrases, by word;
    base_labels and labels: comma-joined, of these phrases and of all notices and tags;
    score: 0 without any notice, nearer 1 the more there are; permitted: whether the
    expressions behind identifier tags allow the text's use, null without a tag.
    """

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permitted boolean")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan(t) for t in texts], columns=_COLUMNS)
        return rows.astype({"first_word": "Int64", "last_word": "Int64", "permitted": "boolean"})

    return scanned(encoded(text))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return read_table(spark, folder, "documents").select("doc_id", license_notices(F.col("text")).alias("l")).select("doc_id", "l.*")
