"""Licence scans: which licences a text names, and what they ask for.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single pass over a text's words.  Behind a tag such as "SPDX-License-Identifier:"
stands an expression of licence ids with and, or, with and brackets; a
shunting-yard parser evaluates it to the terms that apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.words import chunks
from hiremart.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Names of licences whose places are counted.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further names, and opening words of licence texts.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}
TAGS = ("spdx license identifier", "license expression")

#: What a licence asks for, from free to strict.
TERMS = ("permissive", "weak copyleft", "copyleft", "restricted", "unknown")
FAMILIES = {
    "mit": 0, "apache": 0, "bsd": 0, "isc": 0, "cc-by": 0, "cc0": 0, "zlib": 0, "unlicense": 0, "public-domain": 0,
    "lgpl": 1, "mpl": 1, "epl": 1, "gpl": 2, "agpl": 2, "cc-by-sa": 2, "cc-by-nd": 3, "cc-by-nc": 3, "all-rights-reserved": 3,
}

#: How surely a find means that the text is under a licence: a tag, a notice of five words or more, a name.
TAG_WEIGHT, NOTICE_WEIGHT, NAME_WEIGHT = 0.95, 0.9, 0.6

_TOKEN = re.compile(rb"[ \t]*(?:([()])|([a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?))")
_ASSIGNED = re.compile(rb"[ \t]*[:=][ \t\"']*")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def family(licence: str) -> str:
    """The licence family of an id such as ``gpl-2.0-only``; an unknown id stands for itself."""
    parts = licence.split("-")
    for n in range(len(parts), 0, -1):
        if (name := "-".join(parts[:n])) in FAMILIES:
            return name
    return licence


def expression_at(text: bytes, at: int = 0) -> list[str]:
    """Tokens of the longest licence expression that starts at ``at`` (lower case, in one line).

    It ends where the next word can't continue it.  An operator that nothing
    follows is left out, and brackets still open are closed.
    """
    tokens: list[str] = []
    whole = depth = 0  # the first `whole` tokens lack no operand
    operand = True  # whether an id or an opening bracket comes next
    while match := _TOKEN.match(text, at):
        token = match.group().strip().decode()
        if operand and token == "(":
            depth += 1
        elif operand and token != ")" and token not in _STRENGTH:
            operand = False
        elif not operand and token == ")" and depth:
            depth -= 1
        elif not operand and token in _STRENGTH:
            operand = True
        else:
            break
        tokens.append(token)
        whole = whole if operand else len(tokens)
        at = match.end()
    tokens = tokens[:whole]
    return tokens + [")"] * (tokens.count("(") - tokens.count(")"))


def evaluate(tokens: list[str]) -> int:
    """What an expression asks for, as an index in ``TERMS``, by the shunting-yard method.

    With "or" the user may choose the freer side, "and" binds to both, and an
    exception behind "with" lets others link to copyleft works.
    """
    values: list[int] = []
    waiting: list[str] = []  # operators and opening brackets

    def apply() -> None:
        right, left = values.pop(), values.pop()
        operator = waiting.pop()
        values.append(min(left, right) if operator == "or" else max(left, right) if operator == "and" else min(left, 1) if left == 2 else left)

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[token]:
                apply()
            waiting.append(token)
        else:
            values.append(FAMILIES.get(family(token), len(TERMS) - 1))
    while waiting:
        apply()
    return values[0]


def licences_in(tokens: list[str]) -> list[str]:
    """Families of the licence ids in an expression; exceptions behind "with" are none."""
    ids = [t for before, t in zip(["", *tokens], tokens) if before != "with"]
    return [family(t) for t in ids if t not in _STRENGTH and t not in ("(", ")")]


@dataclass(frozen=True)
class Find:
    words: int
    label: str
    kind: str  # name, notice or tag


@lru_cache(maxsize=4)
def _automaton(names: tuple[tuple[str, str], ...]):
    import ahocorasick

    machine = ahocorasick.Automaton()
    finds = {p: Find(len(p.split()), label, "notice") for p, label in NOTICES.items()}
    finds |= {p: Find(len(p.split()), label, "name") for p, label in names}
    finds |= {p: Find(len(p.split()), "", "tag") for p in TAGS}
    for phrase, find in finds.items():
        machine.add_word(f" {phrase} ", find)
    machine.make_automaton()
    return machine


def scan_text(text: bytes, machine) -> tuple:
    """One text's counts, places, labels, expressions, terms and score."""
    text = text.lower()  # of bytes: A to Z alone
    words = WORD.findall(text)
    joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
    named: set[str] = set()
    labels: set[str] = set()
    places: list[int] = []
    expressions: list[str] = []
    strictness: list[int] = []
    ends: list[int] = []
    weights: dict[tuple[str, str], float] = {}
    seen = at = 0
    for end, find in machine.iter(joined):
        seen += joined.count(" ", at, end + 1)
        at = end + 1
        place = seen - find.words - 1
        if find.kind == "tag":
            ends = ends or [m.end() for m in WORD.finditer(text)]
            mark = _ASSIGNED.match(text, ends[place + find.words - 1])
            tokens = expression_at(text, mark.end()) if mark else []
            if tokens:
                expressions.append(" ".join(tokens).replace("( ", "(").replace(" )", ")"))
                labels.update(licences_in(tokens))
                strictness.append(evaluate(tokens))
                weights["tag", expressions[-1]] = TAG_WEIGHT
            continue
        labels.add(find.label)
        strictness.append(FAMILIES.get(find.label, len(TERMS) - 1))
        weights[find.kind, find.label] = NOTICE_WEIGHT if find.words > 4 else NAME_WEIGHT
        if find.kind == "name":
            named.add(find.label)
            places.append(place)
    doubt = 1.0
    for weight in weights.values():
        doubt *= 1 - weight
    return (
        len(words), len(places), min(places, default=None), max(places, default=None), sorted(named), sorted(labels),
        expressions, TERMS[max(strictness)] if strictness else None, 1 - doubt,
    )


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licences that each whole text names.

    ``names`` maps phrases (lower-case words, one space between) to labels.
    Returns ``key``, ``n_words``, ``n_named`` (places of those phrases),
    ``first_word`` and ``last_word`` (word numbers of the first and last place,
    else null), ``named`` and ``labels`` (sorted arrays; the latter with notices
    and expressions too), ``expressions``, ``terms`` (the strictest found, else
    null) and ``score``, the confidence from 0 to 1 that the text is under a
    licence.  A null text counts as empty; every row keeps a row.
    """
    phrases = tuple(names.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(phrases)
        for batch in batches:
            at = 0
            for part in chunks(batch.column(1)):
                found = [scan_text(t or b"", machine) for t in part.cast(pa.binary()).to_pylist()]
                columns = [pa.array(c, field.type) for c, field in zip(zip(*found), fields)]
                yield pa.record_batch([batch.column(0).slice(at, len(part)), *columns], ["key", *(f.name for f in fields)])
                at += len(part)

    strings = pa.list_(pa.string())
    fields = pa.schema({
        "n_words": pa.int64(), "n_named": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "named": strings,
        "labels": strings, "expressions": strings, "terms": pa.string(), "score": pa.float64(),
    })
    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
        .mapInArrow(
            scan,
            f"key {kind}, n_words long, n_named long, first_word long, last_word long, named array<string>, "
            "labels array<string>, expressions array<string>, terms string, score double",
        )
        .withColumnRenamed("key", key)
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in all documents."""
    return scan_licenses(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
        F.array_join("expressions", "; ").alias("expressions"), "terms",
    )
