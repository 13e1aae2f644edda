"""Licence detection with a positional index of rare words, in native Spark expressions.

Every template is a licence's name, a phrase from it or its whole text. The index
holds the template's rarest words, by inverse document frequency among the
templates, and their places in it. In a document, each indexed word proposes a
place where its template would start. Enough of the template's other rare words
must then agree with that place, and its key phrases must be complete. In whole
texts they may stand some words off and one key phrase will do, so that small
insertions and cuts do no harm. All of this happens within a row: a scan is a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.license_texts import LICENSE_TEXTS
from geoloom.sources.tables import read_table

#: Everything in ASCII that is neither a lower-case letter nor a digit parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How many rare words of a template must agree on its place.
AGREEING = 3
#: Rare words of a whole text that are indexed, and how many words they may be off in a document.
INDEXED, SLACK = 6, 12


@dataclass(frozen=True)
class Template:
    """A licence text; ``[...]`` marks key phrases that must be complete, or all of it is one.

    ``indexed`` rare words propose where it starts; ``slack`` is how many words a part may be off.
    With slack one complete key phrase is enough, as an edit may have hit another.
    """

    label: str
    text: str
    base: bool = False
    indexed: int = 1
    slack: int = 0


TEMPLATES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc0", "cc0 1 0 universal"),
    Template("cc-by", "creative commons attribution"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("all-rights-reserved", "all rights reserved"),
    Template("mit", "[permission is hereby granted free of charge] to any person obtaining a copy of "
                    "[this software and associated documentation files]"),
    Template("bsd", "[redistribution and use in source and binary forms] with or without modification "
                    "[are permitted provided that] the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                    "[gnu general public license as published by] the free software foundation"),
    Template("apache", "[licensed under the apache license version 2 0] the license you may not use this file "
                       "[except in compliance with the license]"),
    *[Template(label, text, indexed=INDEXED, slack=SLACK) for label, text in LICENSE_TEXTS.items()],
)


def _parsed(template: Template) -> tuple[list[str], list[tuple[int, list[str]]]]:
    """A template's words, and its key phrases with the place of each."""
    words: list[str] = []
    phrases: list[tuple[int, list[str]]] = []
    for part in template.text.replace("[", "|[").replace("]", "|").split("|"):
        own = re.sub(BETWEEN_WORDS, " ", part.lower()).split()
        if own and part.startswith("["):
            phrases.append((len(words), own))
        words += own
    return words, phrases or [(0, words)]


def rare_words(words: list[str], frequency: Counter, templates: int, count: int = AGREEING) -> list[int]:
    """Places of the words with the highest inverse document frequency, the highest first; of equal ones the longest."""
    idf = {w: math.log(templates / frequency[w]) for w in words}
    first = {w: i for i, w in reversed([*enumerate(words)])}
    return sorted(first.values(), key=lambda i: (-idf[words[i]], -len(words[i]), i))[:count]


def _index(templates: tuple[Template, ...]) -> tuple[Column, Column, list[str]]:
    """Literal templates, postings by rare word, and the rare words."""
    parsed = [_parsed(t) for t in templates]
    frequency = Counter(w for words, _ in parsed for w in set(words))
    text = lambda words: F.array(*map(F.lit, words))
    parts = lambda found: F.array(*[F.struct(F.lit(at).alias("at"), text(own).alias("words")) for at, own in found])
    described, postings = [], {}
    for number, (template, (words, phrases)) in enumerate(zip(templates, parsed, strict=True)):
        rare = rare_words(words, frequency, len(templates), max(AGREEING, template.indexed))
        for at in rare[:template.indexed]:
            postings.setdefault(words[at], []).append((number, at))
        described.append(F.struct(
            F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), F.lit(template.slack).alias("slack"),
            text(dict.fromkeys(words)).alias("words"), F.lit(len(words)).alias("size"), parts(phrases).alias("phrases"),
            F.lit(1 if template.slack else len(phrases)).alias("complete"),
            parts([(i, [words[i]]) for i in rare]).alias("rare"), F.lit(min(AGREEING, len(rare))).alias("agreeing")))
    by_word = F.create_map(*[x for word, places in postings.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("template"), F.lit(at).alias("at")) for n, at in places]))])
    return F.array(*described), by_word, list(postings)


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none.

    The Kelvin sign is replaced first: it is the one character outside ASCII whose lower case is in it.
    """
    parts = F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ê"))), BETWEEN_WORDS)
    return F.filter(parts, lambda w: w != "")


def scan_licenses(df: DataFrame, text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every row.

    ``licenses`` is an array of (label, base, start, score): each place of each
    template, counted in words from 0, with the share of its words found there.
    A null text has no words. A text with both a licence's name and its wording
    has an entry for each.
    """
    described, postings, rare = _index(templates)
    words = F.col("__words")

    def place(part: Column, start: Column, slack: Column) -> Column:
        """Where a part of a template stands, if it does so at most ``slack`` words off; else null."""
        at = start + part["at"]
        nearby = F.sequence(F.greatest(at - slack, F.lit(0)), F.greatest(at + slack, F.lit(0)))
        return F.get(F.filter(nearby, lambda i: (i >= at - slack) & (i <= at + slack) & (
            F.slice(words, i + 1, F.size(part["words"])) == part["words"])), F.lit(0))

    def starts(at: Column) -> Column:
        """Each template that a rare word belongs to and the place where it starts, as one number; null if it isn't there."""
        def start(posting: Column) -> Column:
            template, proposed = described[posting["template"]], at - posting["at"]
            stands = lambda part: place(part, proposed, template["slack"]).isNotNull()
            complete = F.filter(template["phrases"], stands)
            found = ((proposed >= -template["slack"]) & (F.size(complete) >= template["complete"])
                     & (F.size(F.filter(template["rare"], stands)) >= template["agreeing"]))
            # The rare words of one copy lead to the same key phrase, so they give the same start.
            key = F.get(complete, F.lit(0))
            own = F.greatest(place(key, proposed, template["slack"]) - key["at"], F.lit(0)).cast("long")
            return F.when(found, F.shiftleft(posting["template"].cast("long"), 40) + own)
        return F.transform(F.element_at(postings, F.get(words, at)), start)

    def described_match(match: Column) -> Column:
        template, start = described[F.shiftright(match, 40).cast("int")], match.bitwiseAND(F.lit((1 << 40) - 1))
        own = F.slice(words, start.cast("int") + 1, template["size"] + template["slack"])
        return F.struct(template["label"].alias("label"), template["base"].alias("base"), start.alias("start"),
                        (F.size(F.array_intersect(template["words"], own)) / F.size(template["words"])).alias("score"))

    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("n_words", "licenses")]
    places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(rare), i)))
    return (df.select(*kept, words_of(F.col(text)).alias("__words"))
            .select(*kept, "__words", places.alias("__places"))
            .select(*kept, "__words", F.array_distinct(F.array_compact(F.flatten(F.transform("__places", starts)))).alias("__found"))
            .select(*kept, F.size(words).cast("long").alias("n_words"), F.transform("__found", described_match).alias("licenses")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda x: x["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform("base", lambda x: x["start"])
    return found.select("doc_id", "n_words", "licenses", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"))
