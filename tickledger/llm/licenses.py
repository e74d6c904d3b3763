"""License scan: ordered signature rules over word positions.

A text is read as lower-case words.  Each signature rule is a regular expression for a phrase
and belongs to the word that the phrase begins with.  Only texts that hold such a keyword are
looked at, and at each keyword only the rules that begin with it are tried, on the next words.

Detections are word intervals.  One that lies inside a detection of a rule with higher priority
is suppressed, so ``gnu general public license version 3`` reports the version once and not the
bare name as well.  The phrases with priority 0 always stay.

Everything happens inside the row, with Spark's own functions: no shuffle, and time grows with
the length of the text.  Defined results: a null text has no words and no detections; existing
columns with the output names are replaced.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest phrase, in words, that a rule may match.
PHRASE_WORDS = 16
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that are always reported, with their labels.
ALWAYS = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Creative Commons terms: short and long spelling.
CC_TERMS = {"by": "attribution", "by sa": "attribution share ?alike", "by nc": "attribution non ?commercial",
            "by nd": "attribution no ?deriv(s|atives|ative works)", "by nc sa": "attribution non ?commercial share ?alike",
            "by nc nd": "attribution non ?commercial no ?deriv(s|atives|ative works)"}
CC_VERSIONS = ["1 0", "2 0", "2 1", "2 5", "3 0", "4 0"]

# GNU licenses: label, name in words, versions.
GNU = [("gpl", "general public license", ["1", "2", "3"]), ("lgpl", "(lesser|library) general public license", ["2", "2 1", "3"]),
       ("agpl", "affero general public license", ["1", "3"]), ("gfdl", "free documentation license", ["1 1", "1 2", "1 3"])]

# Licenses with versions: label, name in words, versions.
VERSIONED = [("apache", "apache (software )?license", ["1 0", "1 1", "2 0"]), ("mpl", "mozilla public license", ["1 0", "1 1", "2 0"]),
             ("epl", "eclipse public license", ["1 0", "2 0"]), ("eupl", "european union public licen[cs]e", ["1 0", "1 1", "1 2"]),
             ("cddl", "common development and distribution license", ["1 0", "1 1"]), ("osl", "open software license", ["1 0", "2 0", "2 1", "3 0"]),
             ("afl", "academic free license", ["1 1", "1 2", "2 0", "2 1", "3 0"]), ("artistic", "artistic license", ["1 0", "2 0"]),
             ("bsl", "boost software license", ["1 0"]), ("php", "php license", ["3 0", "3 01"]), ("python", "python software foundation license", ["2"]),
             ("ofl", "sil open font license", ["1 0", "1 1"]), ("cpl", "common public license", ["1 0"]), ("lppl", "latex project public license", ["1 0", "1 1", "1 2", "1 3"]),
             ("odbl", "open database license", ["1 0"]), ("cecill", "cecill", ["1 0", "1 1", "2 0", "2 1"]), ("zpl", "zope public license", ["1 1", "2 0", "2 1"])]

# Phrases with one meaning each.
PLAIN = [("mit", "mit licen[cs]e"), ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
         ("mit", "the above copyright notice and this permission notice shall be included"), ("isc", "isc licen[cs]e"),
         ("isc", "permission to use copy modify and (or )?distribute this software for any purpose"),
         ("bsd", "redistribution and use in source and binary forms"), ("bsd", "bsd licen[cs]e"),
         ("bsd-2", "bsd 2 clause"), ("bsd-2", "(simplified|2 clause) bsd licen[cs]e"), ("bsd-3", "bsd 3 clause"), ("bsd-3", "(new|modified|revised|3 clause) bsd licen[cs]e"),
         ("bsd-3", "neither the name of .* nor the names of its contributors"), ("bsd-4", "all advertising materials mentioning features or use of this software"),
         ("unlicense", "this is free and unencumbered software released into the public domain"), ("unlicense", "the unlicense"),
         ("wtfpl", "do what the fuck you want to public license"), ("zlib", "zlib licen[cs]e"), ("zlib", "this software is provided as is without any express or implied warranty"),
         ("cc0", "cc0( 1 0)?( universal)?"), ("public-domain", "(dedicated|released) to the public domain"), ("public-domain", "in the public domain"),
         ("proprietary", "unauthorized (copying|use|reproduction|distribution)"), ("proprietary", "no part of this (publication|book|work|document) may be reproduced"),
         ("proprietary", "(strictly )?confidential and proprietary"), ("copyright", "copyright( c)? [0-9]{4}( [0-9]{4})*"), ("copyright", "copyright( c)? by")]

# Names of programs too, so a version after them is no license by itself.
PROGRAMS = {"php", "python"}
# Short names that mean a license only after a tag or a verb: label, name in words.
SHORT = [("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"), ("bsd", "bsd"), ("0bsd", "0bsd"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"),
         ("python-2", "(python|psf) 2 0"), ("php-3.0", "php 3 0"), ("php-3.01", "php 3 01"),
         *((label, label) for label, _, _ in GNU + VERSIONED if label not in PROGRAMS)]
NAMED_BY = ["spdx license identifier ", "(licensed|released|distributed) under (the )?(terms of )?(the )?(gnu )?"]


def rules() -> list[tuple[str, int, str]]:
    """(label, priority, phrase) of every rule; a lower number is a higher priority."""
    version, license_words = "(licen[cs]e )?(v|version |v )?", "( international| unported| generic)?( public)?( licen[cs]e)?"
    out = [(label, 0, phrase) for phrase, label in ALWAYS.items()]
    for short, spelled in CC_TERMS.items():
        label = "cc-" + short.replace(" ", "-")
        for name in (f"cc {short}", f"creative commons {spelled}"):
            out.append((label, 3, name + license_words))
            out += [(f"{label}-{v.replace(' ', '.')}", 2, f"{name} {v}{license_words}") for v in CC_VERSIONS]
    for label, name, versions in GNU:
        for gnu in ("gnu ", ""):
            out.append((label, 3, gnu + name))
            out += [(f"{label}-{v.replace(' ', '.')}", 2, f"{gnu}{name} {version}{v}( 0)?( only| or later| or any later version)?") for v in versions]
        out += [(f"{label}-{v.replace(' ', '.')}", 2, f"{label} {version}{v}") for v in versions]
        out += [(f"{label}-{v.replace(' ', '.')}", 2, f"{label}v{v}") for v in versions]
    for label, name, versions in VERSIONED:
        out.append((label, 3, name))
        for known in sorted({name, label} - PROGRAMS):
            out += [(f"{label}-{v.replace(' ', '.')}", 2, f"{known} {version}{v}") for v in versions]
    # a name with a version, or with a number of clauses, has a rule of its own
    out += [(label, 3, f"{named}{name}(?!( software)?( licen[cs]e)?( v| version)? ?[0-9])") for named in NAMED_BY for label, name in SHORT]
    return out + [(label, 3, phrase) for label, phrase in PLAIN]


def _first_words(phrase: str) -> list[str]:
    """The words that a phrase can begin with: a plain word, choices, or an optional word and the next."""
    group = re.match(r"\(([^()]*?) ?\)(\?)?", phrase)
    if not group:
        word = re.match(r"[^ (]+", phrase)[0]
        return [word.replace("[cs]", c) for c in "cs"] if "[cs]" in word else [word]
    words = [choice.split(" ")[0] for choice in group[1].split("|")]
    return words + (_first_words(phrase[group.end():]) if group[2] else [])


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rules_by_keyword() -> dict[str, list[tuple[str, int, str]]]:
    out: dict[str, list[tuple[str, int, str]]] = {}
    for label, priority, phrase in rules():
        for word in _first_words(phrase):
            out.setdefault(word, []).append((label, priority, phrase))
    return out


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``detections``: array of (start, end, label, priority), in word positions
    with the end exclusive, without the suppressed ones."""
    by_word = rules_by_keyword()
    table = "map(" + ", ".join(
        f"{_sql_text(word)}, array({', '.join(f'struct({_sql_text(label)} as label, {p} as priority, {_sql_text(f'^({phrase})(?= |$)')} as phrase)' for label, p, phrase in own)})"
        for word, own in by_word.items()) + ")"
    gate = r"(?i)(?<![0-9a-z\x{80}-\x{10FFFF}])(" + "|".join(by_word) + r")(?![0-9a-z\x{80}-\x{10FFFF}])"
    lower = F.translate(F.col(text), _UPPER, _LOWER)
    words = F.when(F.col(text).rlike(gate), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)))
    tried = f"""transform(
        filter(transform(detections, (w, i) -> struct(w as word, i as at)), x -> map_contains_key({table}, x.word)),
        x -> filter(transform(element_at({table}, x.word), r -> struct(
                 x.at as start,
                 x.at + size(split(regexp_extract(array_join(slice(detections, x.at + 1, {PHRASE_WORDS}), ' '), r.phrase, 0), ' ')) as end,
                 r.label as label, r.priority as priority,
                 regexp_extract(array_join(slice(detections, x.at + 1, {PHRASE_WORDS}), ' '), r.phrase, 0) != '' as found)),
             d -> d.found))"""
    # keywords stand at least a word apart, so what can hold a detection is among the last few
    kept = f"""flatten(transform(detections, (own, i) -> filter(own, d -> not exists(
        flatten(slice(detections, greatest(1, i + 2 - {PHRASE_WORDS}), least(i + 1, {PHRASE_WORDS}))),
        e -> e.priority < d.priority and e.start <= d.start and e.end >= d.end))))"""
    shape = "array<struct<start:int,end:int,label:string,priority:int>>"
    return (docs.withColumn("n_words", F.coalesce(F.regexp_count(lower, F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("detections", words).withColumn("detections", F.expr(tried))
            .withColumn("detections", F.expr(kept))
            .withColumn("detections", F.coalesce(F.expr(
                f"cast(transform(detections, d -> struct(d.start, d.end, d.label, d.priority)) as {shape})"),
                F.expr(f"cast(array() as {shape})"))))
