"""License and copyright statements found by ordered signature rules.

A text is read as words of ASCII letters, digits and any non-ASCII characters,
lower-cased and joined by one space, so layout, punctuation and quoting don't
matter.  Signature rules are regular expressions over that form.  A rule runs
only if its keyword is a word of the text.  Detections are taken in order of
priority, then length; one that lies within the words of a detection already
taken is suppressed, so "gnu lesser general public license" is one statement and
not also a plain GPL one.  Base phrases are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases reported wherever their words stand consecutively, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label: (keyword that any statement has, names as regular expressions, versions).
LICENSES = {
    "agpl": ("affero", ["gnu affero general public license", "affero gpl"], ["3", "3 0"]),
    "lgpl": ("lesser", ["gnu lesser general public license", "gnu library or lesser general public license"], ["2 1", "3", "3 0"]),
    "gpl": ("gnu", ["gnu general public license", "gnu gpl"], ["2", "2 0", "3", "3 0"]),
    "gfdl": ("documentation", ["gnu free documentation license"], ["1 1", "1 2", "1 3"]),
    "apache": ("apache", ["apache(?: software)? license"], ["1 1", "2", "2 0"]),
    "mit": ("mit", ["mit(?: expat)? license"], []),
    "bsd": ("bsd", ["(?:new |modified |simplified |revised )?bsd license", "bsd [234] clause(?: license)?"], []),
    "isc": ("isc", ["isc license"], []),
    "mpl": ("mozilla", ["mozilla public license"], ["1 0", "1 1", "2 0"]),
    "epl": ("eclipse", ["eclipse public license"], ["1 0", "2 0"]),
    "cddl": ("distribution", ["common development and distribution license"], ["1 0", "1 1"]),
    "eupl": ("european", ["european union public licen[cs]e"], ["1 1", "1 2"]),
    "artistic": ("artistic", ["artistic license"], ["1 0", "2 0"]),
    "bsl": ("boost", ["boost software license"], ["1 0"]),
    "zlib": ("zlib", ["zlib(?: libpng)? license"], []),
    "unlicense": ("unlicense", ["(?:the )?unlicense"], []),
    "ofl": ("font", ["sil open font license", "open font license"], ["1 0", "1 1"]),
    "odbl": ("database", ["open (?:data commons open )?database license"], ["1 0"]),
    "cc0": ("cc0", ["cc0(?: universal)?"], ["1 0"]),
    "cc-by-sa": ("sa", ["cc by sa"], ["2 0", "3 0", "4 0"]),
    "cc-by-nc": ("nc", ["cc by nc(?: sa| nd)?"], ["2 0", "3 0", "4 0"]),
    "cc-by-nd": ("nd", ["cc by nd"], ["2 0", "3 0", "4 0"]),
    "creative-commons": ("creative", ["creative commons(?: attribution)?(?: non ?commercial)?(?: share ?alike| no ?deriv\\w+)?(?: international| unported)?(?: public)?(?: license)?"], ["2 0", "3 0", "4 0"]),
    "public-domain": ("domain", ["public domain"], []),
    "proprietary": ("proprietary", ["proprietary and confidential", "confidential and proprietary", "proprietary software license"], []),
}

#: How a license is stated; {} is its name.  The first ones say most.
STATEMENTS = [
    "spdx license identifier {}",
    "(?:licensed|released|distributed|published|available) under(?: the)?(?: terms of)?(?: the)? {}",
    "(?:redistribute|use) (?:it|this \\w+)(?: and or modify it)? under(?: the)?(?: terms of)?(?: the)? {}",
    "(?:subject to|governed by|according to|see)(?: the)?(?: terms of)?(?: the)? {}",
    "(?:dual|multi) licensed(?: under)?(?: the)? {}",
    "{}",
]

#: SPDX identifiers by label, as they stand in tags.  Those of GNU licenses may go on with "only" or "or later".
SPDX_IDS = {
    "agpl": ["AGPL-1.0", "AGPL-3.0"],
    "lgpl": ["LGPL-2.0", "LGPL-2.1", "LGPL-3.0"],
    "gpl": ["GPL-1.0", "GPL-2.0", "GPL-3.0"],
    "gfdl": ["GFDL-1.1", "GFDL-1.2", "GFDL-1.3"],
    "apache": ["Apache-1.0", "Apache-1.1", "Apache-2.0"],
    "mit": ["MIT", "MIT-0", "X11"],
    "bsd": ["0BSD", "BSD-1-Clause", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSD-2-Clause-Patent", "BSD-3-Clause-Clear"],
    "isc": ["ISC"],
    "mpl": ["MPL-1.0", "MPL-1.1", "MPL-2.0"],
    "epl": ["EPL-1.0", "EPL-2.0"],
    "cddl": ["CDDL-1.0", "CDDL-1.1"],
    "eupl": ["EUPL-1.0", "EUPL-1.1", "EUPL-1.2"],
    "artistic": ["Artistic-1.0", "Artistic-2.0"],
    "bsl": ["BSL-1.0"],
    "zlib": ["Zlib", "zlib-acknowledgement"],
    "unlicense": ["Unlicense"],
    "ofl": ["OFL-1.0", "OFL-1.1"],
    "odbl": ["ODbL-1.0"],
    "cc0": ["CC0-1.0"],
    "cc-by": ["CC-BY-2.0", "CC-BY-2.5", "CC-BY-3.0", "CC-BY-4.0"],
    "cc-by-sa": ["CC-BY-SA-2.0", "CC-BY-SA-2.5", "CC-BY-SA-3.0", "CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-3.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-3.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-3.0", "CC-BY-NC-ND-4.0"],
    "cc-by-nd": ["CC-BY-ND-3.0", "CC-BY-ND-4.0"],
}

#: Short names, which say a license only where something is put under it: (label, keyword, expression).
SHORT_NAMES = [
    ("agpl", "agpl", "(?:gnu )?agpl(?: v(?:ersion)?)?(?: ?3(?: 0)?)?"),
    ("agpl", "agplv3", "(?:gnu )?agplv3"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: v(?:ersion)?)?(?: ?(?:2 1|2|3)(?: 0)?)?"),
    ("lgpl", "lgplv2", "(?:gnu )?lgplv2(?: 1)?"),
    ("lgpl", "lgplv3", "(?:gnu )?lgplv3"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: v(?:ersion)?)?(?: ?[123](?: 0)?)?"),
    ("gpl", "gplv2", "(?:gnu )?gplv2"),
    ("gpl", "gplv3", "(?:gnu )?gplv3"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl"),
    ("apache", "apache", "apache(?: v(?:ersion)?)?(?: ?2(?: 0)?)?"),
    ("apache", "apache2", "apache2(?: 0)?"),
    ("mit", "mit", "mit(?: x11)?"),
    ("bsd", "bsd", "(?:[234] clause )?bsd(?: [234](?: clause)?)?"),
    ("isc", "isc", "isc"),
    ("mpl", "mpl", "mpl(?: v(?:ersion)?)?(?: ?(?:1 [01]|2(?: 0)?))?"),
    ("mpl", "mplv2", "mplv2(?: 0)?"),
    ("epl", "epl", "epl(?: v(?:ersion)?)?(?: ?[12](?: 0)?)?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("eupl", "eupl", "eupl(?: v)?(?: 1 [012])?"),
    ("ofl", "ofl", "(?:sil )?ofl(?: 1 1)?"),
    ("odbl", "odbl", "odbl"),
    ("cc-by", "cc", "cc by(?: [234] [05])?"),
]
UNDER = "(?:(?:licensed|released|distributed|published|available|covered|provided)(?: \\w+)? (?:under|by)(?: the)?(?: terms of(?: the)?)?|licen[cs]es?(?: is)?) {}(?: licen[cs]e)?"

#: Sentences of license headers and bodies: (label, keyword, expression).
SENTENCES = [
    ("agpl", "affero", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("agpl", "remotely", "interacting with it remotely through a computer network"),
    ("lgpl", "lesser", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "library", "under the terms of the gnu library general public license"),
    ("gpl", "gnu", "under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("apache", "compliance", "you may not use this file except in compliance with the license"),
    ("apache", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("mit", "substantial", "shall be included in all copies or substantial portions of the software"),
    ("bsd", "binary", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "disclaims", "the author disclaims all warranties with regard to this software"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?"),
    ("epl", "accompanying", "this program and the accompanying materials are made available under the terms of the eclipse public license(?: v ?[12] 0)?"),
    ("cddl", "distribution", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("eupl", "eupl", "licensed under the eupl"),
    ("artistic", "artistic", "under the terms of the artistic license"),
    ("artistic", "package", "you may make and give away verbatim copies of the source form of the standard version of this package"),
    ("bsl", "boost", "distributed under the boost software license version 1 0"),
    ("bsl", "accompanying", "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("ofl", "font", "this font software is licensed under the sil open font license(?: version 1 1)?"),
    ("ofl", "reserved", "with reserved font name"),
    ("odbl", "database", "this \\w+(?: \\w+)? is made available under the open database license"),
    ("cc0", "zero", "creative commons zero(?: v?1 0)?(?: universal)?(?: license)?"),
    ("cc0", "waived", "has waived all copyright and related or neighboring rights"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike(?: [234] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial(?: sharealike| noderivatives| noderivs)?(?: [234] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nd", "noderivatives", "creative commons attribution noderivatives(?: [234] [05])?(?: international)?(?: license)?"),
    ("cc-by", "attribution", "creative commons attribution(?: [234] [05])?(?: international| unported)?(?: license)?"),
    ("public-domain", "dedicated", "dedicated(?: \\w+){0,6} to the public domain"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|use|reproduction|distribution) of this (?:file|software|material)(?: \\w+){0,6} is strictly prohibited"),
]

#: Statements without a license's name: (label, keyword, expression).
NOTICES = [
    ("copyright", "copyright", "copyright(?: c)?(?: by)? (?:19|20)\\d\\d(?: (?:19|20)\\d\\d)?"),
    ("copyright", "copyright", "copyright (?:holders?|owners?|notice)"),
    ("reserved", "reserved", "(?:all|some|no) rights (?:are )?reserved"),
    ("no-reuse", "reproduced", "(?:may|must) not be (?:reproduced|copied|distributed|published)(?: \\w+){0,6} without(?: \\w+){0,3} (?:permission|consent)"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("warranty", "warranty", "(?:provided )?as is without warranty of any kind"),
]


@dataclass(frozen=True)
class Rule:
    """A signature: lower priorities go first."""

    priority: int
    label: str
    keyword: str
    pattern: re.Pattern


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """Sentences, SPDX tags and short names, every statement of every license with and without its versions, then the
    notices, by priority."""
    rules = [(-3, *sentence) for sentence in SENTENCES]
    for label, ids in SPDX_IDS.items():
        for name in ids:
            words = _WORD.findall(name.lower())
            spelled = " ".join(words) + ("(?: only| or later)?" if "gpl" in words[0] or words[0] == "gfdl" else "")
            # Later licenses of an expression follow an operator.
            rules.append((-2, label, "spdx", f"(?:spdx license identifier|or|and) {spelled}"))
            if len(words) > 2:
                rules.append((2 * len(STATEMENTS) - 1, label, words[0], spelled))
    rules += [(-1, label, keyword, UNDER.format(name)) for label, keyword, name in SHORT_NAMES]
    for how, statement in enumerate(STATEMENTS):
        for label, (keyword, names, versions) in LICENSES.items():
            for name in names:
                for version in [*(f"(?: version| v)? {v}" for v in sorted(versions, key=len, reverse=True)), ""]:
                    rules.append((2 * how + (not version), label, keyword, statement.format(name + version)))
    rules += [(2 * len(STATEMENTS), *notice) for notice in NOTICES]
    rules.sort(key=lambda rule: rule[0])
    return tuple(Rule(p, label, keyword, re.compile(f"(?<= ){text}(?= )")) for p, label, keyword, text in rules)


@lru_cache(maxsize=1)
def rules_by_keyword() -> dict[str, list[Rule]]:
    gates: dict[str, list[Rule]] = {}
    for rule in signature_rules():
        gates.setdefault(rule.keyword, []).append(rule)
    return gates


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def scan_text(text: str | None) -> tuple[int, list[dict]]:
    """Number of words, and the detections as label, first word, number of words, and whether it is a base phrase."""
    words = _WORD.findall(text.translate(_LOWER)) if text else []
    line = f" {' '.join(words)} "
    found = []
    for phrase, label in BASE_PHRASES.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            found.append((at + 1, at + 1 + len(phrase), label, True))
            at = line.find(f" {phrase} ", at + 1)
    gated = [rule for keyword in rules_by_keyword().keys() & set(words) for rule in rules_by_keyword()[keyword]]
    matches = [(rule.priority, m.start() - m.end(), m.start(), rule.label) for rule in gated for m in rule.pattern.finditer(line)]
    taken: list[tuple[int, int]] = []
    for _, length, start, label in sorted(matches):
        if not any(a <= start and start - length <= b for a, b in taken):
            taken.append((start, start - length))
            found.append((start, start - length, label, False))
    found.sort()
    out, word, at = [], 0, 1
    for start, end, label, base in found:
        word += line.count(" ", at, start)
        at = start
        out.append({"label": label, "first_word": word, "n_words": line.count(" ", start, end) + 1, "base": base})
    return len(words), out


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``n_words`` and ``detections``, an array of
    (label, first_word, n_words, base) in order of the text, words counted from 0.

    Whole texts are read.  Null and empty texts have no words and no detections.
    Columns of these names are replaced; repeated rows stay.
    """

    @F.pandas_udf("n_words long, detections array<struct<label string, first_word long, n_words long, base boolean>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan_text(x) for x in texts], columns=["n_words", "detections"], index=texts.index)

    found = docs.withColumn("_found", scanned(F.col(text)))
    return found.withColumns({name: F.col(f"_found.{name}") for name in ("n_words", "detections")}).drop("_found")
