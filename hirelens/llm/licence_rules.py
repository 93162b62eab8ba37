"""Licences recognised by their sentences: known sentences become identifiers, and rules match their order."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licences and licence notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "all-rights": "All rights reserved.",
    "apache-text": "Apache License Version 2.0, January 2004",
    "gpl-2-text": "GNU General Public License Version 2, June 1991",
    "gpl-3-text": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl-2-text": "Mozilla Public License Version 2.0",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-text": "This is free and unencumbered software released into the public domain.",
    "cc0-text": "CC0 1.0 Universal",
}


def _gnu(kind: str, short: str, version: str) -> tuple[str, str]:
    """How notices name a GNU licence, and its header in source files."""
    number = rf"(?:version |v)?{version}(?: 0)?"
    name = rf"(?:gnu )?(?:{kind}general public license|{short})(?: {short})? ?{number}(?: or (?:any )?later(?: version)?| only)?"
    start = rf"(?:[^ {{marks}}]+ ){{1,8}}is free software you can redistribute it and or modify it under the terms of the gnu {kind}general public license "
    published = "as published by the free software foundation"
    later = r"(?: of the license)?(?: or at your option any later version| only)?"
    return name, start + rf"(?:{published} (?:either )?version {version}{later}|version {version}{later} {published})"


_GNU = {
    "GPL-2.0": _gnu("", "gpl", "2"),
    "GPL-3.0": _gnu("", "gpl", "3"),
    "LGPL-2.1": _gnu("lesser ", "lgpl", "2 1"),
    "LGPL-3.0": _gnu("lesser ", "lgpl", "3"),
    "AGPL-3.0": _gnu("affero ", "agpl", "3"),
}
_CC = r"(?:a )?(?:creative commons |cc ){}4 0(?: international)?(?: license)?(?: cc {}4 0)?"
#: How notices name each licence, in normalised words.
NAMES = {
    "MIT": r"(?:mit|expat)(?: license)?",
    "ISC": r"isc(?: license)?",
    "Apache-2.0": r"apache(?: software)?(?: license)? (?:version |v)?2(?: 0)?(?: license)?",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?",
    "BSD-4-Clause": r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?",
    "MPL-2.0": r"(?:mozilla public license|mpl)(?: mpl)? (?:version |v ?)?2 0",
    "Unlicense": r"unlicense",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|zero)(?: (?:v)?1 0)?(?: universal)?(?: license| public domain dedication)?",
    "CC-BY-4.0": _CC.format("(?:attribution|by) ", "by "),
    "CC-BY-SA-4.0": _CC.format("(?:attribution sharealike|by sa) ", "by sa "),
    "CC-BY-NC-4.0": _CC.format("(?:attribution noncommercial|by nc) ", "by nc "),
} | {licence: name for licence, (name, _) in _GNU.items()}
#: Sentences with variable words, as patterns of normalised words. ``{marks}`` are the borders of sentences and lines, ``{stop}`` is one of a sentence.
PATTERNS = {
    "bsd-names": r"(?:neither )?the names? of (?:[^ ]+ ){1,30}?may (?:not )?be used to endorse or promote products derived from this software without specific prior written permission",
    "cc0-waiver": r"to the extent possible under law (?:[^ ]+ ){1,30}?waived all copyright and related or neighboring rights to(?: [^ {marks}]+){1,15}",
} | {f"{licence}-header": header for licence, (_, header) in _GNU.items()}
_NAME = "(?:" + "|".join(f"(?:{name})" for name in NAMES.values()) + ")"
#: A notice that names one licence or several. Between two names may stand an exception, and the addresses of their texts.
NOTICE = (
    r"(?:(?:(?:this|the) (?:[^ {marks}]+ ){1,4}?(?:is|are) )?(?:dual )?(?:licensed|released|distributed|available|published) under "
    r"(?:either (?:of (?:{stop} )?)?)?(?:the )?(?:terms of (?:either )?(?:the )?)?|spdx license identifier )"
    + _NAME + r"(?: with (?:[^ {marks}]+ ){1,4}?exception)?"
    r"(?:(?: (?:see|at|licenses?|apache|mit|https?|www|org|opensource|txt|md|html|2|0|or)){0,20}? (?:or |and |and or )?(?:the )?" + _NAME
    + r"(?: with (?:[^ {marks}]+ ){1,4}?exception)?){0,3}"
)
#: A notice may go on after a whole name, but not after a mere "MIT", which also begins other names.
_NOTICE_END = r"(?= )(?:(?<= license|\d| clause| exception| later| only)|(?= (?:see|[{marks}])))"
#: Licences by the sentences that must follow each other, with no other known one between them.
#: Earlier rules win over later ones that match a part of the same sentences.
RULES = {
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "MIT": [["mit-grant", "mit-condition", "mit-warranty"], ["mit-notice"], ["mit-notice-2"]],
    "ISC": [["isc-grant"]],
    "Apache-2.0": [["apache-notice"], ["apache-header"], ["apache-text"]],
    "GPL-3.0": [["gpl-3-notice"], ["gpl-3-header"], ["gpl-3-text"]],
    "GPL-2.0": [["gpl-2-text"]],
    "LGPL-2.1": [["lgpl-2.1-text"]],
    "LGPL-3.0": [["lgpl-3-text"]],
    "AGPL-3.0": [["agpl-3-text"]],
    "MPL-2.0": [["mpl-2-text"], ["mpl-2-header"]],
    "Unlicense": [["unlicense-text"]],
    "CC0-1.0": [["cc0-text"], ["cc0-waiver"]],
    "CC-BY-SA-4.0": [],
    "CC-BY-NC-4.0": [["cc-by-nc-notice"]],
    "CC-BY-4.0": [["cc-by-notice"]],
    "All rights reserved": [["all-rights"]],
}
for _licence in NAMES:
    RULES[_licence] += [[f"{_licence}-notice"], [f"{_licence}-header"]]
#: Every known sentence has one of these; texts without them aren't cut into sentences.
_HINTS = ["license", "permission", "permitted", "redistribution", "warranty", "reserved", "cc by", "under", "advertising", "public domain", "cc0"]
#: Marks between sentences, before lines that may begin one, and at other line breaks.
_STOP, _START, _LINE = "\ue000", "\ue001", "\ue002"
#: What the marks replace, in this order. Sentences end at a stop before white space and at an
#: empty line. One may also begin with a line, after a colon or with a capital, but not after a comma.
_BORDERS = {
    _STOP: r"(?<=[.!?])(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*+\n",
    _START: r"(?<=:)\s*\n|(?<![,;])\n(?=[^\p{L}\p{N}\n]*+(?:\p{Lu}|\d+\. ))",
    _LINE: r"\n",
}


def normalised(text: Column) -> Column:
    """Lower-case words and numbers with single spaces, and marks at the borders of sentences and lines."""
    for mark, border in _BORDERS.items():
        text = F.regexp_replace(text, border, f" {mark} ")
    words = F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{_STOP}-{_LINE}]+", " "))
    return F.concat(F.lit(f"{_STOP} "), F.trim(words), F.lit(f" {_STOP}"))


def _marked(pattern: str) -> str:
    return pattern.replace("{marks}", f"{_STOP}-{_LINE}").replace("{stop}", _STOP)


def _sentence_pattern(known: list[str]) -> str:
    """Any of the ``known`` sentences or ``PATTERNS``, however its lines break."""
    longest_first = sorted(known, key=len, reverse=True)

    def broken(pattern: str) -> str:
        return re.sub(r"(?<!\[\^) ", f" (?:[{_START}{_LINE}] )?", _marked(pattern))

    either = broken("|".join([*longest_first, *PATTERNS.values()]))
    return f"(?<=[{_STOP}{_START}] )(?:(?:{either})(?= [{_STOP}-{_LINE}])|{broken(NOTICE)}{_marked(_NOTICE_END)})"


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, sentences, licences`` for every row of ``docs`` (``doc_id, text``).

    ``sentences`` are the identifiers of all known sentences of the whole text, however long, in
    order; a notice that names several licences has one for each. ``licences`` are the licences
    whose rules they match, in the order of ``RULES``. "All rights reserved" before a licence's own
    text belongs to its copyright line and doesn't count. Both are empty for null texts and for
    texts without a known sentence. Repeated rows each give their own.
    """
    known = {" ".join(re.findall(r"[^\W_]+", text.lower())): name for name, text in SENTENCES.items()}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    sentences = F.regexp_extract_all(normalised(F.col("text")), F.lit(_sentence_pattern(list(known))), F.lit(0))

    def names(sentence: Column) -> Column:
        words = F.regexp_replace(sentence, f"[{_START}{_LINE}] ", "")
        variable = [F.when(words.rlike(f"^(?:{_marked(p)})$"), F.lit(name)) for name, p in PATTERNS.items()]
        one = F.coalesce(F.element_at(table, words), *variable)
        named = F.regexp_extract_all(words, F.lit(rf"(?<![^ ]){_NAME}(?![^ ])"), F.lit(0))
        licence = lambda n: F.coalesce(*[F.when(n.rlike(f"^(?:{p})$"), F.lit(f"{licence}-notice")) for licence, p in NAMES.items()])
        return F.when(one.isNotNull(), F.array(one)).otherwise(F.array_distinct(F.transform(named, licence)))

    ids = F.flatten(F.transform(sentences, names))
    nothing = F.array().cast("array<string>")
    likely = F.lit(False)
    for hint in _HINTS:
        likely = likely | F.lower("text").contains(hint)
    found = docs.select("doc_id", F.when(likely, ids).otherwise(nothing).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    own_text = "|".join(["mit-grant", "isc-grant", "bsd-grant", r"[^ ]+-header", r"[^ ]+-text"])
    licences, rest = [], F.regexp_replace(sequence, f" all-rights (?= (?:{own_text}) )", "")
    for licence, rules in RULES.items():
        matched = F.lit(False)
        for rule in rules:
            pattern = " " + "  ".join(rule) + " "
            matched = matched | rest.contains(pattern)
        licences.append(F.when(matched, F.lit(licence)))
        for rule in rules:
            if len(rule) > 1:
                rest = F.replace(rest, F.lit(" " + "  ".join(rule) + " "), F.lit(" | "))
    return found.select("doc_id", "sentences", F.array_compact(F.array(*licences)).alias("licences"))
