"""Licences named or quoted in text, recognised sentence by sentence.

Normalised sentences are looked up among known licence sentences; the identifiers found,
in text order, are matched against rules, each an ordered list of identifiers. Known
sentences are split like the texts, so one that holds a colon or "v. 2" is found by its
parts, one right after the other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names by which a licence is referred to, besides its identifier.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache 2 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL v3", "GPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "ODbL-1.0": ["Open Database License 1.0", "Open Database License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense"],
    "WTFPL": ["Do What The F*ck You Want To Public License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
} | {
    f"CC-{terms}-{version}": [f"CC {terms} {version}", *(
        f"Creative Commons {words} {version}{scope} License" for words in names for scope in ("", " International", " Unported", " Generic"))]
    for terms, names in {
        "BY": ["Attribution"],
        "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
        "BY-NC": ["Attribution-NonCommercial"],
        "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
        "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
        "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
    }.items() for version in ("2.0", "2.5", "3.0", "4.0")
}
#: What stands before the name in a sentence that puts a work under a licence.
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under", "Published under", "Dual-licensed under",
            "SPDX-License-Identifier:", "License:"]
#: Normalised sentences that put a work under a licence differ in how they open and what follows the name.
_OPENING = (r"^(?:(?:this|the|our|all) (?:[a-z0-9]+ ){0,4}?(?:is|are) )?(?:made )?(?:dual )?"
            r"(?:licensed|released|distributed|available|published|provided) under (?:the terms (?:and conditions )?of )?(?:the |an? )?")
_CLOSING = r"(?: (?:see|refer to|as found in) .*| only| or later| licen[sc]e)+$"
#: Fields name a licence too ("License: ..."); one that holds an expression, such as "MIT OR Apache-2.0", names each in it.
_FIELD = r"""\blicen[sc]e(?:-identifier)?["']?[ \t]*[:=][ \t]*["']?"""
_EXPRESSION = (rf"(?:{_FIELD}\(*|(?!^)\G[ \t]+(?:or|and)[ \t]+\(*)([a-z0-9][a-z0-9.+-]*[a-z0-9+])(?:[ \t]+with[ \t]+[a-z0-9.-]+)?\)*"
               r"""(?=[ \t]*(?:["',;*\n]|-->|$|(?:or|and)[ \t]))""")
#: Sentences of the licences' own texts and notices.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                  "disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                     "compliance with the License.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl-2-notice": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                    "option) any later version.",
    "gpl-3-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                    "option) any later version.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
}
#: Licence, sentences that must occur in this order, sentences that must not follow among them.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"], None),
    ("ISC", ["isc-grant"], None),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], None),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"], "bsd-names"),
    ("Apache-2.0", ["apache-notice"], None),
    ("MPL-2.0", ["mpl-notice"], None),
    ("GPL-2.0", ["gpl-2-notice"], None),
    ("GPL-3.0", ["gpl-3-notice"], None),
    ("Unlicense", ["public-domain"], None),
    *((name, [f"named-{name}"], None) for name in NAMES),
]
#: A known sentence holds at least one of these; texts with none are not taken apart.
TRIGGERS = ("under", "license", "permission", "redistribution", "endorse", "public")


#: Where texts are split: by line, and by sentence across line ends.
BREAKS = {"by_line": r"[.!?:]*\s*\n\s*|[.!?:]+\s+", "by_sentence": r"[.!?:]+\s+|\n\s*\n"}
#: The BSD sentence names the holder, whose name may itself end a sentence ("Inc. nor the names").
_HOLDER = "^(neither the name of .+ )?nor the names of its contributors "
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors "


def normalised(sentence: str) -> str:
    """Lower-case words and numbers, with one space between them."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def canonical(sentence: str) -> str:
    """A normalised sentence; one that puts a work under a licence as "under" and the licence's name."""
    opened = re.sub(_OPENING, "under ", sentence)
    return re.sub(_CLOSING, "", opened) if opened.startswith("under ") else opened


def known_sentences() -> dict[tuple[str, ...], str]:
    """The normalised parts of each sentence to its identifier."""
    def parts(text: str) -> tuple[str, ...]:
        return tuple(canonical(part) for part in filter(None, map(normalised, re.split(BREAKS["by_sentence"], text))))

    known = {parts(text): name for name, text in SENTENCES.items()}
    for name, aliases in NAMES.items():
        for alias in (name, *aliases):
            known[parts(f"Licensed under {alias}")] = f"named-{name}"
    return known


def _part_names(sentences: dict[tuple[str, ...], str]) -> dict[str, str]:
    """Identifiers of all whole sentences, and of the parts of split ones."""
    known = {parts[0]: name for parts, name in sentences.items() if len(parts) == 1}
    for part in sorted({part for parts in sentences if len(parts) > 1 for part in parts}):
        known.setdefault(part, f"part-{len(known)}")
    return known


def _identifiers(text: Column, breaks: str, known: dict[str, str]) -> Column:
    """Identifiers of the known sentences and parts of a text, in order, between bars; others leave only their bars."""
    found = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    single = [part for part in known if " " not in part]
    lower = F.lower(text)
    each = F.regexp_replace(lower, _EXPRESSION, "\n\nlicensed under $1\n\n")
    fields = F.when(F.contains(lower, F.lit("licen")), F.regexp_replace(each, _FIELD, "\n\nlicensed under ")).otherwise(lower)
    plain = F.transform(F.split(fields, breaks), lambda s: F.trim(F.regexp_replace(s, "[^a-z0-9]+", " ")))
    plain = F.transform(plain, lambda s: F.when(F.endswith(s, F.lit("permission")), F.regexp_replace(s, _HOLDER, _ANY_HOLDER))
                        .otherwise(s))
    opened = F.transform(plain, lambda s: F.when(F.contains(s, F.lit(" under ")), F.regexp_replace(s, _OPENING, "under ")).otherwise(s))
    plain = F.transform(opened, lambda s: F.when(F.startswith(s, F.lit("under ")), F.regexp_replace(s, _CLOSING, "")).otherwise(s))
    ids = F.transform(F.filter(plain, lambda s: s != ""), lambda s: F.coalesce(
        F.when(F.contains(s, F.lit(" ")) | s.isin(single), F.try_element_at(found, s)), F.lit("")))
    return F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|"))


def _whole(ids: Column, sentences: dict[tuple[str, ...], str], known: dict[str, str]) -> Column:
    """Neighbouring parts as the sentence they make up; single parts and unknown sentences go."""
    ways: dict[str, list[str]] = {}
    for parts, name in sentences.items():
        if len(parts) > 1:
            ways.setdefault(name, []).append(r"\|".join(known[part] for part in parts))
    joined = ids
    for name, each in ways.items():
        joined = F.regexp_replace(joined, rf"\|(?:{'|'.join(each)})(?=\|)", f"|{name}")
    joined = F.regexp_replace(joined, r"\|part-\d+(?=\|)", "")
    return F.regexp_replace(F.when(F.contains(ids, F.lit("|part-")), joined).otherwise(ids), r"\|{2,}", "|")


def find_licences(documents: DataFrame) -> DataFrame:
    """The licences that every document (`doc_id`, `text`) is put under.

    Returns `doc_id`, `licences` (sorted identifiers, each once), `n_licences` and `sentences`
    (the known sentences, in text order). Licence fields, such as SPDX lines, count as one sentence an identifier. Sentences may stand on a line of their own or be
    wrapped over several. Null and empty texts have none; repeated rows are each answered.
    """
    lower = F.lower(F.coalesce("text", F.lit("")))
    telling = F.lit(False)
    for trigger in TRIGGERS:
        telling = telling | F.contains(lower, F.lit(trigger))
    sentences = known_sentences()
    known = _part_names(sentences)
    found = documents.select("doc_id", *(
        F.when(telling, _identifiers(F.col("text"), breaks, known)).otherwise("|").alias(name) for name, breaks in BREAKS.items()))
    found = found.select("doc_id", *(_whole(F.col(name), sentences, known).alias(name) for name in BREAKS))

    def holds(ids: str, sentences: list[str], without: str | None) -> Column:
        order = r"\|(.*\|)?".join(map(re.escape, sentences))
        match = F.col(ids).rlike(rf"\|{order}\|")
        return match & ~F.contains(F.col(ids), F.lit(f"|{without}|")) if without else match

    rules = [F.when(holds("by_line", s, w) | holds("by_sentence", s, w), F.lit(name)) for name, s, w in RULES]
    longest = F.when(F.length("by_sentence") > F.length("by_line"), F.col("by_sentence")).otherwise(F.col("by_line"))
    any_found = (F.length("by_line") > 1) | (F.length("by_sentence") > 1)
    return (found.withColumn("licences", F.when(any_found, F.sort_array(F.array_distinct(F.array_compact(F.array(*rules)))))
                             .otherwise(F.array().cast("array<string>")))
            .select("doc_id", "licences", F.size("licences").alias("n_licences"),
                    F.filter(F.split(longest, r"\|"), lambda s: s != "").alias("sentences")))
