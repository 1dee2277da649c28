"""Licence scan: known licence sentences, and rules on their order.

A text is cut into sentences, each is normalised and looked up among the known sentences of
licences and notices. A licence is recognised where its sentences follow one another in the
text; sentences that are not known, such as copyright lines, may stand between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of common licences and notices, by identifier, as their authors word them.
SENTENCES = {
    "mit-name": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-2-short": "Licensed under the Apache License, Version 2.0",
    "apache-2-use": "you may not use this file except in compliance with the License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                 "all copies",
    "gpl-free": "This program is free software",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation",
    "gpl-2-version": "either version 2 of the License, or (at your option) any later version",
    "gpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation, either version 2 of the License, or (at your option) "
                   "any later version",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                  "published by the Free Software Foundation",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-free": "This library is free software",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                  "published by the Free Software Foundation",
    "lgpl-2.1-version": "either version 2.1 of the License, or (at your option) any later version",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "epl-2-title": "Eclipse Public License - v 2.0",
    "bsl-1-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "cc0-title": "CC0 1.0 Universal",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-4-short": "Licensed under CC BY 4.0",
    "cc-by-sa-4-short": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4-short": "Licensed under CC BY-NC 4.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}

#: A licence and the sentences that state it, in their order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-2-header", "apache-2-use")),
    ("Apache-2.0", ("apache-2-short",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-2-later")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-terms", "gpl-2-version")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-3-later")),
    ("GPL-3.0", ("gpl-3-work",)),
    ("GPL-2.0-only", ("gpl-free", "gpl-2-only")),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("AGPL-3.0", ("agpl-3-title",)),
    ("LGPL-2.1", ("lgpl-2.1-title",)),
    ("LGPL-3.0", ("lgpl-3-title",)),
    ("LGPL-2.1-or-later", ("lgpl-free", "lgpl-terms", "lgpl-2.1-version")),
    ("Apache-2.0", ("apache-2-title",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("EPL-2.0", ("epl-2-title",)),
    ("BSL-1.0", ("bsl-1-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-4.0", ("cc-by-4-short",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-short",)),
    ("Unlicense", ("unlicense",)),
    ("LicenseRef-all-rights-reserved", ("reserved",)),
)

#: Sentences with a slot for a name, which may itself hold a full stop, and the wording that is known.
SLOTS = (
    (r"(?is)neither\s+the\s+names?\s+of\s+.{1,200}?\s+nor\s+the\s+names\s+of\s+(?:its|their|the)\s+contributors",
     "Neither the name of the copyright holder nor the names of its contributors"),
)

#: Every known sentence has one of these; texts without any are not cut into sentences.
SIGNS = ("licen", "permi", "redistribut", "copyright", "software", "rights reserved", "cc0")

#: The full stop in "v. 2.0" ends no sentence.
SENTENCE_END = r"[.!?;:]+(?=\s|$)(?!(?<=\b[vV]\.)\s+\d)"
#: A line without letters and digits, such as an empty one in a comment.
BLANK_LINE = r"\n[^\p{L}\p{N}]*\n"
#: A line that names a holder of rights; the licence may begin right below it.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\p{N}\n]*(?:c\)|\d{4})|c\)\s*\d{4}|(?<=©)\s*\d{4}).*$"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between the words."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _known(sentences: Column) -> Column:
    """The identifiers of the known sentences, in their order."""
    table = F.create_map(*[x for name, text in SENTENCES.items() for x in (normalised(F.lit(text)), F.lit(name))])
    return F.array_compact(F.transform(sentences, lambda s: F.try_element_at(table, normalised(s))))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `license_sentences` and `licenses` to each document.

    Sentences end at a full stop, another end mark or a line break, and are also tried with
    line breaks as spaces, since licence texts are often wrapped; then they end at blank lines and
    below copyright lines. Sentences that state one licence do not also
    count for another whose rule is a part of the first one's. NULL and empty texts have none;
    existing columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("license_sentences", "licenses")]
    body = F.lower(F.coalesce(F.col(text), F.lit("")))
    marked = F.lit(False)
    for sign in SIGNS:
        marked = marked | F.contains(body, F.lit(sign))
    filled = F.col(text)
    for pattern, known in SLOTS:
        filled = F.regexp_replace(filled, pattern, known)
    by_line = _known(F.split(filled, SENTENCE_END + r"|\n"))
    wrapped = _known(F.split(F.regexp_replace(filled, COPYRIGHT_LINE, "$0\n\n"), SENTENCE_END + "|" + BLANK_LINE))
    none = F.array().cast("array<string>")
    found = docs.select(*own, F.when(marked, F.array(by_line, wrapped)).otherwise(F.array(none, none)).alias("_found"))
    found = found.withColumn("_told", F.concat(
        F.lit("|"), F.array_join(F.get("_found", F.lit(0)), "|"), F.lit("||"),
        F.array_join(F.get("_found", F.lit(1)), "|"), F.lit("|")))
    told = [f"|{'|'.join(names)}|" for _, names in RULES]

    def holds(rule: str) -> Column:
        left = F.col("_told")
        for longer in told:
            if rule in longer and rule != longer:
                left = F.replace(left, F.lit(longer), F.lit("||"))
        return F.contains(left, F.lit(rule))

    rules = [F.when(holds(rule), F.lit(license)) for (license, _), rule in zip(RULES, told, strict=True)]
    return found.select(*own, F.array_distinct(F.flatten("_found")).alias("license_sentences"),
                        F.array_distinct(F.array_compact(F.array(*rules))).alias("licenses"))
