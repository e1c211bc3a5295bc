"""Licence statements in documents, recognised sentence by sentence.

Texts are cut into sentences, which are normalised and looked up among known licence sentences.
A licence rule is an ordered sequence of such sentences; other sentences may lie between them.
Everything is a DataFrame expression over the row's own text: no join, no shuffle.
"""
from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import read_table

SUBJECT = "(?:this|the) (?:project|software|work|library|package|program|code|repository|module) is (?=(?:licensed|released|distributed) under)"
POINTER = "(?: please)? see(?: the)?(?: accompanying)?(?: (?:license|licence|copying|md|txt))+(?: file)?(?: for(?: the)?(?: full| more)?(?: license)? (?:details|information|text))?"
"""What a sentence may begin and end with without saying anything else, in normalised words."""


def _plain(sentence: str) -> str:
    """A sentence as it is looked up: lower-case letters and digits, without its subject and pointers to a file."""
    words = re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()
    return re.sub(f"^{SUBJECT}", "", re.sub(f"{POINTER}$", "", words))


# sentences of public licence texts and notices, by identifier
SENTENCES = {
    "apache2_under": "Licensed under the Apache License, Version 2.0.",
    "apache2_head": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache2_comply": "you may not use this file except in compliance with the License.",
    "apache2_title": "Apache License",
    "apache2_version": "Version 2.0, January 2004",
    "apache2_heading": "Apache License Version 2.0, January 2004",
    "apache2_heading_link": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "apache2_basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                     "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "mit_release": "Released under the MIT License.",
    "mit_under": "Licensed under the MIT License.",
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                 "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
                 "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
                 "is furnished to do so, subject to the following conditions:",
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                 "conditions are met:",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                  "in the documentation and/or other materials provided with the distribution.",
    "bsd_names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                 "from this software without specific prior written permission.",
    "gpl_free": "This program is free software:",
    "mpl2_terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",  # its number follows the full stop
    "mpl2_under": "Licensed under the Mozilla Public License, version 2.0.",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
    "isc_grant_and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                     "provided that the above copyright notice and this permission notice appear in all copies.",
    "isc_under": "Licensed under the ISC License.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc_by_4": "Licensed under CC BY 4.0.",
    "cc_by_sa_4": "Licensed under CC BY-SA 4.0.",
    "cc_by_nc_4": "Licensed under CC BY-NC 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "reserved": "All rights reserved.",
}

RESERVED = "LicenseRef-all-rights-reserved"
"""Reported where a text reserves all rights, for which there is no common identifier."""

# licence name (an SPDX identifier) and the sentences that state it, in order; no known sentence lies between two joined by a comma
RULES = [
    ("Apache-2.0", ["apache2_under"]),
    ("Apache-2.0", ["apache2_head", "apache2_comply", "apache2_basis"]),
    ("Apache-2.0", ["apache2_title,apache2_version"]),
    ("Apache-2.0", ["apache2_heading"]),
    ("Apache-2.0", ["apache2_heading_link"]),
    ("MIT", ["mit_release"]),
    ("MIT", ["mit_under"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("MPL-2.0", ["mpl2_terms"]),
    ("MPL-2.0", ["mpl2_under"]),
    ("ISC", ["isc_grant"]),
    ("ISC", ["isc_grant_and"]),
    ("ISC", ["isc_under"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc_by_4"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_4"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_4"]),
    ("CC0-1.0", ["cc0"]),
    (RESERVED, ["reserved"]),
]

# the GNU licences share their notices, which differ in name, version and punctuation
for _key, _name, _title, _version in [
        ("gpl", "GPL-2.0", "General Public License", "2"), ("gpl", "GPL-3.0", "General Public License", "3"),
        ("lgpl", "LGPL-2.0", "Library General Public License", "2"), ("lgpl", "LGPL-2.1", "Lesser General Public License", "2.1"),
        ("lgpl", "LGPL-3.0", "Lesser General Public License", "3"), ("agpl", "AGPL-3.0", "Affero General Public License", "3")]:
    _id, _number = _key + _version.replace(".", ""), "gnu" + _version.replace(".", "")
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_title}"
    _published, _family = "as published by the Free Software Foundation", _title.split()[0].lower() + "_terms"
    _later = f"either version {_version} of the License, or (at your option) any later version."
    SENTENCES |= {
        f"{_id}_under": f"This work is licensed under the GNU {_title}, version {_version}.",
        f"{_id}_under_later": f"This work is licensed under the GNU {_title}, version {_version} or later.",
        f"{_id}_terms": f"{_terms} {_published}, {_later}",
        f"{_id}_terms_only": f"{_terms} {_published}, version {_version} of the License.",
        f"{_id}_terms_version": f"{_terms} {_published}, version {_version}.",
        f"{_id}_version_terms": f"{_terms} version {_version} {_published}.",
        _family: f"{_terms} {_published};",
        f"{_number}_later": _later,
        f"{_number}_only": f"version {_version} of the License.",
    }
    RULES += [(f"{_name}-only", [s]) for s in (f"{_id}_under", f"{_id}_terms_only", f"{_id}_terms_version", f"{_id}_version_terms",
                                               f"{_family},{_number}_only")]
    RULES += [(f"{_name}-or-later", [s]) for s in (f"{_id}_under_later", f"{_id}_terms", f"{_family},{_number}_later")]

# what projects call their licence: "licensed under the ..." and "released under the ..."
TITLES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MIT": ["MIT License", "MIT licence"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0 License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
}
for _name, _titles in TITLES.items():
    for _number, _title in enumerate(_titles):
        _id = f"title_{_plain(_name).replace(' ', '_')}_{_number}"
        SENTENCES |= {f"{_id}_{_verb}": f"{_verb} under the {_title}." for _verb in ("licensed", "released", "distributed")}
        RULES += [(_name, [f"{_id}_{_verb}"]) for _verb in ("licensed", "released", "distributed")]

# tags in source files, for every licence above; of two licences to choose from, both are reported
_names = list(dict.fromkeys(name for name, _ in RULES if name != RESERVED))
for _name in _names:
    _id = f"tag_{_plain(_name).replace(' ', '_')}"
    SENTENCES[_id] = f"SPDX-License-Identifier: {_name}"
    RULES.append((_name, [_id]))
for _pair in (("MIT", "Apache-2.0"), ("Apache-2.0", "MIT")):
    _id = "tag_" + "_or_".join(_plain(n).replace(" ", "_") for n in _pair)
    SENTENCES[_id] = f"SPDX-License-Identifier: {' OR '.join(_pair)}"
    RULES += [(_name, [_id]) for _name in _pair]
for _name, _later in [(n.removesuffix("-only"), n.removesuffix("-only") + "-or-later") for n in _names if n.endswith("-only")]:
    _id = f"tag_{_plain(_name).replace(' ', '_')}"  # the tags' older form: GPL-2.0 and GPL-2.0+
    SENTENCES |= {_id: f"SPDX-License-Identifier: {_name}", f"{_id}_plus": f"SPDX-License-Identifier: {_name} plus"}
    RULES += [(f"{_name}-only", [_id]), (_later, [f"{_id}_plus"])]

CUES = ("licen", "copyright", "software", "redistribution", "reserved")
"""Every known sentence has one of these, so a text without them is not cut up."""
BREAKS = r"(?:[.;!?]|(?<!SPDX-License-Identifier):)(?=\s|$)"
"""Where sentences end; a tag and its value are one sentence."""
IMPLIED = [("BSD-2-Clause", "BSD-3-Clause"), (RESERVED, "BSD-2-Clause"), (RESERVED, "BSD-3-Clause")]
"""A licence whose rule is part of another's text is not reported beside that one."""


def _found(text: Column, breaks: str) -> Column:
    """Identifiers of the known sentences in a text, in order. ``breaks`` ends sentences."""
    known = {_plain(s): name for name, s in reversed(SENTENCES.items())}  # of equal sentences, the first names them
    names = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    tagged = F.regexp_replace(text, r"(?<=GPL-\d\.\d)\+", " plus")
    plain = F.regexp_replace(F.lower(F.regexp_replace(tagged, breaks, "\u0001")), "[^a-z0-9\u0001]+", " ")
    plain = F.regexp_replace(plain, f"{POINTER} ?(?=\u0001|$)", "")
    plain = F.regexp_replace(plain, f"(?<=^|\u0001|^ |\u0001 ){SUBJECT}", "")
    sentences = F.transform(F.split(plain, "\u0001"), lambda s: F.trim(s))
    found = F.transform(F.filter(sentences, lambda s: s.isin(*known)), lambda s: names[s])
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(found)


def _stated(sentences: Column) -> Column:
    """Names of the licences whose rules the identifier sequence matches."""
    line = F.concat(F.lit(","), F.array_join(sentences, ","), F.lit(","))
    rules = [F.when(line.rlike("," + ",(?:[a-z0-9_]+,)*".join(sequence) + ","), F.lit(name)) for name, sequence in RULES]
    return F.array_compact(F.array(*rules))


def find_licenses(documents: DataFrame) -> DataFrame:
    """Add license_sentences and licenses to documents with a ``text``, replacing such columns.

    A sentence ends at . : ; ! or ? before white space. A line may wrap anywhere, or be a sentence
    of its own without a full stop; both readings are searched. ``licenses`` is sorted, without
    repeats, and empty where no rule matches; so are both columns for null and empty texts. Texts of
    any length are searched whole, repeated rows stay, and all other columns are kept."""
    lower = F.lower("text")
    text = F.when(reduce(or_, (F.contains(lower, F.lit(cue)) for cue in CUES)), F.col("text"))
    wrapped, lines = _found(text, BREAKS + r"|\n\s*\n"), _found(text, BREAKS + r"|\n")
    both = (documents.withColumn("_wrapped", wrapped).withColumn("_lines", lines)
            .withColumn("licenses", F.array_distinct(F.concat(_stated(F.col("_wrapped")), _stated(F.col("_lines")))))
            .withColumn("license_sentences", F.array_distinct(F.concat("_wrapped", "_lines"))))
    implied = [F.when(F.array_contains("licenses", larger), F.lit(smaller)) for smaller, larger in IMPLIED]
    return (both.withColumn("licenses", F.array_sort(F.array_except("licenses", F.array_compact(F.array(*implied)))))
            .drop("_wrapped", "_lines"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, and the sentences that state them."""
    return find_licenses(read_table(spark, folder, "documents", "doc_id", "text")).select("doc_id", "licenses", "license_sentences")
