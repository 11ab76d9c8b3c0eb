"""Licence statements in texts, recognised by their sentences.

A text is split into sentences, and each sentence is normalised (lower case, letters and digits
only) and looked up among the sentences of known licence statements. Titles, copyright lines and
statements often have no end mark, so known sentences are also found where they fill one or more whole
lines between two end marks. What remains of a text is a short sequence of sentence identifiers. A rule names a licence by an ordered sequence of
identifiers; it matches where known sentences follow each other in that order, whatever unknown
sentences stand between them. Of the rules that match from the same sentence on, the longest
counts, so the two- and three-clause forms of one licence are told apart.

All of it happens inside a row, so nothing is shuffled. Null and empty texts hold no licence. A
statement found several times is reported each time, and rows that repeat an id are read as
separate texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for up to GAP_WORDS words of any kind within a sentence, such as a holder's name.
GAP = "anyname"
GAP_WORDS = 20
_NOTICE = "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
# Licences (SPDX identifiers where there are any) and statements that name them.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. Neither the name of anyname nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    *[
        (f"{licence}-or-later", _NOTICE.format(f"GNU {kind} Public License", mark, version))
        for licence, kind, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.0", "Library General", "2"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
        for mark in (",", ";")
    ],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions:",
    ),
    # Titles of full texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
)


def sentences(text: Column) -> Column:
    """The text cut after every mark that ends a sentence or clause and is followed by white space.

    The point of a company's form, as in "Name, Inc.", ends no sentence."""
    return F.split(text, r"(?<=[.;:!?])(?<!\b(?:Inc|Ltd|Corp|Co)\.)\s+")


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _rules(spark: SparkSession, statements: Sequence[tuple[str, str]]) -> tuple[dict[str, int], list[tuple[str, list[int]]]]:
    """Sentence identifiers by normalised sentence, and each rule's identifiers in order."""
    table = spark.createDataFrame([(i, *s) for i, s in enumerate(statements)], "n int, licence string, text string")
    parts = F.filter(F.transform(sentences(F.col("text")), normalised), lambda s: s != "")
    rows = table.select("n", "licence", parts.alias("parts")).orderBy("n").collect()
    known: dict[str, int] = {}
    return known, [(r.licence, [known.setdefault(s, len(known)) for s in r.parts]) for r in rows]


def licence_statements(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", statements: Sequence[tuple[str, str]] = STATEMENTS
) -> DataFrame:
    """One row per statement found: the document's id, ``licence``, ``sentence`` (index in the
    text of the statement's first sentence, from 0) and ``n_sentences`` of the statement."""
    known, rules = _rules(docs.sparkSession, statements)
    ids = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    rule_table = F.array(*[F.struct(F.lit(len(r)).alias("n"), F.lit(name).alias("licence"), F.array(*map(F.lit, r)).alias("ids")) for name, r in rules])

    # Known sentences that start and end with a line, the longest first.
    gap, edge, word = r"[^\p{L}\p{N}]++", r"[^\p{L}\p{N}\n]*+", r"[\p{L}\p{N}]++"
    any_words = f"{word}(?:{gap}{word}){{0,{GAP_WORDS - 1}}}?"
    forms = [gap.join(any_words if w == GAP else w for w in s.split(" ")) for s in sorted(known, key=len, reverse=True)]
    lines = f"(?dm)^{edge}({'|'.join(forms)}){edge}$"

    def identifier(sentence: Column) -> Column:
        for s in (s for s in known if GAP in s.split(" ")):
            sentence = F.regexp_replace(sentence, f"^{s.replace(GAP, '.+')}$", s)
        return F.element_at(ids, sentence)

    def found(sentence: Column, at: Column) -> Column:
        hits = F.regexp_extract_all(F.lower(sentence), F.lit(lines), F.lit(1))
        return F.transform(hits, lambda s: F.struct(at.alias("at"), identifier(normalised(s)).alias("id")))

    # Texts without the first words of any statement are left out before they are split.
    openings = "|".join(sorted({r"[^\p{L}\p{N}]+".join(s.split(" ")[:3]) for s in known if known[s] in {r[0] for _, r in rules}}))
    marked = docs.where(F.col(text_col).rlike(f"(?i){openings}"))
    hits = F.flatten(F.transform(sentences(F.col(text_col)), found))
    rows = marked.select(F.col(id_col).alias("key"), hits.alias("hits")).where(F.size("hits") > 0)
    rows = rows.withColumn("ids", F.transform("hits", lambda h: h["id"]))

    def best(h: Column, i: Column) -> Column:
        fits = F.filter(rule_table, lambda r: F.slice(F.col("ids"), i + 1, r["n"]) == r["ids"])
        return F.struct(h["at"].alias("at"), F.array_max(F.transform(fits, lambda r: F.struct(r["n"].alias("n"), r["licence"].alias("licence")))).alias("rule"))

    matches = F.filter(F.transform("hits", best), lambda m: m["rule"].isNotNull())
    out = rows.select("key", F.explode(matches).alias("m"))
    return out.select(F.col("key").alias(id_col), F.col("m.rule.licence").alias("licence"), F.col("m.at").alias("sentence"), F.col("m.rule.n").alias("n_sentences"))
