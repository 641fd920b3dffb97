"""Licence notices in documents, found by likeness to known notices.

A notice may stand anywhere in a text, also among other words or across lines.
Words are lower-cased, and a part of a text is compared with a licence template
by the Dice coefficient over distinct word bigrams. Parts begin and end where
runs of the template's bigrams do, as other edges only lower the coefficient.
Of parts that overlap, the one that agrees most with its template counts. Texts
without any of the bigrams that a match must have are not split at all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:")
_BSD_2 = (f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this "
          "list of conditions and the following disclaimer. 2. Redistributions in binary form must "
          "reproduce the above copyright notice, this list of conditions and the following "
          "disclaimer in the documentation and/or other materials provided with the distribution.")

# Customary notices, by SPDX identifier. Words in brackets must occur in a match.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version [2].0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version [2].0 (the "License"); you may not '
                   "use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to [endorse] or promote products derived from this "
                     "software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. [2].0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including "
             "commercial applications, and to alter it and redistribute it freely, subject to the "
             "following restrictions:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization "
                "obtaining a copy of the software and accompanying documentation covered by this "
                'license (the "Software") to use, reproduce, display, distribute, execute, and '
                "transmit the Software, and to prepare derivative works of the Software, and to "
                "permit third-parties to whom the Software is furnished to do so, all subject to "
                "the following:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related "
                "or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
]
for _version in ["1", "2"]:
    TEMPLATES.append((f"EPL-{_version}.0", "This program and the accompanying materials are made "
                      "available under the terms of the Eclipse Public License "
                      f"v. [{_version}].0"))
for _version in ["1.1", "1.2", "1.3"]:
    TEMPLATES.append((f"GFDL-{_version}", "Permission is granted to copy, distribute and/or modify "
                      "this document under the terms of the GNU Free Documentation License, "
                      f"Version [{_version}] or any later version published by the Free Software "
                      "Foundation"))
# The last of each has no version, which allows any.
for _name, _kind, _versions in [
        ("GPL", "General", {"2.0": "[2]", "3.0": "[3]", "1.0-or-later": None}),
        ("LGPL", "Lesser General", {"2.1": "[2.1]", "3.0": "[3]", "2.0-or-later": None}),
        ("AGPL", "Affero General", {"3.0": "[3]", "1.0-or-later": None})]:
    for _version, _words in _versions.items():
        TEMPLATES.append((f"{_name}-{_version}", f"This work is licensed under the GNU {_kind} Public "
                          f"License{f', version {_words}' if _words else ''}."))
        if _words:
            TEMPLATES.append((f"{_name}-{_version}", "This program is free software: you can "
                              "redistribute it and/or modify it under the terms of the GNU "
                              f"{_kind} Public License as published by the Free Software Foundation, "
                              f"either version {_words} of the License, or (at your option) any later "
                              "version."))
for _name, _kind in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"),
                     ("BY-NC", "-NonCommercial"), ("BY-NC-SA", "-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
    for _version, _words, _scope in [("2.0", "[2].0", "Generic"), ("2.5", "[2.5]", "Generic"),
                                     ("3.0", "[3].0", "Unported"), ("4.0", "[4].0", "International")]:
        TEMPLATES += [(f"CC-{_name}-{_version}", f"Licensed under CC {_name} {_words}."),
                      (f"CC-{_name}-{_version}", "This work is licensed under a Creative Commons "
                                                 f"Attribution{_kind} {_words} {_scope} License.")]


def template_words(text: str) -> list[str]:
    """Lower-cased words, with "v2" and "v. 2" written as "version 2"."""
    return re.findall(r"[^\W_]+", re.sub(r"\bv[ .]*(?=\d)", "version ", text.lower()))


def template_bigrams(text: str) -> list[str]:
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def size_bounds(size: int, min_dice: float) -> tuple[float, float]:
    """Sizes that a set must have to reach ``min_dice`` with one of ``size``."""
    ratio = min_dice / (2 - min_dice)
    return size * ratio, size / ratio


def anchors(grams: list[str], min_dice: float) -> set[str]:
    """Bigrams of which a text must have one to reach ``min_dice`` with the template.

    A match shares at least a known part of the template's bigrams, so one more
    than it may lack can't all be missing. The longest are chosen, as these are
    rarest in other texts, and those with "version" last, as it has other spellings.
    """
    lacking = int(len(grams) - size_bounds(len(grams), min_dice)[0])
    return set(sorted(grams, key=lambda g: ("version" in g, -len(g)))[:lacking + 1])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _notices(tokens: Column, templates: Column, grams_of_all: list[str], min_dice: float) -> Column:
    """The best matches that don't overlap, among words of which the last of a line ends in \\n."""
    ends_line = lambda part: F.transform(part, lambda t: t.endswith("\n"))

    def matches(words: Column, grams: Column, hits: Column, t: Column) -> Column:
        def windows(at: Column) -> Column:
            numbered = F.transform(at, lambda p, k: F.struct(p.alias("p"), k.alias("k")))
            starts = F.filter(numbered, lambda x: (x["k"] == 0) | (
                F.get(at, x["k"] - 1) != x["p"] - 1))
            ends = F.filter(numbered, lambda x: (x["k"] == F.size(at) - 1) | (
                F.get(at, x["k"] + 1) != x["p"] + 1))
            return _with(ends, lambda ends: F.flatten(F.transform(starts, lambda a, run: F.transform(
                F.filter(F.slice(ends, run + 1, t["most"]), lambda b: (
                    b["k"] - a["k"] + 1 >= t["least"]) & (b["p"] - a["p"] < t["most"])),
                lambda b: F.struct(a["p"].alias("start"), b["p"].alias("end"))))))

        def compare(w: Column) -> Column:
            length = w["end"] - w["start"] + 1
            # A part shorter than the template takes in the words beside it, up to the
            # ends of its line or sentence.
            lacking = F.greatest(t["size"] - length, F.lit(0))
            before = ends_line(F.reverse(F.slice(tokens, F.greatest(w["start"] - lacking, F.lit(0)) + 1,
                                                 F.least(lacking, w["start"]))))
            after = ends_line(F.slice(tokens, w["end"] + 2, lacking))
            room = lambda part: F.coalesce(F.nullif(F.array_position(part, True), F.lit(0)) - 1,
                                           F.size(part)).cast("int")
            found = F.array_distinct(F.slice(grams, w["start"] + 1, length))
            shared = F.size(F.array_intersect(found, t["grams"]))
            size = F.greatest(F.size(found), F.least(t["size"], F.size(found) + room(before)
                                                     + room(after)))
            complete = F.size(F.array_except(
                t["required"], F.slice(words, w["start"] + 1, length + 1))) == 0
            return F.struct((2 * shared - size).alias("agreed"),
                            F.when(complete, 2.0 * shared / (size + t["size"])).alias("dice"),
                            t["license"].alias("license"), w["start"].alias("start"),
                            w["end"].alias("end"))

        own = F.transform(F.filter(hits, lambda h: F.array_contains(t["grams"], h["gram"])),
                          lambda h: h["at"])
        return F.filter(F.transform(_with(own, windows), compare), lambda m: m["dice"] >= min_dice)

    def best(found: Column) -> Column:
        apart = lambda kept, m: ~F.exists(kept, lambda k: (k["start"] <= m["end"])
                                          & (m["start"] <= k["end"]))
        return F.aggregate(F.reverse(F.array_sort(found)), F.slice(found, 1, 0),
                           lambda kept, m: F.when(apart(kept, m), F.concat(kept, F.array(m)))
                           .otherwise(kept))

    def search(words: Column) -> Column:
        pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                           lambda a, b: F.concat_ws(" ", a, b))
        return _with(pairs, lambda grams: _with(
            F.filter(F.transform(grams, lambda g, i: F.struct(i.alias("at"), g.alias("gram"))),
                     lambda h: h["gram"].isin(grams_of_all)),
            lambda hits: _with(F.flatten(F.transform(
                templates, lambda t: matches(words, grams, hits, t))), best)))

    return _with(F.transform(tokens, lambda t: F.translate(t, "\n", "")), search)


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """Add ``licenses``, ``license`` and ``license_dice`` to the documents.

    ``licenses`` lists the licence of each notice in the text, in order of name.
    ``license`` is the one with the highest coefficient; of equal ones the last
    by name. Texts that match none, and null or empty ones, have an empty list
    and nulls. Existing columns of these names are replaced.
    """
    known = [(name, template_bigrams(text), text) for name, text in templates or TEMPLATES]

    def described(name: str, grams: list[str], text: str) -> Column:
        least, most = size_bounds(len(grams), min_dice)
        required = template_words(" ".join(re.findall(r"\[(.*?)\]", text)))
        return F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, grams)).alias("grams"),
                        F.array(*map(F.lit, required)).cast("array<string>").alias("required"),
                        F.lit(len(grams)).alias("size"),
                        F.lit(math.ceil(least - 1e-9)).alias("least"),
                        F.lit(2 * math.ceil(most)).alias("most"))

    # Words are runs of digits, a-z and characters beyond ASCII.
    letters = r"0-9a-z\x{80}-\x{10FFFF}"
    lower = F.lower(F.coalesce("text", F.lit("")))
    possible = reduce(Column.__or__, [
        F.col("__flat").contains(gram)
        for gram in sorted(set().union(*[anchors(grams, min_dice) for _, grams, _ in known]))])
    spelled = F.regexp_replace(lower, rf"(?<![{letters}])v[ .]*(?=[0-9])", "version ")
    lines = F.regexp_replace(spelled, r"[.!?:;](?=\s)", "\n")
    plain = F.regexp_replace(F.regexp_replace(lines, rf"[^{letters}\n]+", " "), r" ?\n[ \n]*", "\n ")
    tokens = F.split(F.concat(F.regexp_replace(plain, r"^[ \n]+|[ \n]+$", ""), F.lit("\n")), " ")
    found = F.when(possible, _with(tokens, lambda t: _notices(
        t, F.array(*[described(*k) for k in known]),
        sorted(set().union(*[grams for _, grams, _ in known])), min_dice)))
    best = F.array_max(F.transform("__found", lambda m: F.struct(m["dice"], m["license"])))
    return (documents.drop("licenses", "license", "license_dice")
            .withColumn("__flat", F.regexp_replace(lower, f"[^{letters}]+", " "))
            .withColumn("__found", found)
            .withColumns({"licenses": F.coalesce(F.array_sort(F.array_distinct("__found.license")),
                                                 F.array().cast("array<string>")),
                          "license": best["license"], "license_dice": best["dice"]})
            .drop("__flat", "__found"))
