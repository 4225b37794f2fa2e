"""Finding licence notices in texts.

A notice can stand anywhere: on a line of its own, within a sentence, or wrapped in a comment block.
Texts are read as plain words, and runs of words are compared with licence templates by the Dice
coefficient of their word bigrams: twice the shared bigrams over all bigrams of both. A template's bigrams
count once however often a run repeats them, and others each time. The run most
like a template begins and ends with bigrams of the template, as others at its ends only lower
the coefficient. For a coefficient of ``t`` the smaller of two sets needs at least ``t / (2 - t)`` of
the larger one's size, which bounds a run's length and rules out most runs before any is compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from math import ceil
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences in short notices. Words in brackets tell a licence and version from its relatives.
NAMES = (
    ("Apache-2.0", "the [Apache License, Version 2.0]"),
    ("Apache-2.0", "the [Apache License 2.0]"),
    ("Apache-2.0", "the [Apache 2.0] License"),
    ("MIT", "the [MIT License]"),
    ("GPL-3.0", "the [GNU General] Public License, [version 3]"),
    ("GPL-3.0", "the [GNU General] Public [License v3].0"),
    ("GPL-3.0", "the [GNU GPL], [version 3]"),
    ("GPL-3.0", "the GNU [GPL v3]"),
    ("GPL-3.0", "[the GPLv3]"),
    ("GPL-2.0", "the [GNU General] Public License, [version 2]"),
    ("GPL-2.0", "the [GNU General] Public [License v2].0"),
    ("GPL-2.0", "the [GNU GPL], [version 2]"),
    ("GPL-2.0", "the GNU [GPL v2]"),
    ("GPL-2.0", "[the GPLv2]"),
    ("LGPL-3.0", "the [GNU Lesser] General Public License, [version 3]"),
    ("LGPL-3.0", "the GNU [LGPL v3]"),
    ("LGPL-2.1", "the [GNU Lesser] General Public License, [version 2.1]"),
    ("LGPL-2.1", "the GNU [LGPL v2.1]"),
    ("AGPL-3.0", "the [GNU Affero] General Public License, [version 3]"),
    ("AGPL-3.0", "the GNU [AGPL v3]"),
    ("ISC", "the [ISC License]"),
    ("BSD-2-Clause", "the [BSD 2-Clause] License"),
    ("BSD-2-Clause", "the [2-Clause BSD] License"),
    ("BSD-3-Clause", "the [BSD 3-Clause] License"),
    ("BSD-3-Clause", "the [3-Clause BSD] License"),
    ("MPL-2.0", "the [Mozilla Public] License, [version 2.0]"),
    ("MPL-2.0", "the [Mozilla Public License 2.0]"),
    ("CC-BY-4.0", "a Creative [Commons Attribution 4.0] International License"),
    ("CC-BY-SA-4.0", "a Creative [Commons Attribution-ShareAlike 4.0] International License"),
    ("CC-BY-NC-4.0", "a Creative [Commons Attribution-NonCommercial 4.0] International License"),
    ("CC-BY-4.0", "[CC BY 4.0]"),
    ("CC-BY-SA-4.0", "[CC BY-SA 4.0]"),
    ("CC-BY-NC-4.0", "[CC BY-NC 4.0]"),
)

#: Notices by which works name their licence, as their publishers word them. A run of words without all
#: bigrams in brackets is another licence or version, however like it is otherwise.
TEMPLATES = (
    *[(license, f"Licensed under {name}.") for license, name in NAMES],
    *[(license, re.sub("^(the|a) ", "", name)) for license, name in NAMES],
    *[(license, f"SPDX-License-[Identifier: {license}]") for license in sorted({license for license, _ in NAMES})],
    ("Apache-2.0", 'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
                   "implied. See the License for the specific language governing permissions and limitations under the "
                   "License."),
    ("MIT", "Released under the [MIT License]."),
    ("MIT", "Licensed [under MIT]."),
    ("GPL-3.0", "Licensed [under GPLv3]."),
    ("GPL-2.0", "Licensed [under GPLv2]."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("GPL-3.0", "This work is licensed under the [GNU General] Public License, [version 3]."),
    ("GPL-2.0", "This work is licensed under the [GNU General] Public License, [version 2]."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General] "
                "Public License as published by the Free Software Foundation, either [version 3] of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the [GNU General] "
                "Public License as published by the Free Software Foundation; either [version 2] of the License, or (at your "
                "option) any later version."),
    ("LGPL-3.0", "This library is free software; you can redistribute it and/or modify it under the terms of the [GNU Lesser] "
                 "General Public License as published by the Free Software Foundation; either [version 3] of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the [GNU Lesser] "
                 "General Public License as published by the Free Software Foundation; either [version 2.1] of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU Affero] "
                 "General Public License as published by the Free Software Foundation, either [version 3] of the License, or "
                 "(at your option) any later version."),
    ("ISC", "[Permission to] use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    # Both BSD licences open alike. One goes on from its second condition to the disclaimer, the other has a third.
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                     "following disclaimer in the documentation and/or other materials provided with the [distribution. THIS] "
                     "SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", "[Neither the name] of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public] License, [v. 2.0]."),
    ("CC-BY-4.0", "This work is licensed under a Creative [Commons Attribution 4.0] International License."),
)


WORD = "[A-Za-z0-9]+"
GAP = "[^A-Za-z0-9]"
#: As many as a long has bits.
MOST_BIGRAMS = 64


def plain_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall(WORD, text)]


def word_pairs(text: str) -> list[str]:
    words = plain_words(text)
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def telling_pairs(template: str) -> set[str]:
    """The bigrams in brackets."""
    return {pair for part in re.findall(r"\[(.*?)\]", template) for pair in word_pairs(part)}


def _once(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often the result uses it."""
    return F.transform(F.array(value), result)[0]


def _bigrams(text: Column) -> Column:
    """The ``word_pairs`` of a text."""
    def pairs(words: Column) -> Column:
        return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                          lambda a, b: F.concat(a, F.lit(" "), b))

    return _once(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower), pairs)


def _anchors(bigrams: set[str], telling: set[str], least: float) -> list[frozenset[str]]:
    """Sets of words of which every run like enough to a template with these bigrams has a whole one.

    Such a run has all telling bigrams. Without these, it still lacks at most a share of ``1 - least``
    of the bigrams, so it has one of the words that are in more.
    """
    if telling:
        return [frozenset(word for pair in telling for word in pair.split())]
    chosen, untouched = [], set(bigrams)
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (-len(w), w)):
        if len(bigrams) - len(untouched) > (1 - least) * len(bigrams):
            break
        chosen.append(frozenset([word]))
        untouched = {b for b in untouched if word not in b.split()}
    return chosen


def _has_anchor(text: Column, anchors: set[frozenset[str]]) -> Column:
    needed = sorted(sorted(words, key=lambda w: (-len(w), w)) for words in anchors if not any(other < words for other in anchors))

    def has_one(lowered: Column) -> Column:
        return reduce(or_, [reduce(and_, [lowered.contains(word) for word in words]) for words in needed])

    return _once(F.lower(text), has_one)


def _template(license: str, text: str, least: float) -> Column:
    pairs = list(dict.fromkeys(word_pairs(text)))
    if len(pairs) > MOST_BIGRAMS:
        raise ValueError(f"a template has more than {MOST_BIGRAMS} bigrams: {text[:60]}")
    return F.struct(
        F.lit(license).alias("license"),
        F.array(*map(F.lit, pairs)).alias("bigrams"),
        F.lit(sum(1 << pairs.index(pair) for pair in telling_pairs(text))).cast("long").alias("telling"),
        F.lit(ceil(least * len(pairs) - 1e-9)).alias("fewest"),
        F.lit(int(len(word_pairs(text)) / least + 1e-9)).alias("longest"),
    )


def _best_run(template: Column, hits: Column, min_dice: float) -> Column:
    """``dice, n_pairs, at`` of the run of bigrams most like the template, the shortest and first of equals;
    NULL if none is like enough. ``hits`` are the places of bigrams that any template has.

    From each possible start the end moves on once. What the run shares with the template is kept as a
    set of bits, one for each of the template's bigrams, so a step takes the same time however long the run is.
    """
    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("less"), F.lit(0).alias("before"))

    def from_start(own: Column, first: Column, i: Column, best: Column) -> Column:
        def step(state: Column, last: Column) -> Column:
            n_pairs = last["at"] - first["at"] + 1

            def compared(shared: Column) -> Column:
                n_shared = F.bit_count(shared)
                n_others = n_pairs - state["n"] - 1
                dice = 2 * n_shared / (n_shared + n_others + F.size(template["bigrams"]))
                run = F.struct(dice.alias("dice"), (-n_pairs).alias("less"), (-first["at"]).alias("before"))
                is_better = (n_pairs <= template["longest"]) & (shared.bitwiseAND(template["telling"]) == template["telling"])
                return F.struct(
                    shared.alias("shared"), (state["n"] + 1).alias("n"),
                    F.when(is_better, F.greatest(run, state["best"])).otherwise(state["best"]).alias("best"),
                )

            return _once(state["shared"].bitwiseOR(last["bit"]), compared)

        start = F.struct(F.lit(0).cast("long").alias("shared"), F.lit(0).alias("n"), best.alias("best"))
        return F.aggregate(F.slice(own, i + 1, template["longest"]), start, step, lambda state: state["best"])

    def runs(own: Column) -> Column:
        # To be more like the template than the best run so far, a run needs a least number of shared bigrams, and so
        # all others that stand between these. Most starts are ruled out by that.
        size = F.size(template["bigrams"])

        def next_start(state: Column, first: Column) -> Column:
            dice = F.greatest(state["best"]["dice"], F.lit(min_dice))
            fewest = F.ceil(dice / (2 - dice) * size - 1e-9).cast("int")
            n_others = F.get(own, state["i"] + fewest - 1)["at"] - first["at"] + 1 - fewest
            is_open = (2 * size / (2 * size + n_others) >= dice) & (state["best"]["dice"] < 1)
            best = F.when(is_open, from_start(own, first, state["i"], state["best"])).otherwise(state["best"])
            return F.struct((state["i"] + 1).alias("i"), best.alias("best"))

        return F.aggregate(own, F.struct(F.lit(0).alias("i"), none.alias("best")), next_start, lambda state: state["best"])

    places = F.transform(hits, lambda hit: F.struct(hit["at"].alias("at"), F.array_position(template["bigrams"], hit["bigram"]).alias("place")))
    own = F.transform(
        F.filter(places, lambda hit: hit["place"] > 0),
        lambda hit: F.struct(hit["at"].alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), (hit["place"] - 1).cast("int")).alias("bit")),
    )
    best = _once(own, runs)
    return _once(best, lambda run: F.when(run["dice"] >= min_dice, F.struct(run["dice"].alias("dice"), (-run["less"]).alias("n_pairs"), (-run["before"]).alias("at"))))


def license_notices(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """``doc_id, license, dice, passage``: for every document and licence the passage most like one of
    the licence's templates, if its coefficient is at least ``min_dice``.

    Passages are runs of words anywhere in a text. Documents without a notice, NULL and empty texts
    included, give no rows. Repeated ids count as one document, and so do rows without an id.
    """
    least = min_dice / (2 - min_dice)
    known = {text: set(word_pairs(text)) for _, text in templates}
    table = F.array(*[_template(license, text, least) for license, text in templates])
    anchors = {words for text, pairs in known.items() for words in _anchors(pairs, telling_pairs(text), least)}
    any_bigram = sorted(set().union(*known.values()))

    def matches(bigrams: Column) -> Column:
        def of_hits(hits: Column) -> Column:
            present = F.array_distinct(hits["bigram"])
            possible = _once(present, lambda bigrams: F.filter(
                table, lambda template: F.size(F.array_intersect(template["bigrams"], bigrams)) >= template["fewest"]
            ))
            best = F.transform(possible, lambda template: F.struct(
                template["license"].alias("license"), _best_run(template, hits, min_dice).alias("run")
            ))
            return F.filter(best, lambda match: match["run"].isNotNull())

        places = F.transform(bigrams, lambda bigram, at: F.struct(at.alias("at"), bigram.alias("bigram")))
        return _once(F.filter(places, lambda place: place["bigram"].isin(any_bigram)), of_hits)

    found = docs.where(_has_anchor(F.col("text"), anchors)).select("doc_id", "text", F.inline(_once(_bigrams(F.col("text")), matches)))
    # Each word with what follows it, so that a run's own text can be put together again.
    parts = F.regexp_extract_all("text", F.lit(f"{WORD}{GAP}*"), F.lit(0))
    passage = F.array_join(F.slice(parts, F.col("run.at") + 1, F.col("run.n_pairs") + 1), "")
    ended = F.regexp_replace(passage, rf"\s{GAP}*$", "")
    best = F.max(F.struct("run.dice", "run.n_pairs", ended.alias("passage"))).alias("best")
    return found.groupBy("doc_id", "license").agg(best).select("doc_id", "license", "best.dice", "best.passage")
