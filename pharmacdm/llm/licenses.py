"""Licence notices in documents, by the Dice coefficient of word bigrams with templates."""

from __future__ import annotations

import bisect
import math
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pharmacdm.llm.words import ALPHANUMERIC, find_words, hash_shingles, hash_spans, text_buffers, text_slices

#: Dice coefficient from which a passage counts as a template's notice.
LEAST = 0.85

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)

#: Notices by which texts say under which licence they are.  A licence may have several wordings.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All word bigrams and for each text the number of its first; the bytes, where words start in them, and each text's first word."""
    data, starts, ends, first = find_words(texts, ALPHANUMERIC)
    return *hash_shingles(hash_spans(data, starts, ends), first, 2), data, starts, first


def _best_end(pairs: list[int], wording: frozenset[int], least: float) -> tuple[int, float, int]:
    """Shared bigrams, Dice coefficient and length of the passage at the start of ``pairs`` that is most like ``wording``."""
    seen: set[int] = set()
    shared, best = 0, (0, 0.0, 0)
    for length, pair in enumerate(pairs, 1):
        if pair not in seen:
            seen.add(pair)
            shared += pair in wording
        dice = 2 * shared / (len(seen) + len(wording))
        if dice >= least and dice > best[1]:
            best = (shared, dice, length)
    return best


def scan_licenses(documents: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """The licence notices in the whole texts of ``documents`` (doc_id, text).

    Texts are compared as lower-case words, so punctuation, spacing and line
    breaks do not matter, and a notice may stand anywhere in a line or go over
    several.  Returns doc_id, line (from 0, where the notice begins), license and
    dice: each passage whose word bigrams reach the Dice coefficient ``least``
    with a template.  Of overlapping passages the one that shares most bigrams
    counts, of equal ones the most similar, then that of the first template.  A
    passage is only compared if enough of a template's bigrams stand close
    together.  Null, empty and unmarked texts give no rows; repeated rows give
    theirs each.
    """
    names = [name for name, wordings in templates.items() for _ in wordings]
    all_pairs, at, *_ = _bigrams(pa.array([wording for wordings in templates.values() for wording in wordings], pa.string()))
    wordings = [frozenset(all_pairs[a:b].tolist()) for a, b in zip(at[:-1], at[1:])]
    known = np.unique(all_pairs)
    member = np.array([[pair in wording for pair in known.tolist()] for wording in wordings])
    fewest = [math.ceil(len(w) * least / (2 - least) - 1e-9) for w in wordings]
    # Bigrams that a wording repeats make its passages longer than their sets.
    longest = [math.floor(len(w) * (2 - least) / least + 1e-9) + int(n) - len(w) for w, n in zip(wordings, np.diff(at))]

    def passages(pairs: np.ndarray, at: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word, template and coefficient of each notice."""
        place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hits = np.flatnonzero(known[place] == pairs)
        found = []
        for template, wording in enumerate(wordings):
            own = hits[member[template, place[hits]]]
            need = fewest[template]
            dense = own[: len(own) - need + 1][own[need - 1 :] - own[: len(own) - need + 1] < longest[template]] if len(own) >= need else own[:0]
            for start in dense.tolist():
                row = int(np.searchsorted(at, start, side="right")) - 1
                shared, dice, length = _best_end(pairs[start : min(start + longest[template], at[row + 1])].tolist(), wording, least)
                if length:
                    word = int(first[row] + start - at[row])
                    found.append((-shared, -dice, template, word, min(word + length + 1, int(first[row + 1])), row))
        taken: list[tuple[int, int]] = []
        for _, dice, template, word, stop, row in sorted(found):
            near = bisect.bisect_left(taken, (word, stop))
            if (near == 0 or taken[near - 1][1] <= word) and (near == len(taken) or stop <= taken[near][0]):
                taken.insert(near, (word, stop))
                yield row, word, template, -dice

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows in text_slices(batch.column(1)):
                pairs, at, data, starts, first = _bigrams(batch.column(1)[rows])
                if not len(pairs):
                    continue
                offsets = text_buffers(batch.column(1)[rows])[1]
                for row, word, template, dice in sorted(passages(pairs, at, first)):
                    line = int(np.count_nonzero(data[offsets[row] : starts[word]] == 10))
                    found.append((batch.column(0)[rows.start + row].as_py(), line, names[template], dice))
            if found:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=["doc_id", "line", "license", "dice"])

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(scan, "doc_id bigint, line bigint, license string, dice double")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return scan_licenses(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
