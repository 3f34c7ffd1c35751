"""Licence wording in documents, by templates with optional and replaceable regions.

A template is plain wording with two kinds of marks: ``[[ ... ]]`` holds wording that
may be left out, and ``<<n>>`` stands for up to ``n`` words of any kind.  All other
words are mandatory and must follow each other exactly.  Templates are compiled
together into one automaton over words: each of its states is a set of places within
templates.  It starts at every word of a text at once and advances all starts
together, so a step costs one table lookup for the starts that are still alive.

Words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.words import blocks, hashed_words, word_hash

#: Every ASCII byte but digits and lower-case letters ends a word.
BREAKS = np.array([b < 128 and not (48 <= b <= 57 or 97 <= b <= 122) for b in range(256)])

#: Names of licences; each place where one stands is a finding by itself.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

BSD_CLAUSES = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution"
)
BSD_THIRD_CLAUSE = (
    "neither the name of <<10>> nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission"
)

#: Notices and whole licences by their SPDX identifiers.
TEMPLATES = [
    ("MIT", "released under the [[terms of the]] mit license"),
    (
        "MIT",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions the above copyright notice and this permission notice [[including the next paragraph]] "
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "ISC",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
    ),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("BSD-3-Clause", f"{BSD_CLAUSES} [[3]] {BSD_THIRD_CLAUSE}"),
    ("Apache-2.0", "licensed under the apache license version 2 0"),
    ("BSD-3-Clause", BSD_THIRD_CLAUSE),
    ("GPL-3.0", "licensed under the [[terms of the]] [[gnu]] general public license version 3 [[0]]"),
    (
        "GPL-3.0",
        "is free software you can redistribute it and or modify it under the terms of the gnu general public license as published "
        "by the free software foundation either version 3 of the license or at your option any later version",
    ),
    ("CC-BY-NC-4.0", "licensed under [[a]] [[creative commons]] cc by nc 4 0 [[international]] [[license]]"),
]

#: Licences that another one repeats and goes on from; where both begin at the same word, only the longer one counts.
CONTINUED = {"BSD-2-Clause": "BSD-3-Clause"}


@dataclass
class Automaton:
    """``steps[state, word class]`` is the next state, 0 when no template is left; ``ends[state]`` the templates that end there."""

    words: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    ends: list[list[int]]


def places(template: str) -> tuple[list[tuple[str | None, bool]], list[set[int]]]:
    """A template's words (None: any) and, for each place, the places that can be reached without a word."""
    words: list[str | None] = []
    skips: list[tuple[int, int]] = []
    opened: list[int] = []
    for mark in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
        if mark == "[[":
            opened.append(len(words))
        elif mark == "]]":
            skips.append((opened.pop(), len(words)))
        elif mark.startswith("<<"):
            n = int(mark[2:-2])
            skips += [(len(words) + i, len(words) + n) for i in range(n)]
            words += [None] * n
        else:
            words.append(mark)
    free = [{i} for i in range(len(words) + 1)]
    for i in reversed(range(len(words) + 1)):
        for a, b in skips:
            if a == i:
                free[i] |= free[b]
    return words, free


def compile_templates(templates: list[str]) -> Automaton:
    parsed = [places(t) for t in templates]
    vocabulary = sorted({w for words, _ in parsed for w in words if w})
    number = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0: any other word
    first = frozenset((t, p) for t, (_, free) in enumerate(parsed) for p in free[0])
    states, steps, todo = {frozenset(): 0, first: 1}, {}, [first]
    while todo:
        state = todo.pop()
        wild = {(t, q) for t, p in state if p < len(parsed[t][0]) and parsed[t][0][p] is None for q in parsed[t][1][p + 1]}
        moves: dict[int, set] = {}
        for t, p in state:
            if p < len(parsed[t][0]) and parsed[t][0][p]:
                moves.setdefault(number[parsed[t][0][p]], set()).update((t, q) for q in parsed[t][1][p + 1])
        for word in [0, *number.values()]:
            after = frozenset(moves.get(word, set()) | wild)
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            steps[states[state], word] = states[after]
    table = np.zeros((len(states), len(vocabulary) + 1), np.int32)
    table[tuple(np.array(list(steps)).T)] = list(steps.values())
    ends = [sorted({t for t, p in state if p == len(parsed[t][0])}) for state in states]
    hashed = np.array([word_hash(w) for w in vocabulary], np.uint64)
    order = np.argsort(hashed)
    return Automaton(hashed[order], order + 1, table, ends)


def matches(automaton: Automaton, words: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template, first word and end of every match, the longest for each template and start; ``text_ends`` per word."""
    at = np.minimum(np.searchsorted(automaton.words, words), len(automaton.words) - 1)
    classes = np.where(automaton.words[at] == words, automaton.classes[at], 0)
    final = np.array([bool(e) for e in automaton.ends])
    start, state, length, found = np.arange(len(words)), np.ones(len(words), np.int32), 0, {}
    while len(start):
        state = automaton.steps[state, classes[start + length]]
        length += 1
        for i in np.flatnonzero(final[state]):
            found.update({(t, int(start[i])): int(start[i]) + length for t in automaton.ends[state[i]]})
        alive = (state > 0) & (start + length < text_ends[start])
        start, state = start[alive], state[alive]
    out = np.array([(t, a, b) for (t, a), b in found.items()], np.int64).reshape(-1, 3)
    return out[:, 0], out[:, 1], out[:, 2]


def whole_licences(found: list[dict]) -> list[dict]:
    """A text's findings without those that are the beginning of a longer licence."""
    begun = {(f["label"], f["first"]) for f in found}
    return [f for f in found if (CONTINUED.get(f["label"]), f["first"]) not in begun]


def scan(docs: DataFrame, templates: list[tuple[str, str]], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with ``n_words`` and ``findings``.

    A finding has the ``label`` and number (``template``) of a template and the range of words it
    covers (``first`` to ``last``), in order of place.  A null or empty text has none.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "findings")]
    finding = "array<struct<label:string,template:int,first:bigint,last:bigint>>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), "n_words bigint", f"findings {finding}"])
    kind = pa.list_(pa.struct([("label", pa.string()), ("template", pa.int32()), ("first", pa.int64()), ("last", pa.int64())]))
    automaton = compile_templates([t for _, t in templates])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_scanned"):
                words, sizes = hashed_words(block["_scanned"], BREAKS)
                ends = np.cumsum(sizes)
                found: list[list[dict]] = [[] for _ in sizes]
                which, first, last = matches(automaton, words, np.repeat(ends, sizes))
                owner = np.searchsorted(ends, first, "right")
                for t, a, b, i in sorted(zip(which.tolist(), first.tolist(), last.tolist(), owner.tolist()), key=lambda x: (x[1], x[0])):
                    begin = int(ends[i] - sizes[i])
                    found[i].append({"label": templates[t][0], "template": t, "first": a - begin, "last": b - 1 - begin})
                found = [whole_licences(own) for own in found]
                made = [pa.array(sizes.astype(np.int64)), pa.array(found, kind)]
                yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), *made], names=[*kept, "n_words", "findings"])

    return docs.select(*kept, docs[text].cast("string").alias("_scanned")).mapInArrow(run, schema)
