"""Licence notices in texts: an exact set-similarity join of text blocks with templates.

A template is a set of words; a block is any run of as many consecutive words
of a text as the template has. They match when the block contains the stated
share of the template's words. A template's words are ordered from rare to
frequent over the whole corpus, so a matching block must hold one of its first
few, rare words (prefix filter). Texts with too few words (length filter), and
places with too few of the template's words around them (positional filter),
are left out before the blocks there are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.text import Words, hash_words, slices, with_columns

# ASCII letters (A-Z folded), digits and all other bytes from 128 on make up words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass
class Template:
    """Words to look for under a label; a ``phrase`` counts only where its words stand in their order."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False
    words: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.words = hash_words([self.text.encode().translate(_WORD_BYTES)]).hashes
        if not len(self.words):
            raise ValueError(f"the template of {self.label!r} has no words")


#: Opening sentences of common licence notices, and short statements.
NOTICES = [
    Template("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    Template("apache", "licensed under the Apache License, Version 2.0", 1.0),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("bsd", "released under the BSD License", 1.0),
    Template("cc-by", "licensed under CC BY 4.0", 1.0),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", 1.0),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", 1.0),
    Template("cc-by-nc-sa", "licensed under CC BY-NC-SA 4.0", 1.0),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", 1.0),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("gpl", "licensed under the GNU General Public License", 1.0),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mit", "released under the MIT License", 1.0),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _words(texts: Sequence[bytes | None]) -> Words:
    return hash_words([(t or b"").translate(_WORD_BYTES) for t in texts])


def word_frequencies(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How often each of the ``wanted`` words (hashes) stands in all texts together."""
    wanted = np.unique(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for low, high in slices(texts):
                hashes = _words(texts[low:high]).hashes
                place = np.searchsorted(wanted, hashes).clip(max=len(wanted) - 1)
                found += np.bincount(place[wanted[place] == hashes], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(found)], names=["word", "n"])

    counts = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {int(w): counts.get(i, 0) for i, w in enumerate(wanted)}


class Matcher:
    """Finds one template in slices of texts."""

    def __init__(self, template: Template, frequencies: dict[int, int]):
        self.template = template
        distinct = np.unique(template.words)
        self.size, self.need = len(template.words), max(1, math.ceil((1.0 if template.phrase else template.share) * len(distinct) - 1e-9))
        rare_first = sorted(distinct.tolist(), key=lambda w: (frequencies[w], w))
        self.distinct = len(distinct)
        self.prefix = np.array(rare_first[: self.distinct - self.need + 1], np.uint64)

    def shares(self, places: np.ndarray, words: np.ndarray, first: int, end: int) -> tuple[int, np.ndarray]:
        """The template's distinct words in every block of a text, for blocks that start at the first value or later.

        ``places`` are those of the template's ``words`` in the text, which has the words from ``first`` to ``end``.
        """
        base = max(first, places[0] - self.size + 1)
        order = np.lexsort((places, words))
        last = np.full(len(places), -1)
        same = words[order[1:]] == words[order[:-1]]
        last[order[1:][same]] = places[order[:-1][same]]
        # A word at a place is new to the blocks that start after its last place and reach this one.
        low = np.maximum.reduce([last + 1, places - self.size + 1, np.full(len(places), first)]) - base
        length = places[-1] - base + 2
        return base, np.cumsum(np.bincount(low, minlength=length) - np.bincount(places - base + 1, minlength=length))[:-1]

    def find(self, slice_words: Words, hits: np.ndarray) -> Iterator[tuple[int, dict]]:
        """``(text, match)`` for every text of a slice with a matching block; ``hits`` are places of words of any template."""
        hashes, starts = slice_words.hashes, slice_words.first
        own = hits[np.isin(hashes[hits], self.template.words)]
        rare = own[np.isin(hashes[own], self.prefix)]
        around = np.searchsorted(own, rare + self.size) - np.searchsorted(own, rare - self.size, "right")
        rare = rare[around >= self.need]
        for i in np.unique(np.searchsorted(starts, rare, "right") - 1).tolist():
            first, end = int(starts[i]), int(starts[i + 1])
            if end - first < self.need:
                continue
            places = own[np.searchsorted(own, first) : np.searchsorted(own, end)]
            base, common = self.shares(places, hashes[places], first, end)
            blocks = np.flatnonzero(common >= self.need)
            if self.template.phrase:
                at = blocks + base
                at = at[at + self.size <= end]
                at = at[(hashes[at[:, None] + np.arange(self.size)] == self.template.words).all(axis=1)]
            else:  # Neighbouring blocks show the same notice.
                at = blocks[np.diff(blocks, prepend=-2) > 1] + base
            if len(at):
                share = float(common[blocks].max() / self.distinct)
                yield i, {"label": self.template.label, "phrase": self.template.phrase, "places": len(at), "first_word": int(at[0]) - first, "last_word": int(at[-1]) - first, "share": share}


def scan_licenses(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """``docs`` (column ``text``) with ``n_words``, and ``licenses``: one entry for every template found in the text.

    An entry has the template's ``label``, whether it is a ``phrase``, the
    number of ``places`` where it stands, the first and last of them (in words
    from 0), and the greatest ``share`` of its words in one block. A text
    shorter than a template is one block. Null and empty texts have no words;
    repeated rows are all scanned; words never reach over texts. Columns named
    ``n_words`` or ``licenses`` are replaced.
    """
    entry = "struct<label: string, phrase: boolean, places: long, first_word: long, last_word: long, share: double>"
    kind = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("places", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])
    docs = docs.drop("n_words", "licenses")
    wanted = np.unique(np.concatenate([t.words for t in templates]))
    frequencies = word_frequencies(docs, wanted)
    matchers = [Matcher(t, frequencies) for t in templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, found = batch.column("text").cast(pa.binary()).to_pylist(), [], [[] for _ in range(batch.num_rows)]
            for low, high in slices(texts):
                words = _words(texts[low:high])
                sizes.extend(np.diff(words.first).tolist())
                place = np.searchsorted(wanted, words.hashes).clip(max=len(wanted) - 1)
                hits = np.flatnonzero(wanted[place] == words.hashes)
                for matcher in matchers:
                    for i, match in matcher.find(words, hits):
                        found[low + i].append(match)
            yield batch.append_column("n_words", pa.array(sizes, pa.int64())).append_column("licenses", pa.array(found, pa.list_(kind)))

    return docs.mapInArrow(run, with_columns(docs, f"n_words long, licenses array<{entry}>"))
