"""Find licence wording in texts by templates with optional and replaceable regions."""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.llm.common import kept_in_worker, text_bytes

# What a template says: kind of evidence, label, wording.  ``[...]`` may be missing, ``{a-b}`` stands
# for a to b words of any kind, and all other words must be there in this order.
TEMPLATES = (
    ("name", "mit", "MIT License"),
    ("name", "apache", "Apache License"),
    ("name", "gpl", "General Public License"),
    ("terms", "apache-2", "Apache License, [Version] 2.0"),
    ("terms", "gpl-2", "General Public License, [either] version 2"),
    ("terms", "gpl-3", "General Public License, [either] version 3"),
    ("terms", "cc", "licensed under [a] [the] CC BY"),
    ("terms", "cc", "Creative Commons Attribution"),
    ("terms", "cc-noncommercial", "licensed under [a] [the] CC BY-NC"),
    ("terms", "cc-noncommercial", "Creative Commons Attribution-NonCommercial"),
    ("terms", "reserved", "all rights reserved"),
    ("notice", "mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of {1-12}, to deal in
        {1-4} without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of {1-4}, and to permit persons to whom {1-4} is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be
        included in all copies or substantial portions of"""),
    ("notice", "isc", """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    ("notice", "bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met"""),
    ("notice", "apache-2", """Licensed under the Apache License, Version 2.0 [(the "License")]; you may not use {1-4} except in
        compliance with the License"""),
    ("notice", "gpl", """you can redistribute it and/or modify it under the terms of the GNU [Lesser] [Affero] General Public
        License as published by the Free Software Foundation"""),
)

# A match with this many mandatory words leaves no doubt.
SURE_WORDS = 8

# Words are runs of letters and digits; A-Z become a-z and all other ASCII characters separate.
_ASCII = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

ANY = -1  # an edge that every word takes


def license_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, lower-cased."""
    return text.translate(_ASCII).split()


class TokenAutomaton:
    """All templates as one automaton over words.

    A template is a chain of states.  An optional region has a way around it; a
    replaceable one has steps that any word takes, the later of them optional.
    Sets of states that texts lead to are worked out once, when first met.
    """

    def __init__(self, templates):
        self.codes: dict[bytes, int] = {}
        self.edges, self.skips = defaultdict(list), defaultdict(list)
        self.ends: dict[int, int] = {}  # a template's last state
        self.mandatory = []
        self.states = 1
        for number, (_, _, markup) in enumerate(templates):
            self.ends[self._compile(markup)] = number
        self.sets: dict[frozenset, int] = {}
        self.members, self.accepts, self.next = [], [], []
        self.begin = self._number(self._closure({0}))
        self.openers = {word for word, code in self.codes.items() if self._step(self.begin, code)}

    def _compile(self, markup: str) -> int:
        here, open_regions, mandatory = self._edge(0, None), [], 0
        for piece in re.findall(r"[\[\]]|\{\d+-\d+\}|[^\[\]{}]+", markup):
            if piece == "[":
                open_regions.append(here)
            elif piece == "]":
                self.skips[open_regions.pop()].append(here)
            elif piece[0] == "{":
                least, most = map(int, piece[1:-1].split("-"))
                steps = [here]
                for _ in range(most):
                    steps.append(self._edge(steps[-1], ANY))
                here = steps[-1]
                for step in steps[least:-1]:
                    self.skips[step].append(here)
            else:
                for word in license_words(piece.encode()):
                    here = self._edge(here, self.codes.setdefault(word, len(self.codes) + 1))
                    mandatory += not open_regions
        self.mandatory.append(mandatory)
        return here

    def _edge(self, state: int, code: int | None) -> int:
        new, self.states = self.states, self.states + 1
        if code is None:
            self.skips[state].append(new)
        else:
            self.edges[state].append((code, new))
        return new

    def _closure(self, states: set[int]) -> frozenset:
        found, walk = set(states), list(states)
        while walk:
            new = [s for s in self.skips[walk.pop()] if s not in found]
            found.update(new)
            walk += new
        return frozenset(found)

    def _number(self, states: frozenset) -> int:
        if states not in self.sets:
            self.sets[states] = len(self.members)
            self.members.append(states)
            self.accepts.append([self.ends[s] for s in sorted(states) if s in self.ends])
            self.next.append({})
        return self.sets[states]

    def _step(self, at: int, code: int) -> int | None:
        """The state set after one more word; None if no template goes on."""
        if code not in self.next[at]:
            states = {new for s in self.members[at] for wanted, new in self.edges[s] if wanted in (code, ANY)}
            self.next[at][code] = self._number(self._closure(states)) if states else None
        return self.next[at][code]

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """First word, word after the last, and number of every template that the text accepts, once per first word."""
        found = []
        for start in [i for i, word in enumerate(words) if word in self.openers]:
            at, i, ends = self.begin, start, {}
            while i < len(words) and (at := self._step(at, self.codes.get(words[i], 0))) is not None:
                i += 1
                for number in self.accepts[at]:
                    ends[number] = i
            found += [(start, end, number) for number, end in ends.items()]
        return found


def license_places(text: str = "text", templates=TEMPLATES) -> Column:
    """A struct column: ``n_words`` and ``places`` where licence wording stands.

    A place has the positions of its first word (``start``, from 0) and of the
    word after its last (``stop``), the template's ``kind`` and ``label``, and
    ``score``: its mandatory words, of which ``SURE_WORDS`` or more count as 1.
    Whole texts are read, whatever their length; null and empty texts have no
    words.  A row is judged by its own text alone, so repeated rows agree.
    """
    @F.pandas_udf("n_words long, places array<struct<start: long, stop: long, kind: string, label: string, score: double>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        automaton = kept_in_worker(hash(templates), lambda: TokenAutomaton(templates))
        counts, places = [], []
        for text in texts:
            words = license_words(text)
            counts.append(len(words))
            places.append([dict(start=a, stop=b, kind=templates[n][0], label=templates[n][1],
                                score=min(1.0, automaton.mandatory[n] / SURE_WORDS)) for a, b, n in automaton.matches(words)])
        return pd.DataFrame({"n_words": counts, "places": places})

    return scanned(text_bytes(text))
