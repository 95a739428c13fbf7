"""License scan: license templates with optional and replaceable regions, matched as token automata."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.tables import read_table, with_long_id

# Names whose every mention is reported, and the label each gives.
NAME_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Grants: [words] may be absent, {n} stands for up to n words of any kind, the rest is mandatory.
# Capitals and punctuation do not count. Licenses that travel as whole texts are matched whole.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {10} BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{1} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
[{1} Neither the name of {10} [nor the names of its contributors] may be used to endorse or promote products derived
from this software without specific prior written permission.]
THIS SOFTWARE IS PROVIDED BY {10} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {10} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {10} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {10} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
GPL_NOTICE = """
you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free
Software Foundation[, either] version {1} of the License[, or (at your option) any later version].
{3} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
GRANT_TEMPLATES = (
    (MIT_TEXT, "mit-grant"),
    (BSD_TEXT, "bsd"),
    (ISC_TEXT, "isc"),
    (GPL_NOTICE, "gpl-grant"),
    ("released under the [terms of the] MIT license", "mit-grant"),
    ("licensed under the Apache license, [version] 2.0", "apache-2.0"),
    ("[this work is] licensed under the GNU General Public License, [version] 3", "gpl-3.0"),
    ("[this work is] licensed under the GNU General Public License, [version] 2", "gpl-2.0"),
    ("licensed under [a] [Creative Commons] CC BY-NC [4.0]", "cc-by-nc"),
    ("licensed under [a] [Creative Commons] CC BY-SA [4.0]", "cc-by-sa"),
    ("licensed under [a] [Creative Commons] CC BY 4.0", "cc-by-4.0"),
    ("copyright {8} all rights reserved", "all-rights-reserved"),
)

# A-Z become a-z; every other ASCII character but digits and letters separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def license_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """One automaton for all templates, made deterministic as texts are read.

    Words outside the templates share one transition, so the number of stored transitions
    depends on the templates alone.
    """

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.by_word: list[dict[bytes, int]] = []
        self.by_any: list[int | None] = []
        self.skips: list[list[int]] = []
        self.accepts: dict[int, int] = {}
        self.labels: list[str] = []
        starts = []
        for number, (template, label) in enumerate(templates):
            self.labels.append(label)
            starts.append(self._compile(template))
            self.accepts[len(self.by_word) - 1] = number
        self.vocabulary = {word for edges in self.by_word for word in edges}
        self.start = self._closure(starts)
        self.first_words = {word for state in self.start for word in self.by_word[state]}
        self.moves: dict[tuple[frozenset[int], bytes | None], tuple[frozenset[int], tuple[int, ...]]] = {}

    def _state(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        self.skips.append([])
        return len(self.by_word) - 1

    def _compile(self, template: str) -> int:
        first = here = self._state()
        opened = []
        for token in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template):
            if token == "[":
                opened.append(here)
            elif token == "]":
                self.skips[opened.pop()].append(here)
            elif token.startswith("{"):
                passed = [here]
                for _ in range(int(token.strip("{}"))):
                    after = self._state()
                    self.by_any[here] = after
                    here = after
                    passed.append(here)
                for state in passed[:-1]:
                    self.skips[state].append(here)
            else:
                for word in license_words(token):
                    after = self._state()
                    self.by_word[here][word] = after
                    here = after
        return first

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, waiting = set(), list(states)
        while waiting:
            state = waiting.pop()
            if state not in seen:
                seen.add(state)
                waiting.extend(self.skips[state])
        return frozenset(seen)

    def _move(self, states: frozenset[int], word: bytes | None):
        after = {self.by_word[s][word] for s in states if word in self.by_word[s]}
        after |= {self.by_any[s] for s in states if self.by_any[s] is not None}
        closed = self._closure(after)
        return closed, tuple(sorted(self.accepts[s] for s in closed if s in self.accepts))

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(template number, start word) of every place where a template is accepted.

        A place inside the one before it, such as one past an absent optional opening, is no new one.
        """
        first_words = self.first_words
        ends: dict[int, int] = {}
        for start in [i for i, word in enumerate(words) if word in first_words]:
            states, found, at = self.start, {}, start
            while states and at < len(words):
                word = words[at] if words[at] in self.vocabulary else None
                step = self.moves.get((states, word))
                if step is None:
                    step = self.moves[(states, word)] = self._move(states, word)
                states, accepted = step
                at += 1
                for number in accepted:
                    found.setdefault(number, at)
            for number in sorted(found):
                if start >= ends.get(number, 0):
                    ends[number] = found[number]
                    yield number, start


SCAN_SCHEMA = (
    "doc_id string, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, n_grants long"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license names and license grants in every whole text.

    `n_base`, `first_word`, `last_word` and `base_labels` describe the plain names; `labels`
    adds those of accepted grants. `score` is 1 with a grant, 0.5 with names only, else 0.
    Null and empty texts give no places, null positions and empty labels; repeated rows
    are each reported; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TemplateAutomaton(NAME_PHRASES + GRANT_TEMPLATES)
        n_names = len(NAME_PHRASES)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = license_words(text)
                found = list(automaton.matches(words))
                names = [(number, at) for number, at in found if number < n_names]
                starts = [at for _, at in names]
                base = sorted({automaton.labels[number] for number, _ in names})
                every = sorted({automaton.labels[number] for number, _ in found})
                grants = len(found) - len(names)
                out.append((
                    doc_id, len(words), len(names), min(starts, default=None), max(starts, default=None),
                    ",".join(base), ",".join(every), 1.0 if grants else 0.5 if names else 0.0, grants,
                ))
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in SCAN_SCHEMA.split(", ")])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return with_long_id(docs.select(*[F.col(c).cast("string") for c in ("doc_id", "text")]).mapInPandas(scan, SCAN_SCHEMA))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and grants found in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
