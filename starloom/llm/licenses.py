"""License scan by template-markup matching.

A template is a license notice with markup: ``[[a|b]]`` is an optional region in one of the given
wordings, ``((a|b))`` a mandatory one, ``<<n>>`` a replaceable one of at most n words; all other
words are mandatory. After ``//`` the text itself may end, as in an excerpt. Each template is compiled
into an automaton over words, which accepts a stretch of text only when every mandatory word
stands there in order, with nothing between but the regions the markup allows.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.tables import map_rows, table, texts

#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: How a notice leads to the name of its license, and Creative Commons to its elements.
_UNDER = "under [[the terms of|the terms and conditions of]] [[a|an|the]]"
_COMMONS = f"{_UNDER} creative commons attribution"
_VERSION = "((1 0|2 0|2 5|3 0|4 0))"

#: Parts of the BSD licenses. The third condition and the one on advertising are in some of them only.
_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met // [[1|a|i]] ((redistributions|redistribution)) of source code must retain"
    " the above copyright ((notice|notices)) this list of conditions and the following disclaimer [[2|b|ii]]"
    " ((redistributions|redistribution)) in binary form must reproduce the above copyright ((notice|notices)) this list of"
    " conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
)
_BSD_ADVERTISING = (
    " [[3|c|iii]] all advertising materials mentioning features or use of this software must display the following"
    " ((acknowledgement|acknowledgment)) this product includes software developed by <<16>>"
)
_BSD_NAMES = (
    " [[3|4|c|d|iii|iv]] ((neither|neither the name of|neither the names of)) <<12>> nor the names of <<4>> contributors"
    " may be used to endorse or promote products derived from this software without specific prior written permission"
)
_BSD_AUTHOR = (
    " [[3|c|iii]] the ((name|names)) of <<8>> may not be used to endorse or promote products derived from this software"
    " without specific prior written permission"
)
_BSD_END = (
    " this software is provided by <<12>> ((as is|“as is”)) and any express or implied warranties including but not limited to the"
    " implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<12>>"
    " be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to"
    " procurement of substitute goods or services loss of use data or profits or business interruption however caused and"
    " on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in"
    " any way out of the use of this software even if advised of the possibility of such damage"
)

#: Labels, names and versions of the GNU licenses.
_GNU = [("gpl", "general", (2, 3)), ("lgpl", "lesser general", (2, 3)), ("agpl", "affero general", (3,))]

#: Words of the SPDX license identifiers, with the labels of the licenses.
SPDX = {
    "0bsd": "0bsd",
    "agpl 3 0": "agpl-3",
    "apache 2 0": "apache-2",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "bsd 4 clause": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc 4 0": "cc-by-nc",
    "cc by nc sa 4 0": "cc-by-nc-sa",
    "cc by sa 3 0": "cc-by-sa",
    "cc by sa 4 0": "cc-by-sa",
    "cc0 1 0": "cc0",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "isc": "isc",
    "lgpl 2 1": "lgpl-2",
    "lgpl 3 0": "lgpl-3",
    "mit": "mit",
    "mpl 2 0": "mpl-2",
    "unlicense": "unlicense",
}
#: A first license of an expression such as ``MIT OR Apache-2.0``.
_SPDX_BEFORE = "|".join(f"{name}{more} {op}" for name in SPDX for more in ("", " only", " or later") for op in ("or", "and"))

#: Notices with markup; several templates may share a label.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " [[and associated documentation files]] <<4>> to deal in the software without restriction // including without"
            " limitation the rights to use copy modify merge publish distribute ((sublicense|sub license)) and or sell copies of the software"
            " and to permit persons to whom the software is furnished to do so subject to the following conditions [[1]] the"
            " above copyright notice and this permission notice [[including the next paragraph]] shall be included in all"
            " copies or substantial portions of the software [[2]] the software is provided ((as is|“as is”)) without warranty of any kind"
            " express or implied including but not limited to the warranties of merchantability fitness for a particular"
            " purpose and ((noninfringement|non infringement)) in no event shall <<12>> be liable for any claim damages or"
            " other liability whether in an action of contract tort or otherwise arising from out of or in connection with"
            " the software or the use or other dealings in the software"),
    ("mit", "under the terms of the mit license"),
    ("apache-2", f"{_UNDER} apache license [[version|v]] ((2|v2))"),
    *(("bsd", _BSD_START + more + _BSD_END) for more in ("", _BSD_NAMES, _BSD_AUTHOR, _BSD_ADVERTISING + _BSD_NAMES)),
    ("bsd", f"{_UNDER} [[new|modified|revised|simplified|2 clause|3 clause]] bsd [[2 clause|3 clause|style]] license"),
    *((f"{label}-{n}", f"{_UNDER} {notice}") for label, name, versions in _GNU for n in versions for notice in (
        f"gnu {name} public license [[{label}]] [[as published by the free software foundation]] [[inc]] [[either]]"
        f" ((version {n}|v{n}))",
        f"version {n} [[or later|or any later version]] of the gnu {name} public license",
    )),
    ("mpl-2", "subject to the terms of the mozilla public license <<1>> 2 0"),
    ("mpl-2", f"{_UNDER} mozilla public license [[mpl]] [[version|v]] ((2 0|v2 0))"),
    # As the phrase does, cc-by-nc stands for all licenses with the NonCommercial element.
    ("cc-by-nc", f"{_COMMONS} ((noncommercial|non commercial))"),
    ("cc-by-nc-sa", f"{_COMMONS} ((noncommercial|non commercial)) ((sharealike|share alike))"),
    ("cc-by-nc-sa", f"{_UNDER} cc by nc sa"),
    ("cc-by-sa", f"{_COMMONS} ((sharealike|share alike))"),
    ("cc-by-sa", f"{_UNDER} cc by sa"),
    ("cc-by", f"{_COMMONS} {_VERSION}"),
    ("cc-by", f"{_COMMONS} [[international|unported]] license"),
    ("cc-by", f"{_UNDER} cc by {_VERSION}"),
    ("cc0", f"{_UNDER} ((cc0|creative commons zero|creative commons cc0))"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
            " provided that the above copyright notice and this permission notice appear in all copies the software is"
            " provided ((as is|“as is”)) and <<8>> ((disclaims|disclaim)) all warranties with regard to this software including all"
            " implied warranties of merchantability and fitness in no event shall <<8>> be liable for any special direct"
            " indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits"
            " whether in an action of contract negligence or other tortious action arising out of or in connection with"
            " the use or performance of this software"),
    ("isc", f"{_UNDER} isc license"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish"
                  " use compile sell or distribute this software either in source code form or as a compiled binary for any"
                  " purpose commercial or ((non commercial|noncommercial)) and by any means"),
    *((label, f"spdx license identifier [[{_SPDX_BEFORE}]] {name}") for name, label in SPDX.items()),
    ("all-rights-reserved", "all rights reserved"),
]

#: Turns A-Z into lower case and every other ASCII character but letters and digits into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def license_words(text: str) -> list[bytes]:
    """Words of ``text``: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


_MARKUP = re.compile(r"\[\[(.*?)\]\]|\(\((.*?)\)\)|<<(\d+)>>|(\S+)")


class TemplateAutomaton:
    """Word automaton of one template. ``edges[state]`` maps a word to the next state; None as
    word means any word, and ``skips[state]`` lists states reachable without reading one. From the
    state ``cut`` on, the text may end."""

    def __init__(self, markup: str):
        self.edges: list[dict] = [{}]
        self.skips: list[list[int]] = [[]]
        self.cut: int | None = None
        for optional, choice, gap, word in _MARKUP.findall(markup):
            start = len(self.edges) - 1
            if word == "//":
                self.cut = start
                continue
            if gap:
                for _ in range(int(gap)):
                    self.skips[-1].append(len(self.edges))
                    self._step(None)
                continue
            ends = [start] if optional else []
            for wording in (optional or choice or word).split("|"):
                self.skips[start].append(self._state())
                for w in wording.split():
                    self._step(w.encode())
                ends.append(len(self.edges) - 1)
            join = self._state()
            for end in ends:
                self.skips[end].append(join)

    def _state(self) -> int:
        self.edges.append({})
        self.skips.append([])
        return len(self.edges) - 1

    def _step(self, word: bytes | None) -> None:
        """A new last state, reached from the one before by ``word``."""
        self.edges[-1][word] = len(self.edges)
        self._state()

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def score_at(self, words: list[bytes], at: int) -> float:
        """1 if the whole template stands at word ``at``, 0.8 if the text ends within it after the
        cut, else 0."""
        states, last = self._closure({0}), len(self.edges) - 1
        for word in words[at:]:
            if last in states or not states:
                break
            step = {t for s in states for w in (word, None) if (t := self.edges[s].get(w)) is not None}
            states = self._closure(step)
        else:
            if last not in states and self.cut is not None and max(states, default=-1) >= self.cut:
                return 0.8
        return 1.0 if last in states else 0.0


@lru_cache(maxsize=1)
def _automata() -> list[tuple[str, TemplateAutomaton, list[bytes]]]:
    """Label, automaton and mandatory runs of words. The first run opens the template and locates
    its candidate starts; a text without one of the others, up to the cut, cannot match."""
    found = []
    for label, markup in TEMPLATES:
        runs = re.split(r"\[\[.*?\]\]|\(\(.*?\)\)|<<\d+>>", markup.split("//")[0])
        found.append((label, TemplateAutomaton(markup), [f" {r.strip()} ".encode() for r in runs if r.strip()]))
    return found


def _places(line: bytes, phrase: bytes) -> list[int]:
    """Word positions where ``phrase`` stands in ``line``; both have single spaces around words."""
    found, at, word, counted = [], line.find(phrase), 0, 0
    while at >= 0:
        word += line.count(b" ", counted, at)
        counted = at
        found.append(word)
        at = line.find(phrase, at + 1)
    return found


def scan_text(text: str) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = license_words(text)
    line = b" " + b" ".join(words) + b" "
    base = [(at, label) for phrase, label in PHRASES.items() for at in _places(line, f" {phrase} ".encode())]
    matched, score = set(), 0.8 if base else 0.0
    for label, automaton, runs in _automata():
        if all(run in line for run in reversed(runs)):
            best = max((automaton.score_at(words, at) for at in _places(line, runs[0])), default=0.0)
            score = max(score, best)
            if best == 1:
                matched.add(label)
    starts, named = [at for at, _ in base], {label for _, label in base}
    return (
        len(words), len(base), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(named)), ",".join(sorted(named | matched)), score,
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in every whole text.

    One row per input row: ``n_words``; ``n_base`` places of license phrases with the word
    positions of the first and last; ``base_labels`` of the phrases; ``labels``, which adds those
    of matched templates; ``score``, 1 for a matched template, 0.8 for a phrase or an excerpt that
    ends the text, else 0. A license with changed or added conditions matches no template, and an
    excerpt gives no label, since the rest of its wording is unknown.
    A null text counts as empty: no words, no labels, null positions. Repeated rows give repeated
    results and other columns are ignored.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double"
    )
    return map_rows(
        texts(docs, id_col, text_col), schema,
        lambda ids, bodies: ((i, *scan_text(t)) for i, t in zip(ids, bodies)),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
