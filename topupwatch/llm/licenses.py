"""License detection using templates with optional and replaceable regions.

Each template is compiled into a word-level automaton. All required words must match exactly, so a
license with a modified clause is not mistaken for the original. Scanning is a narrow
transformation and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from topupwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from topupwatch.llm.tasks import make_row_udf, with_struct_fields
from topupwatch.llm.words import folded_words, spaced, word_offsets

_TAG_RE = re.compile(r"<<(.*?)>>", re.DOTALL)
_LITERAL_CHOICES_RE = re.compile(r'match="(\w[\w .|-]*)"')
_ANY_WORD = None
_FINDINGS_SCHEMA = (
    "n_words long, matches array<struct<first_word: long, end_word: long, start: long, stop: long, "
    "template: string, label: string, strength: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_wildcard_words: int = 20,
    text: str = "text",
) -> DataFrame:
    """Match each document against ``templates`` and add the results as columns.

    Matching ignores ASCII case, ASCII punctuation and whitespace. An unconstrained replaceable
    region matches up to ``max_wildcard_words`` words. The output columns are:

    ``n_words``  the document's word count.
    ``matches``  the matched spans in order, with word and code point offsets (end exclusive).
    ``labels``   the sorted, distinct labels of the matched templates.
    ``score``    the maximum strength of the matched templates, or 0 if none match.

    Null and empty texts have no words or matches. Matches may overlap, and duplicate rows are
    preserved. Input columns are preserved unless an output column has the same name.
    """
    automata = [(t, TokenAutomaton(t.markup, max_wildcard_words)) for t in templates]

    def scan_text(raw_text: str | None) -> tuple[int, list[tuple]]:
        words = folded_words(raw_text)
        normalized_text = spaced(words)
        matches = sorted(
            (start, end, template.name, template.label, template.strength)
            for template, automaton in automata
            if automaton.anchor in normalized_text
            for start, end in automaton.find(words)
        )
        offsets = word_offsets(raw_text) if matches else []
        return len(words), [
            (start, end, offsets[start][0], offsets[end - 1][1], *metadata)
            for start, end, *metadata in matches
        ]

    scanned_df = with_struct_fields(
        docs, make_row_udf(scan_text, _FINDINGS_SCHEMA)(text), _FINDINGS_SCHEMA
    )
    return scanned_df.withColumns(
        {
            "labels": array_sort(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.strength"), lit(0.0)),
        }
    )


class TokenAutomaton:
    """A nondeterministic finite automaton (NFA) with one state per word a template can match.

    ``anchor`` is the longest required phrase. Texts that don't contain it can be skipped.
    """

    def __init__(self, markup: str, max_wildcard_words: int) -> None:
        self._moves: list[dict[bytes | None, list[int]]] = [{}]
        # Track the end states of the markup parsed so far, and those before each open optional region.
        end_states: set[int] = {0}
        optional_stack: list[set[int]] = []
        required_phrases: list[list[bytes]] = []
        for i, part in enumerate(_TAG_RE.split(markup)):
            kind = part.partition(";")[0].strip() if i % 2 else "wording"
            if kind == "wording":
                end_states = self._chain(end_states, words := folded_words(part))
                required_phrases += [words] if words and not optional_stack else []
            elif kind == "beginOptional":
                optional_stack.append(end_states)
            elif kind == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif kind == "var":
                end_states = self._replaceable(end_states, part, max_wildcard_words)
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if optional_stack or not required_phrases:
            raise ValueError(
                "a template must close its optional regions and have mandatory words"
            )
        self._accepting = end_states
        self.anchor = max(map(spaced, required_phrases), key=len)

    def find(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` indices of each maximal match in ``words``."""
        transitions, matches = self._moves, {}
        # Map each active state to the earliest start position that reaches it.
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if not active and word not in transitions[0]:
                continue
            previous, active = active | {0: position}, {}
            for state, start in previous.items():
                for target in (
                    *transitions[state].get(word, ()),
                    *transitions[state].get(_ANY_WORD, ()),
                ):
                    active[target] = min(start, active.get(target, start))
            if match_starts := [
                active[state] for state in self._accepting & active.keys()
            ]:
                matches[min(match_starts)] = position + 1
        return list(matches.items())

    def _chain(self, end_states: set[int], words: Sequence[bytes | None]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state].setdefault(word, []).append(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append({})
        return end_states

    def _replaceable(self, end_states: set[int], tag: str, max_words: int) -> set[int]:
        if choices := _LITERAL_CHOICES_RE.search(tag):
            alternatives = map(folded_words, choices[1].split("|"))
            return set().union(
                *(self._chain(end_states, words) for words in alternatives)
            )
        # Disallow leading wildcards, which would keep the automaton active on every text.
        frontier = end_states - {0}
        for _ in range(max_words):
            frontier = self._chain(frontier, [_ANY_WORD])
            end_states = end_states | frontier
        return end_states
