"""Wrapper induction: infer a site's template as a union-free regular expression over tags and text.

The first page is the initial wrapper. Each subsequent page is aligned with the wrapper, which is
generalized at every mismatch: differing text becomes a slot, consecutive matching parts become a repeated
group, and parts missing from one side become optional (Crescenzi et al., "RoadRunner", 2001). The final
wrapper matches every input page and records the elements matched by each of its parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

from tallyhouse.llm.markup import PROSE_TAGS, TEXT_TAG, Element

# Maximum number of parts in a repeated group. Longer repeating sequences are not collapsed.
MAX_GROUP_PARTS = 3

# Prose (paragraphs, lists, headings, etc. in any order) is modelled as (a? b? c?)+, which needs no union.
_PROSE_TAG = "#prose"
_GROUP_TAG = "#group"


@dataclass(eq=False, slots=True)
class Pattern:
    """A wrapper node for an element, text node or group. Patterns align if they have the same ``label``."""

    tag: str
    label: tuple
    parts: list[Pattern]
    matched: list[Element] = field(default_factory=list)
    is_optional: bool = False
    is_repeated: bool = False

    def walk(self, in_repeated_group: bool = False) -> Iterator[tuple[Pattern, bool]]:
        """Yield each pattern in this subtree in pre-order, and whether it repeats by itself or in a group."""
        yield self, self.is_repeated or in_repeated_group
        for part in self.parts:
            yield from part.walk(self.tag == _GROUP_TAG)

    def __str__(self) -> str:
        body = "".join(map(str, self.parts))
        if self.tag == TEXT_TAG:
            texts = {node.text for node in self.matched}
            body = texts.pop() if len(texts) == 1 else "#SLOT"
        elif self.tag not in (_PROSE_TAG, _GROUP_TAG):
            body = f"<{' '.join(filter(None, self.label[:2]))}>{body}</{self.tag}>"
        quantifier = ["", "?", "+", "*"][self.is_optional + 2 * self.is_repeated]
        return f"({body}){quantifier}" if quantifier else body


def infer_wrapper(pages: Iterable[Element]) -> Pattern:
    """Infer a wrapper that matches all the given pages. At least one page is required."""
    patterns = map(_element_to_pattern, pages)
    wrapper = next(patterns)
    for pattern in patterns:
        _generalize(wrapper, pattern)
    return wrapper


def _element_to_pattern(element: Element) -> Pattern:
    label = (element.tag, element.name)
    if element.tag == TEXT_TAG:
        return Pattern(TEXT_TAG, label, [], [element])
    if element.children and not element.name and element.tag not in PROSE_TAGS:
        # Unnamed containers can only be distinguished by their contents, so add the first child to the label.
        label += (element.children[0].tag, element.children[0].name)
    parts = []
    for is_prose, children in groupby(
        element.children, lambda child: child.tag in PROSE_TAGS
    ):
        patterns = list(map(_element_to_pattern, children))
        parts += [_build_prose_pattern(patterns)] if is_prose else patterns
    return Pattern(element.tag, label, _collapse_repeats(parts), [element])


def _build_prose_pattern(patterns: list[Pattern]) -> Pattern:
    prose = Pattern(
        _PROSE_TAG, (_PROSE_TAG,), patterns[:1], is_repeated=len(patterns) > 1
    )
    if prose.is_repeated:
        _add_to_prose(prose, patterns[1:])
    return prose


def _add_to_prose(prose: Pattern, patterns: list[Pattern]) -> None:
    parts_by_label = {part.label: part for part in prose.parts}
    for pattern in patterns:
        if (
            existing := parts_by_label.setdefault(pattern.label, pattern)
        ) is not pattern:
            _generalize(existing, pattern)
    if len(parts_by_label) > len(prose.parts):
        prose.parts = _mark_optional(list(parts_by_label.values()))


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of a sequence into one repeated pattern, shortest sequences first."""
    for size in range(1, min(MAX_GROUP_PARTS, len(parts) // 2) + 1):
        labels, collapsed, start = _labels(parts), [], 0
        while start < len(parts):
            stop = start + size
            if labels[start:stop] != labels[stop : stop + size]:
                collapsed.append(parts[start])
                start += 1
                continue
            repeated = _build_group(parts[start:stop])
            repeated.is_repeated = True
            while labels[start : start + size] == labels[stop : stop + size]:
                _generalize(repeated, _build_group(parts[stop : stop + size]))
                stop += size
            collapsed.append(repeated)
            start = stop
        parts = collapsed
    return parts


def _generalize(pattern: Pattern, other: Pattern) -> Pattern:
    """Generalize ``pattern`` in place to match everything ``other`` matches. Both must have the same label."""
    pattern.matched += other.matched
    pattern.is_optional |= other.is_optional
    pattern.is_repeated |= other.is_repeated
    if pattern.tag == _PROSE_TAG:
        _add_to_prose(pattern, other.parts)
    elif _labels(pattern.parts) == _labels(other.parts):
        for part, other_part in zip(pattern.parts, other.parts):
            _generalize(part, other_part)
    else:
        pattern.parts = _align_patterns(
            _group_known_repeats(pattern.parts, other.parts),
            _group_known_repeats(other.parts, pattern.parts),
        )
    return pattern


def _group_known_repeats(
    parts: list[Pattern], other_parts: list[Pattern]
) -> list[Pattern]:
    """Group sequences that occur once in ``parts`` but form a repeated group in ``other_parts``."""
    for group_label in dict.fromkeys(
        other.label for other in other_parts if other.tag == _GROUP_TAG
    ):
        labels, grouped, start = _labels(parts), [], 0
        while start < len(parts):
            size = (
                len(group_label)
                if tuple(labels[start : start + len(group_label)]) == group_label
                else 1
            )
            grouped.append(_build_group(parts[start : start + size]))
            start += size
        parts = grouped
    return parts


def _align_patterns(left: list[Pattern], right: list[Pattern]) -> list[Pattern]:
    """Greedily align two pattern sequences by label.

    On a mismatch, look ahead on each side for the other's current label and mark the shorter skip as optional.
    """
    left_positions = defaultdict(list)
    right_positions = defaultdict(list)
    for parts, positions in ((left, left_positions), (right, right_positions)):
        for position, part in enumerate(parts):
            positions[part.label].append(position)

    def distance_to_next(positions: list[int], start: int) -> int | None:
        next_index = bisect_left(positions, start)
        return positions[next_index] - start if next_index < len(positions) else None

    aligned, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        left_skip = distance_to_next(left_positions[right[j].label], i)
        right_skip = distance_to_next(right_positions[left[i].label], j)
        if left_skip == 0:
            aligned.append(_generalize(left[i], right[j]))
            i, j = i + 1, j + 1
        elif left_skip is None or right_skip is not None and right_skip < left_skip:
            aligned += _mark_optional([right[j]])
            j += 1
        else:
            aligned += _mark_optional(left[i : i + left_skip])
            i += left_skip
    return aligned + _mark_optional(left[i:] + right[j:])


def _labels(parts: list[Pattern]) -> list[tuple]:
    return [part.label for part in parts]


def _build_group(parts: list[Pattern]) -> Pattern:
    return (
        parts[0]
        if len(parts) == 1
        else Pattern(_GROUP_TAG, tuple(_labels(parts)), parts)
    )


def _mark_optional(parts: list[Pattern]) -> list[Pattern]:
    for part in parts:
        part.is_optional = True
    return parts
