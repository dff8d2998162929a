"""Position features for each block of a page, relative to the article's likely lead paragraph.

A class name alone is a weak signal: ``has-comments`` on the article's wrapper does not mark a comment section, and
comment sections can have any name. What distinguishes them is whether the element contains the article or branches off
from it. The lead paragraph heuristic is only an input to the labeller, which learns how much weight to give it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from hazeline.llm.html_blocks import PATH_BITS, BOILERPLATE_MASK, Block, Element
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

_HEADING_MASK = sum(PATH_BITS[f"<h{level}>"] for level in range(1, 7))
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class Branch(NamedTuple):
    """The DOM path to a block from its lowest common ancestor with the lead; ``fork`` is that ancestor's depth."""

    fork: int
    length: int = 0
    regions: int = 0
    names: int = 0
    is_named: bool = False
    is_section: bool = False


class BlockPosition(NamedTuple):
    """A block's branch and its numeric position features."""

    branch: Branch
    in_story: bool
    numbers: tuple[float, ...]


def compute_block_positions(blocks: Sequence[Block]) -> list[BlockPosition]:
    """Compute all block positions in linear time. The story is the element containing the headline and the lead."""
    if not blocks:
        return []
    headline_idx, lead_idx = _find_headline_and_lead(blocks)
    lead, branch_cache = blocks[lead_idx].element, {}
    element = lead
    while element:
        branch_cache[element], element = Branch(element.depth), element.parent
    sections = {
        element
        for block in blocks
        if block.path & _HEADING_MASK
        for element in _find_section_anchors(block)
    }
    branches = [
        _resolve_branch(block.element, branch_cache, sections) for block in blocks
    ]

    story_depth = min(branches[headline_idx].fork, lead.depth - 1)
    signature_counts = Counter(
        signature
        for signature, _ in {
            (block.element.signature, block.parent) for block in blocks
        }
    )
    last_lead_match_idx = max(
        i for i, block in enumerate(blocks) if block.element.signature == lead.signature
    )
    return [
        BlockPosition(
            branch,
            branch.fork >= story_depth,
            (
                i < headline_idx,
                i == headline_idx,
                i > last_lead_match_idx,
                block.element.signature == lead.signature,
                min(max(lead.depth - 1 - branch.fork, 0), 2) / 2,
                min(max(branch.length - 1, 0), 3) / 2,
                branch.is_named,
                branch.is_section,
                bool(branch.regions & BOILERPLATE_MASK),
                signature_counts[block.element.signature] > 1,
            ),
        )
        for i, (block, branch) in enumerate(zip(blocks, branches, strict=True))
    ]


def _find_headline_and_lead(blocks: Sequence[Block]) -> tuple[int, int]:
    """Return the block indices of the headline and the lead paragraph.

    The score favours blocks that appear early, soon after an h1 or h2, among plenty of non-link text and outside
    boilerplate regions.
    """
    non_link_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    length_by_parent = Counter()
    for block, length in zip(blocks, non_link_lengths, strict=True):
        length_by_parent[block.parent] += length
    best = (-math.inf, 0, 0)
    headline_idx = 0
    heading_score = 0.0
    preceding_length = 0.0
    for i, (block, length) in enumerate(zip(blocks, non_link_lengths, strict=True)):
        if block.path & _HEADING_MASK:
            if (
                weight := (
                    3
                    if block.path & PATH_BITS["<h1>"]
                    else 1.5 if block.path & PATH_BITS["<h2>"] else 0
                )
            ) > heading_score:
                headline_idx, heading_score = i, weight
            continue
        markup_score = (
            block.path & (PATH_BITS["content"] | PATH_BITS["<article>"])
        ).bit_count()
        markup_score -= (
            bool(block.path & BOILERPLATE_MASK) + 2 * block.element.is_tagged_furniture
        )
        length_score = (
            math.log10(1 + min(length, 100))
            + math.log10(1 + length_by_parent[block.parent])
            - math.log10(300 + preceding_length)
        )
        if (score := heading_score + 1.5 * markup_score + length_score) > best[0]:
            best = score, headline_idx if heading_score > 0.5 else i, i
        heading_score = 0.75 * heading_score
        preceding_length = preceding_length + length
    return best[1:]


def _find_section_anchors(heading: Block) -> list[Element]:
    """Return the heading element and/or its parent if its id matches the heading text, as in article sections."""
    normalized_text = _NOT_LETTERS.sub("", heading.text).lower()
    candidates = filter(None, (heading.element, heading.element.parent))
    return [
        element
        for element in candidates
        if normalized_text
        and _NOT_LETTERS.sub("", element.id).lower() == normalized_text
    ]


def _resolve_branch(
    element: Element, branch_cache: dict[Element, Branch], sections: set[Element]
) -> Branch:
    unresolved = []
    while element not in branch_cache:
        unresolved.append(element)
        element = element.parent
    branch = branch_cache[element]
    for element in reversed(unresolved):
        branch = branch_cache[element] = Branch(
            branch.fork,
            branch.length + 1,
            branch.regions | element.marks,
            branch.names | element.names,
            branch.is_named or element.is_named,
            branch.is_section or element in sections,
        )
    return branch
