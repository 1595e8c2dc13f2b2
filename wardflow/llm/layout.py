"""Identify which slots of a page contain the article rather than comments, teasers or ads."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from wardflow.llm.markup import HEADINGS, Block, Element, Page, is_boilerplate_label

# Tags that divide a page into areas. Cells and list items count only if they have multiple blocks.
_CONTAINER_TAGS = frozenset(
    {"body", "main", "article", "section", "div", "center", "form"}
)
_CELL_TAGS = frozenset({"td", "li"})
# Tags whose text introduces the content after it. Many articles may share the same caption.
_CAPTION_TAGS = HEADINGS - {"h1"} | {"caption", "dt", "th"}
# Score multiplier for a slot inside a declared article, and again for one next to the headline.
_PREFERENCE = 16


@dataclass(frozen=True)
class SlotTextStats:
    """Per-host slot statistics: ``typical`` novel character count and novel share of all text."""

    typical: float
    novelty: float


@dataclass(slots=True)
class ElementContext:
    """An element's nearest container (``area``) and nearest multi-block container (``holder``).

    ``furniture`` marks boilerplate, and ``doubt`` is the nearest ambiguous element: one whose name
    may or may not indicate boilerplate.
    """

    area: Element
    holder: Element
    article: Element | None = None
    in_content: bool = False
    furniture: bool = False
    doubt: Element | None = None

    @property
    def unsuspected(self) -> bool:
        return not (self.furniture or self.doubt)


class Layout:
    """A page's areas and their roles as declared by the markup."""

    def __init__(self, page: Page) -> None:
        self._blocks, root = page.blocks, page.elements[0]
        self._chars = list(
            accumulate((len(block.text) for block in page.blocks), initial=0)
        )
        self._plain = list(
            accumulate((block.plain for block in page.blocks), initial=0)
        )
        self.settings = {root: ElementContext(root, root)}
        wrappers = self._wrappers(page)
        for element in page.elements[1:]:
            parent_ctx = self.settings[element.parent]
            kind = element.kind
            if element in wrappers and kind in ("suspect", "doubtful", "header"):
                kind = "article" if element.tag == "article" else ""
            is_multi_block = element.end - element.first > 1
            is_area = element.tag in _CONTAINER_TAGS or (
                is_multi_block and element.tag in _CELL_TAGS
            )
            # Treat a nested article as a comment on the outer article.
            is_comment = (
                parent_ctx.article is not None
                and element.tag == parent_ctx.article.tag == "article"
            )
            is_boilerplate = kind in ("furniture", "suspect") or is_comment
            self.settings[element] = ElementContext(
                element if is_area else parent_ctx.area,
                element if is_area and is_multi_block else parent_ctx.holder,
                parent_ctx.article or (element if kind == "article" else None),
                parent_ctx.in_content or kind in ("article", "main"),
                parent_ctx.furniture
                or is_boilerplate
                or (kind == "header" and not parent_ctx.in_content),
                element if kind == "doubtful" else parent_ctx.doubt,
            )

    def _wrappers(self, page: Page) -> set[Element]:
        """Return the elements that wrap the main content, regardless of their names."""
        wrappers, h1_ancestors = set(), set()
        for element in reversed(page.elements[1:]):
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
                if (
                    element.tag == "article"
                    or 2 * _sum_within_element(self._plain, element) > self._plain[-1]
                ):
                    wrappers.add(element)
            is_page_form = element.tag == "form" and element.end - element.first == len(
                page.blocks
            )
            if element.kind == "main" or element in wrappers or is_page_form:
                wrappers.update((element, element.parent))
        return wrappers

    def article(
        self, slots: dict[int, int], slot_stats: dict[int, SlotTextStats]
    ) -> list[Block]:
        """Return the article's blocks. ``slots`` maps each non-template token to its slot."""
        candidates = [block for block in self._blocks if self._of(block).unsuspected]
        slot_blocks = [block for block in candidates if block.token in slots]
        article_blocks = [block for block in candidates if self._of(block).article]
        if not any(block.token in slots for block in article_blocks):
            # All pages of the host show the same article, so it looks like part of the template.
            if not slot_blocks or any(
                block.element.tag == "h1" for block in article_blocks
            ):
                return article_blocks

        headlines = [block for block in slot_blocks if block.element.tag == "h1"]
        headline = max(
            headlines, key=lambda block: self._of(block).in_content, default=None
        )
        body_candidates = [block for block in slot_blocks if block is not headline]
        body = self._body(body_candidates, headline, slots, slot_stats)
        start, end = self._extent(slot_blocks, body, headline)

        def get_novelty(block: Block) -> float:
            return slot_stats.get(slots[block.token], SlotTextStats(0, 1)).novelty

        label_flags = (
            block.token not in slots and not self._titles(block)
            for block in self._blocks
        )
        label_prefix_sums = list(accumulate(label_flags, initial=0))

        def is_widget(block: Block) -> bool:
            """Check for an embedded box that has mostly links, a static label or recurring text."""
            area = self._of(block).area
            if block is headline or block.element.shape == body[0].element.shape:
                return False
            return not _contains_block(area, body[0]) and (
                2 * _sum_within_element(self._plain, area)
                < _sum_within_element(self._chars, area)
                or (
                    _sum_within_element(label_prefix_sums, area) > 0
                    and area.role != self._of(body[0]).area.role
                )
                or 2 * get_novelty(block) < get_novelty(body[0])
            )

        selected = [
            block
            for block in slot_blocks
            if start <= block.place < end and not is_widget(block)
        ]
        ambiguous_blocks = [
            block
            for block in self._blocks
            if self._of(block).doubt
            and not self._of(block).furniture
            and block.token in slots
        ]
        novel_blocks = [
            block
            for block in ambiguous_blocks
            if 2 * get_novelty(block) >= get_novelty(body[0])
        ]
        sections = self._sections(
            novel_blocks, self._of(body[0]).article or self._of(body[0]).holder
        )
        section_blocks = [
            block for block in ambiguous_blocks if self._of(block).doubt in sections
        ]
        return self._with_captions(
            selected + [block for block in section_blocks if not is_widget(block)]
        )

    def _titles(self, block: Block) -> bool:
        """Return whether a block is a section title rather than a widget label."""
        return self._of(block).area.tag == "section" and _is_caption(block)

    def _sections(self, novel_blocks: list[Block], article: Element) -> set[Element]:
        """Return the ambiguous elements that belong to the article, given their novel blocks.

        An element qualifies if it is inside the article, is structured as a section or paragraph,
        and consists mostly of its own novel prose. This excludes teasers (links), comments (nested
        containers) and notices (recurring text).
        """
        prose_chars = defaultdict(int)
        for block in novel_blocks:
            area = self._of(block).area
            candidate = self._of(block).doubt
            is_own_text = (
                area.tag == "section"
                or area.first <= candidate.first
                and candidate.end <= area.end
            )
            if (
                is_own_text
                and _contains_block(article, block)
                and block.element.tag not in HEADINGS
            ):
                prose_chars[candidate] += block.plain
        sections = set()
        for candidate in sorted(
            prose_chars, key=lambda element: (element.first, -element.end)
        ):
            first_block = self._blocks[candidate.first]
            ambiguous_ancestor = self.settings[candidate.parent].doubt
            title_chars = (
                len(first_block.text) if first_block.element.tag in HEADINGS else 0
            )
            is_section_like = (
                title_chars or candidate.tag in ("section", "p")
            ) and ambiguous_ancestor in (None, *sections)
            if (
                is_section_like
                and 2 * prose_chars[candidate]
                > _sum_within_element(self._chars, candidate) - title_chars
            ):
                sections.add(candidate)
        return sections

    def _with_captions(self, blocks: list[Block]) -> list[Block]:
        """Return the blocks in page order, adding recurring captions before all but the first."""
        indices = {block.place for block in blocks}
        for i in range(max(indices, default=0) - 1, min(indices, default=0), -1):
            if i not in indices and i + 1 in indices:
                block, ctx = self._blocks[i], self._of(self._blocks[i])
                if _is_caption(block) and i + 1 < ctx.holder.end and not ctx.furniture:
                    indices.add(i)
        return [self._blocks[i] for i in sorted(indices)]

    def _body(
        self,
        blocks: list[Block],
        headline: Block | None,
        slots: dict[int, int],
        slot_stats: dict[int, SlotTextStats],
    ) -> list[Block]:
        """Return the group of similar blocks with the most text, on this page and host-wide."""
        if headline and (article := self._of(headline).article):
            blocks = [block for block in blocks if _contains_block(article, block)]
        groups = defaultdict(list)
        for block in blocks:
            groups[self._of(block).holder, block.element.shape].append(block)
        headline_container = headline and self._of(headline).holder

        def score(group: list[Block]) -> float:
            page_chars = sum(block.plain for block in group)
            group_stats = [
                slot_stats[slots[block.token]]
                for block in group
                if slots[block.token] in slot_stats
            ]
            typical_chars = max(
                (stats.typical for stats in group_stats), default=page_chars
            )
            num_signals = self._of(group[0]).in_content + bool(
                headline_container and _contains_block(headline_container, group[0])
            )
            return page_chars * typical_chars * _PREFERENCE**num_signals

        return max(groups.values(), key=score, default=[headline])

    def _extent(
        self, slot_blocks: list[Block], body: list[Block], headline: Block | None
    ) -> tuple[int, int]:
        """Return the block range from the headline to the end of the article.

        If no article is declared, the range covers the body and sibling areas with the same role.
        """
        if article := self._of(body[0]).article:
            start, end = article.first, article.end
        else:
            container = self._of(body[0]).holder

            def is_in_body_area(block: Block) -> bool:
                area = self._of(block).area
                return area.role == container.role and area.parent is container.parent

            indices = [
                block.place
                for block in (*body, *filter(is_in_body_area, slot_blocks))
                if block.plain
            ]
            start = min(indices, default=0)
            end = max(indices, default=-1) + 1
        if headline and not end:
            return headline.place, headline.place + 1
        return min(start, headline.place) if headline else start, end

    def _of(self, block: Block) -> ElementContext:
        return self.settings[block.element]


def _is_caption(block: Block) -> bool:
    return block.element.tag in _CAPTION_TAGS and not is_boilerplate_label(block.text)


def _contains_block(element: Element, block: Block) -> bool:
    return element.first <= block.place < element.end


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]
