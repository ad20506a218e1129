"""Detect boilerplate from a page's own markup and link density.

Ads and comments differ on every page, and a site may have only one page, so entropy alone cannot detect them.
"""

from __future__ import annotations

from collections.abc import Sequence

from skyledger.llm.html_tree import Role
from skyledger.llm.page import Page

# Minimum link density for a container outside the declared content to count as a menu.
MENU_LINK_DENSITY = 0.6
# Minimum link density for any subtree of three or more blocks to count as a menu.
LIST_LINK_DENSITY = 0.9

_CONTAINER_ROLES = (Role.CONTAINER, Role.SECTION, Role.TABLE_PART)


def find_boilerplate(
    page: Page, text_lengths: Sequence[int], varies: Sequence[bool]
) -> list[bool]:
    """Return whether each element is boilerplate or is nested inside boilerplate.

    ``text_lengths`` counts each block's characters outside links, and ``varies`` marks the elements whose text is
    known to change from page to page.
    """
    text_chars = page.branch_totals(text_lengths)
    link_chars = page.branch_totals(page.linked)
    block_counts = page.branch_totals([1] * len(text_lengths))
    is_headline = [role == Role.HEADLINE for role in page.roles]
    headlines = page.count_blocks(is_headline)
    varying_headlines = page.count_blocks(
        [headline and varying for headline, varying in zip(is_headline, varies)]
    )
    in_content = page.within([role in (Role.ARTICLE, Role.MAIN) for role in page.roles])
    in_titled_article = page.within(
        [
            role == Role.ARTICLE and count > 0
            for role, count in zip(page.roles, headlines)
        ]
    )
    content_blocks = page.count_blocks(in_content)

    def wraps_main_content(element: int) -> bool:
        """Check whether the element wraps the main content, as a page-wide form or an unclosed menu does."""
        encloses_content = content_blocks[element] > 0 and not in_content[element]
        is_candidate = encloses_content or text_chars[element] > text_chars[0] / 2
        return (
            is_candidate
            and headlines[element] > 0
            and content_blocks[element] == content_blocks[0]
        )

    def is_menu(element: int) -> bool:
        density = link_chars[element] / max(
            1, link_chars[element] + text_chars[element]
        )
        is_navbar = (
            page.roles[element] in _CONTAINER_ROLES
            and not in_content[element]
            and density >= MENU_LINK_DENSITY
        )
        is_link_list = block_counts[element] > 2 and density >= LIST_LINK_DENSITY
        return (
            (is_navbar or is_link_list)
            and text_chars[element] < text_chars[0] / 2
            and not headlines[element]
        )

    def is_boilerplate(element: int, role: int) -> bool:
        if role == Role.ARTICLE:
            # Per the HTML standard, a nested article holds related content such as a comment.
            return in_titled_article[element] and not headlines[element]
        if role == Role.HEADER and (in_content[element] or varying_headlines[element]):
            return False
        return (
            not wraps_main_content(element)
            if role in (Role.FURNITURE, Role.HEADER)
            else is_menu(element)
        )

    return _flag_empty_containers(
        page, page.within(list(map(is_boilerplate, page.elements, page.roles)))
    )


def _flag_empty_containers(page: Page, boilerplate: Sequence[bool]) -> list[bool]:
    """Also flag containers left empty, or with only subheadings, once boilerplate is removed."""
    dropped = page.count_blocks(boilerplate)
    kept = page.count_blocks(
        [
            not flagged and role != Role.HEADING
            for flagged, role in zip(boilerplate, page.roles)
        ]
    )
    emptied = (
        role in _CONTAINER_ROLES and n_dropped > 0 and not n_kept
        for role, n_dropped, n_kept in zip(page.roles, dropped, kept)
    )
    return page.within(
        [flagged or empty for flagged, empty in zip(boilerplate, emptied)]
    )
