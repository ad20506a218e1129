"""Map a page onto its site's style tree, compute composite importance and prune low-importance branches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import takewhile

from skyledger.llm.furniture import find_boilerplate
from skyledger.llm.html_tree import Role
from skyledger.llm.page import UNIQUE_NODE_IMPORTANCE, NodeImportance, Page

# For an element with n styles, descendants contribute a fraction ATTENUATION ** n of its importance.
ATTENUATION = 0.9
# A branch is noise if all its elements score below this fraction of the page's highest content importance.
NOISE_THRESHOLD = 0.4
# A child contains the main content if it has more than this fraction of its parent's weight.
DOMINANT_SHARE = 0.6
# A branch with at least this fraction of the page's weight is an article candidate.
ARTICLE_SHARE = 0.25
# Text with fewer characters than this may be a label, such as an ad caption or a commenter's name.
LABEL_LENGTH_LIMIT = 200
# Minimum number of short sibling containers, each starting with a label, that counts as a comment thread.
MIN_THREAD_COMMENTS = 3

_ROUNDING_TOLERANCE = 1e-6
_HEADING_ROLES = (Role.HEADING, Role.HEADLINE)
_RUNNING_TEXT_ROLES = (Role.PROSE, Role.NAMED_PROSE, *_HEADING_ROLES)
_BODY_TEXT_ROLES = (Role.PROSE, Role.NAMED_PROSE, Role.TABLE_PART)


def extract_main_blocks(
    page: Page, site_stats: Mapping[int, NodeImportance]
) -> list[str]:
    """Return the text blocks of the page's main branch and of the branches that continue it, in document order."""
    non_link_lengths = [
        len(text) - link_length for text, link_length in zip(page.texts, page.linked)
    ]
    node_stats = [site_stats.get(node, UNIQUE_NODE_IMPORTANCE) for node in page.nodes]
    is_boilerplate = find_boilerplate(
        page,
        non_link_lengths,
        [
            stats is not UNIQUE_NODE_IMPORTANCE and stats.content >= NOISE_THRESHOLD
            for stats in node_stats
        ],
    )
    content_scores = (
        node_stats[owner].content
        for owner, length in zip(page.owners, non_link_lengths)
        if length and not is_boilerplate[owner]
    )
    is_template = _flag_template_elements(
        page,
        compute_composite_importance(page, node_stats, is_boilerplate),
        NOISE_THRESHOLD * max(content_scores, default=0),
    )
    is_noise = page.within(
        [
            boilerplate or template
            for boilerplate, template in zip(is_boilerplate, is_template)
        ]
    )

    char_weights = _weight_per_character(page, node_stats)
    weights = [
        0 if is_noise[owner] else length * char_weights[owner]
        for owner, length in zip(page.owners, non_link_lengths)
    ]
    headlines = [
        owner
        for owner in page.owners
        if page.roles[owner] == Role.HEADLINE and not is_noise[owner]
    ]
    main_branch = _find_main_branch(page, weights, headlines)
    is_selected = page.within([element == main_branch for element in page.elements])
    if not any(is_selected[headline] for headline in headlines) and (
        preceding_headlines := [
            element for element in headlines if element < main_branch
        ]
    ):
        is_selected[preceding_headlines[-1]] = True
    in_article = _flag_article_blocks(
        page,
        main_branch,
        is_selected,
        [length if weight else 0 for length, weight in zip(non_link_lengths, weights)],
    )

    def should_prune(element: int) -> bool:
        # A heading such as "Method", or a table's header row, may repeat on every page and still be article content.
        is_plain_text = main_branch > 0 and page.roles[element] in (
            Role.PROSE,
            Role.TABLE_PART,
            *_HEADING_ROLES,
        )
        return is_boilerplate[element] or (is_template[element] and not is_plain_text)

    is_pruned = page.within([should_prune(element) for element in page.elements])
    return [
        text
        for text, owner, keep in zip(page.texts, page.owners, in_article)
        if keep and not is_pruned[owner]
    ]


def compute_composite_importance(
    page: Page, node_stats: Sequence[NodeImportance], is_boilerplate: Sequence[bool]
) -> list[float]:
    """Score each element bottom-up as a weighted average of its presentation importance and its mean child score.

    Leaves use their content importance. Boilerplate and elements without text score zero.
    """
    has_own_text = page.own_totals([1] * len(page.texts))
    has_text = page.branch_totals([1] * len(page.texts))
    importance = [0.0] * len(node_stats)
    for element in reversed(page.elements):
        if is_boilerplate[element] or not has_text[element]:
            continue
        style_count, presentation_score, content_score, _ = node_stats[element]
        child_scores = [
            importance[child] for child in page.children[element] if has_text[child]
        ]
        child_weight = ATTENUATION**style_count
        composite_score = (
            (1 - child_weight) * presentation_score
            + child_weight * sum(child_scores) / len(child_scores)
            if child_scores
            else 0.0
        )
        importance[element] = (
            max(composite_score, content_score)
            if has_own_text[element]
            else composite_score
        )
    return importance


def _weight_per_character(
    page: Page, node_stats: Sequence[NodeImportance]
) -> list[float]:
    """Return each element's content importance, scaled up if its node has less text than is typical for the site."""
    chars_by_node = Counter()
    for owner, text in zip(page.owners, page.texts):
        chars_by_node[page.nodes[owner]] += len(text)
    return [
        stats.content * max(1, stats.characters / max(1, chars_by_node[node]))
        for node, stats in zip(page.nodes, node_stats)
    ]


def _flag_template_elements(
    page: Page, importance: Sequence[float], threshold: float
) -> list[bool]:
    """Flag each element whose importance, and that of all its descendants, is below ``threshold``."""
    subtree_max = list(importance)
    for element in page.elements[:0:-1]:
        subtree_max[page.parents[element]] = max(
            subtree_max[page.parents[element]], subtree_max[element]
        )
    return [score < threshold for score in subtree_max]


def _find_main_branch(
    page: Page, weights: Sequence[float], headlines: Sequence[int]
) -> int:
    """Return the root element of the main content.

    Prefer an element marked up as an article that has a headline or enough weight, then the story under the
    headline, then the smallest branch with most of the weight.
    """
    branch_weights = page.branch_totals(weights)
    headline_ancestors = set()
    for headline in headlines:
        headline_ancestors.update(
            list(
                takewhile(
                    lambda element: element not in headline_ancestors,
                    page.ancestry(headline),
                )
            )
        )

    def find_best_by_role(role: Role) -> int:
        matches = [
            element
            for element in page.elements
            if page.roles[element] == role and branch_weights[element]
        ]
        candidates = [
            element
            for element in matches
            if element in headline_ancestors
            or branch_weights[element] >= ARTICLE_SHARE * branch_weights[0]
        ]
        return max(
            candidates,
            key=lambda element: (
                element in headline_ancestors,
                branch_weights[element],
            ),
            default=0,
        )

    if article := find_best_by_role(Role.ARTICLE) or (
        len(set(headlines)) == 1
        and _find_story_branch(page, headlines[0], weights, branch_weights)
    ):
        return article
    path = [find_best_by_role(Role.MAIN)]
    while True:
        child = max(page.children[path[-1]], key=branch_weights.__getitem__, default=0)
        if (
            not child
            or branch_weights[child] <= DOMINANT_SHARE * branch_weights[path[-1]]
            or not _is_standalone_container(page, child, branch_weights)
        ):
            return next(
                (
                    element
                    for element in reversed(path)
                    if element in headline_ancestors
                ),
                path[-1],
            )
        path.append(child)


def _find_story_branch(
    page: Page, headline: int, weights: Sequence[float], branch_weights: Sequence[float]
) -> int:
    """Return the smallest branch that contains the headline and more body text than a teaser, or 0 if none does.

    Reader comments may outweigh a story, but they span many small containers, while its paragraphs share one.
    """
    containers = list(page.elements)
    for element in page.elements[1:]:
        if page.roles[element] in _RUNNING_TEXT_ROLES:
            containers[element] = containers[page.parents[element]]
    body_weights = [
        0 if page.roles[owner] in _HEADING_ROLES else weight
        for owner, weight in zip(page.owners, weights)
    ]
    container_weights = Counter()
    for owner, weight in zip(page.owners, body_weights):
        container_weights[containers[owner]] += weight
    branch_body_weights = page.branch_totals(body_weights)
    max_container_weight = max(container_weights.values())
    min_weight = (
        min(
            max_container_weight,
            max(max_container_weight / 2, ARTICLE_SHARE * branch_body_weights[0]),
        )
        - _ROUNDING_TOLERANCE
    )
    candidates = (
        element
        for element in page.ancestry(headline)
        if branch_body_weights[element] >= min_weight
    )
    return next(
        (
            element
            for element in candidates
            if _is_standalone_container(page, element, branch_weights)
        ),
        0,
    )


def _is_standalone_container(
    page: Page, element: int, branch_weights: Sequence[float]
) -> bool:
    """Return whether an element is a container whose text is not continued by a sibling or its parent's own text."""
    parent = page.parents[element]
    role = page.roles[element]
    continuation_roles = (
        (*_RUNNING_TEXT_ROLES, Role.SECTION)
        if role == Role.SECTION
        else _RUNNING_TEXT_ROLES
    )
    siblings = [
        child
        for child in page.children[parent]
        if branch_weights[child] and child != element
    ]
    parent_has_text = (
        branch_weights[parent]
        > branch_weights[element]
        + sum(branch_weights[child] for child in siblings)
        + _ROUNDING_TOLERANCE
    )
    return (
        role not in _RUNNING_TEXT_ROLES
        and not parent_has_text
        and all(page.roles[sibling] not in continuation_roles for sibling in siblings)
    )


def _flag_article_blocks(
    page: Page, main_branch: int, is_selected: Sequence[bool], lengths: Sequence[int]
) -> list[bool]:
    """Flag each block that is in a selected element or in a branch that continues the main branch.

    ``lengths`` holds each block's content character count. All such text counts as part of the article, unless the
    markup shows it is unrelated, or it is only a few labels before or after the article.
    """
    if all(is_selected[owner] for owner, length in zip(page.owners, lengths) if length):
        return [is_selected[owner] for owner in page.owners]
    main_path = {0, *page.ancestry(main_branch)}
    is_unrelated = _flag_unrelated_elements(page, main_branch, main_path, lengths)
    is_label = _flag_label_blocks(page, main_branch, main_path, lengths)
    candidate_blocks = [
        block
        for block, owner in enumerate(page.owners)
        if is_selected[owner] or (lengths[block] and not is_unrelated[owner])
    ]

    def find_boundary(ordered_blocks: Sequence[int]) -> int:
        leading_labels = list(
            takewhile(
                lambda block: is_label[block] and not is_selected[page.owners[block]],
                ordered_blocks,
            )
        )
        return ordered_blocks[
            (
                len(leading_labels)
                if sum(lengths[block] for block in leading_labels) < LABEL_LENGTH_LIMIT
                else 0
            )
        ]

    first = find_boundary(candidate_blocks)
    last = find_boundary(candidate_blocks[::-1])
    boundary_elements = {
        element
        for block in (first, last)
        for element in page.ancestry(page.owners[block])
    } - main_path
    in_boundary_branch = page.within(
        [element in boundary_elements for element in page.elements]
    )
    return [
        is_selected[owner]
        or (
            (first <= block <= last or in_boundary_branch[owner])
            and not is_unrelated[owner]
        )
        for block, owner in enumerate(page.owners)
    ]


def _flag_label_blocks(
    page: Page, main_branch: int, main_path: set[int], lengths: Sequence[int]
) -> list[bool]:
    """Flag short blocks whose markup does not associate them with the main branch, the end of ``main_path``."""
    if page.roles[main_branch] == Role.ARTICLE:
        return [length < LABEL_LENGTH_LIMIT for length in lengths]
    in_main_branch = page.within([element == main_branch for element in page.elements])
    main_roles = {
        page.roles[owner]
        for owner, length in zip(page.owners, lengths)
        if length and in_main_branch[owner]
    }

    def is_other_column(element: int) -> bool:
        is_sibling_table_part = (
            page.roles[element] == Role.TABLE_PART
            and element not in main_path
            and page.parents[element] in main_path
        )
        return is_sibling_table_part and all(
            page.roles[child] != Role.TABLE_PART for child in page.children[element]
        )

    def is_continuation(owner: int) -> bool:
        if page.roles[owner] in _HEADING_ROLES:
            return (
                page.roles[owner] == Role.HEADING
                and owner < main_branch
                and Role.HEADLINE not in main_roles
            )
        return page.roles[owner] in _BODY_TEXT_ROLES or main_roles.isdisjoint(
            _BODY_TEXT_ROLES
        )

    in_other_column = page.within(
        [is_other_column(element) for element in page.elements]
    )
    return [
        length < LABEL_LENGTH_LIMIT
        and (in_other_column[owner] or not is_continuation(owner))
        for owner, length in zip(page.owners, lengths)
    ]


def _flag_unrelated_elements(
    page: Page, main_branch: int, main_path: set[int], lengths: Sequence[int]
) -> list[bool]:
    """Flag each element that is in another story, in a comment thread or outside the declared main content."""
    branch_lengths = page.branch_totals(lengths)
    block_counts = page.branch_totals([1] * len(lengths))
    heading_counts = page.count_blocks([role in _HEADING_ROLES for role in page.roles])
    headline_counts = page.count_blocks([role == Role.HEADLINE for role in page.roles])
    is_article_with_headline = (
        page.roles[main_branch] == Role.ARTICLE and headline_counts[main_branch] > 0
    )
    first_blocks: dict[int, int] = {}
    for block, owner in enumerate(page.owners):
        first_blocks |= dict.fromkeys(
            takewhile(
                lambda element: element not in first_blocks, page.ancestry(owner)
            ),
            block,
        )

    def is_comment_candidate(element: int, first_block: int) -> bool:
        has_label_role = page.roles[page.owners[first_block]] not in (
            *_BODY_TEXT_ROLES,
            *_HEADING_ROLES,
        )
        return (
            has_label_role
            and len(page.texts[first_block]) < LABEL_LENGTH_LIMIT
            and block_counts[element] > 1
            and branch_lengths[element] > 0
        )

    comment_candidates = {
        element
        for element, first_block in first_blocks.items()
        if is_comment_candidate(element, first_block)
    } - main_path
    comments = set()
    for parent in {page.parents[element] for element in comment_candidates}:
        siblings = comment_candidates.intersection(page.children[parent])
        if len(siblings) >= MIN_THREAD_COMMENTS and sum(
            branch_lengths[sibling] for sibling in siblings
        ) < LABEL_LENGTH_LIMIT * len(siblings):
            comments |= siblings

    def is_other_story(element: int) -> bool:
        is_story = (
            page.roles[element] == Role.ARTICLE
            and element not in main_path
            and heading_counts[element] > 0
        )
        return is_story and (
            is_article_with_headline or branch_lengths[element] < LABEL_LENGTH_LIMIT
        )

    scope_root = max(
        (element for element in main_path if page.roles[element] == Role.MAIN),
        default=0,
    )
    in_scope = page.within([element == scope_root for element in page.elements])
    is_excluded = page.within(
        [element in comments or is_other_story(element) for element in page.elements]
    )
    return [excluded or not inside for excluded, inside in zip(is_excluded, in_scope)]
