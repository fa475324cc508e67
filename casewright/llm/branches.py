"""Score the importance of each DOM branch of a page using the site style tree's node statistics.

Importance is based on entropy. Markup and layout hints act only as a prior that scales it.
"""

from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

from casewright.llm import dom

# Weight of the children in a node's importance, applied once per distinct style of the node.
_ATTENUATION = 0.9
# Priors for a branch whose name hints at boilerplate, and for one that looks like boilerplate.
_HINTED_PRIOR, _FURNITURE_PRIOR = 0.6, 0.2
_MAX_LINK_DENSITY = 0.6
# Lower bound, so that text repeated on every page still outweighs no text.
_MIN_IMPORTANCE = 0.01
# Thresholds on the share of a branch's mass: the minimum for an article element not to be a teaser,
# the maximum for loose paragraphs next to a container to be ignored, and the minimum for one
# element's paragraphs to represent the whole branch.
_MIN_DECLARED_SHARE = 0.2
_MAX_LOOSE_SHARE = 0.1
_SINGLE_RUN_SHARE = 0.75
_NEAR_TOTAL_SHARE = 0.98
_PARAGRAPH_ROLES = (dom.PROSE, dom.STYLED_PROSE)
_CONTAINER_ROLES = (dom.CONTAINER, dom.TABLE, dom.SECTION, dom.FURNITURE)


class SiteNode(NamedTuple):
    """A DOM node with statistics aggregated over all pages of the site that contain it.

    Attributes:
        presentation: Style entropy, from 0 (a single layout) to 1 (different on every page).
        content: One minus the phrase entropy, from 0 (repeated on every page) to 1 (all unique).
        chars, link_chars, blocks: Per-page size of the node's own text.
    """

    parent: int
    role: int
    suspicion: int
    prose_until: int
    pages: int
    styles: int
    presentation: float
    content: float
    chars: float
    link_chars: float
    blocks: float

    def on_a_mirror(self, typical_content: float) -> "SiteNode":
        """Return a copy adjusted for a mirror site, where nearly all text is duplicated.

        Only above-typical repetition is penalized, and statistics never override a boilerplate name.
        """
        content = 1.0 if self.content >= typical_content else self.content
        pages = 0 if self.suspicion == dom.NAMED_FIXED else self.pages
        return self._replace(content=content, pages=pages)


class Branch:
    """A node with statistics aggregated over its subtree.

    Attributes:
        is_proven: Whether the node appears on enough pages for its statistics to be reliable.
        prior: Importance multiplier derived from the node's names. Reliable site statistics
            downgrade a name that marks fixed boilerplate to a hint.
        importance: Weighted average of the node's presentation and its children's importance.
        peak: Maximum importance in the branch.
        mass: Number of non-link characters, weighted by importance.
        prose: Mass of the node's direct child paragraphs.
        core: Maximum mass that any single element in the branch has in its own text and paragraphs.
        form: Depth of that element, and whether it has paragraphs.
    """

    def __init__(
        self, position: int, node: SiteNode, children: list["Branch"], is_proven: bool
    ):
        self.position = position
        self.parent = node.parent
        self.prose_until = node.prose_until
        self.role = node.role
        self.children = children
        self.is_proven = is_proven
        self.content = node.content if is_proven else 1.0
        is_declared = node.role in (dom.ARTICLE, dom.MAIN, dom.HEADLINE)
        self.prior = _HINTED_PRIOR if node.suspicion and not is_declared else 1.0
        self.is_furniture = node.role == dom.FURNITURE or (
            node.suspicion == dom.NAMED_FIXED and not (is_proven or is_declared)
        )
        self.chars = node.chars + sum(child.chars for child in children)
        self.link_chars = node.link_chars + sum(child.link_chars for child in children)
        self.blocks = node.blocks + sum(child.blocks for child in children)
        self.roles = {node.role}.union(*(child.roles for child in children))
        own_scores = [self.content] * (node.chars > 0)
        child_weight = _ATTENUATION**node.styles if children else 1
        scores = own_scores + [child.importance for child in children] or [0]
        self.importance = (1 - child_weight) * node.presentation + child_weight * fmean(
            scores
        )
        self.peak = max(
            [self.importance, *own_scores, *(child.peak for child in children)]
        )
        self.own_mass = (node.chars - node.link_chars) * max(
            self.content, _MIN_IMPORTANCE
        )
        self.mass = self.own_mass + sum(child.mass for child in children)
        self.prose = sum(
            child.mass for child in children if child.role in _PARAGRAPH_ROLES
        )
        self.core = max(
            [self.own_mass + self.prose, *(child.core for child in children)]
        )
        densest = next((child for child in children if child.core == self.core), None)
        is_nested = densest is not None and densest.role in _CONTAINER_ROLES
        self.form = (
            (densest.form[0] + 1, densest.form[1]) if is_nested else (0, self.prose > 0)
        )

    def continues(self, other: "Branch") -> bool:
        """Return whether this is a single text run with the same depth and structure as ``other``."""
        is_single_run = (
            self.core > _SINGLE_RUN_SHARE * self.mass and not self.is_link_list()
        )
        return is_single_run and self.form == other.form

    def fringes(self) -> set["Branch"]:
        """Return the non-paragraph containers before and after the branch's paragraph flow, if any."""
        if self.prose + sum(child.prose for child in self.children) < self.core:
            return set()
        text_positions = [
            c.position
            for c in self.children
            if c.prose or c.role not in _CONTAINER_ROLES
        ]
        span = range(
            min(text_positions, default=0),
            max([self.prose_until - 1, *text_positions]) + 1,
        )
        outside = (child for child in self.children if child.position not in span)
        return {
            child for child in outside if not child.roles & {dom.HEADLINE, dom.TABLE}
        }

    def is_link_list(self) -> bool:
        is_paragraph = self.role in (dom.PROSE, dom.HEADLINE) and not self.children
        is_title = dom.HEADLINE in self.roles and self.blocks < 2
        return self.link_chars > _MAX_LINK_DENSITY * self.chars and not (
            is_paragraph or is_title
        )


def _build_branches(nodes: Sequence[SiteNode], min_pages: int) -> list[Branch]:
    """Build all branches bottom-up, detaching boilerplate from its parent unless it wraps the page."""
    children, branches = [[] for _ in nodes], []
    page_chars = sum(node.chars for node in nodes)
    for position, node in reversed(list(enumerate(nodes))):
        # A node on only a few of its parent's pages is not template, even if they are duplicates.
        is_proven = node.pages >= max(min_pages, nodes[node.parent].pages / 2)
        branch = Branch(position, node, children[position][::-1], is_proven)
        has_title = dom.HEADLINE in branch.roles and branch.blocks > 1
        has_most_text = branch.chars - branch.link_chars > page_chars / 2
        n_containers = sum(child.role in _CONTAINER_ROLES for child in branch.children)
        has_all_text = (
            branch.chars > _NEAR_TOTAL_SHARE * page_chars
            and n_containers > 0
            and branch.blocks > 2
        )
        wraps_page = (
            dom.MAIN in branch.roles or has_title and has_most_text or has_all_text
        )
        if position and (not branch.is_furniture or wraps_page):
            branch.prior = 1.0 if wraps_page else branch.prior
            children[node.parent].append(branch)
        branches.append(branch)
    return branches[::-1]


def _find_clear_winner(candidates: list[Branch]) -> Branch | None:
    ranked = sorted(candidates, key=lambda branch: -branch.mass)
    has_winner = ranked and all(
        ranked[0].mass >= 2 * branch.mass for branch in ranked[1:]
    )
    return ranked[0] if has_winner else None


def _find_dominant_child(branch: Branch) -> Branch | None:
    """Return the child that contains the main content to the exclusion of its siblings, if any.

    A child qualifies if it is marked up as the article. Otherwise it must have the headline and the
    longest paragraph run, or most of the important text, and no sibling section may continue it.
    """
    titled = [
        c for c in branch.children if dom.HEADLINE in c.roles and c.core == branch.core
    ]
    declared = [
        child for child in branch.children if child.roles & {dom.ARTICLE, dom.MAIN}
    ]
    if strong_candidates := [
        child for child in declared if child.roles & {dom.HEADLINE, dom.MAIN}
    ]:
        return _find_clear_winner(strong_candidates)
    if (
        not titled
        and sum(child.mass for child in declared) > _MIN_DECLARED_SHARE * branch.mass
    ):
        return _find_clear_winner(declared)
    best = _find_clear_winner(titled or branch.children)
    if best is None or best.role not in _CONTAINER_ROLES or best.blocks < 2:
        return None
    siblings = [child for child in branch.children if child != best]
    if any(
        dom.SECTION in (best.role, sibling.role) and sibling.continues(best)
        for sibling in siblings
    ):
        return None
    loose_mass = branch.own_mass + sum(
        sibling.mass for sibling in siblings if sibling.role == dom.PROSE
    )
    is_dominant = titled or best.mass > branch.mass / 2
    return best if is_dominant and loose_mass < _MAX_LOOSE_SHARE * branch.mass else None


def _find_front_matter(
    branches: list[Branch], path: list[Branch], threshold: float
) -> list[Branch]:
    """Return the headline and lead paragraphs located outside the main branch, ``path[-1]``."""
    main = path[-1]
    ancestor_children = {child for branch in path[:-1] for child in branch.children}
    if dom.HEADLINE in main.roles:
        return []

    def is_title(heading: Branch) -> bool:
        if heading.position < main.position:
            return heading.is_proven or heading in ancestor_children
        return len(path) > 1 and branches[heading.parent].parent == main.position

    def is_lead_paragraph(sibling: Branch) -> bool:
        is_text = (
            sibling.role in _PARAGRAPH_ROLES
            and not sibling.children
            and not sibling.link_chars
        )
        return (
            is_text
            and sibling.position < main.position
            and sibling.content >= threshold
        )

    headings = (
        b for b in branches if b.role == dom.HEADLINE and b.content >= threshold
    )
    siblings = (
        path[-2].children if len(path) > 2 and main.role in _CONTAINER_ROLES else []
    )
    return [
        *list(filter(is_title, headings))[-1:],
        *filter(is_lead_paragraph, siblings),
    ]


class NodeScore(NamedTuple):
    """The importance of a node's own text, and whether its blocks are also scored individually."""

    importance: float
    judges_blocks: bool = False


def score_nodes(
    nodes: Sequence[SiteNode], threshold: float, min_pages: int
) -> list[NodeScore]:
    """Score each node of a page. Within the main branch, no node scores higher than its ancestors.

    The main branch is the deepest one that contains most of the importance-weighted text. Branches
    outside it get the boilerplate prior, as do those inside it that are mostly links or lie before
    or after the body text. Plain paragraphs, lists and headings inherit their parent's score, since
    their blocks are scored individually. Cells of a data table inherit the table's score.
    """
    branches = _build_branches(nodes, min_pages)
    path = branches[:1]
    while path[-1].role != dom.ARTICLE and (child := _find_dominant_child(path[-1])):
        path.append(child)
    main = path[-1]
    is_declared = bool(main.roles & {dom.ARTICLE, dom.MAIN})
    peripheral_branches = set() if is_declared else main.fringes()

    def score_branch(branch: Branch) -> float:
        if branch.mass > main.mass / 2 and branch.role != dom.PROSE:
            is_text = is_declared or not branch.is_link_list() or branch.children
            return 1.0 if is_text else _FURNITURE_PRIOR * branch.peak
        peak = 1.0 if branch.role in (dom.PROSE, dom.HEADLINE) else branch.peak
        is_boilerplate = branch.is_link_list() or branch in peripheral_branches
        return peak * (_FURNITURE_PRIOR if is_boilerplate else branch.prior)

    scores = [NodeScore(_FURNITURE_PRIOR * branch.content) for branch in branches]
    main_score = min(score_branch(main), 1.0 if is_declared else main.peak)
    stack = [
        (branch, main_score, False)
        for branch in (main, *_find_front_matter(branches, path, threshold))
    ]
    while stack:
        branch, score, in_table = stack.pop()
        in_table |= branch.role == dom.TABLE and (
            is_declared or branch.mass <= main.mass / 2
        )
        scores[branch.position] = NodeScore(score, branch.is_proven and not in_table)
        for child in branch.children:
            stack.append(
                (
                    child,
                    score if in_table else min(score, score_branch(child)),
                    in_table,
                )
            )
    return scores
