"""Model features derived from each DOM node's subtree, attributes, ancestors and siblings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pennytrail.llm.extraction.dom import ROLE_BITS, SHAPE_IDS, Dom

CONTENT_MASK = ROLE_BITS["landmark"] | ROLE_BITS["content"]

# Headers and forms are excluded: an article may have a header, and a form may wrap a whole page.
BOILERPLATE_MASK = sum(ROLE_BITS.values()) & ~(
    CONTENT_MASK | ROLE_BITS["header"] | ROLE_BITS["form"] | ROLE_BITS["slug"]
)


def trusted_roles(dom: Dom) -> np.ndarray:
    """Return each node's roles, dropping boilerplate roles that may be false positives.

    Wrappers and articles are often named after adjacent elements (`content-sidebar-wrap`,
    `comments-open`). They are detected because they contain the page's title and much of its
    text, or its first landmark when almost no text lies outside boilerplate-named elements. Slugs
    are also unreliable, since they may just repeat the words of a heading.
    """
    root = np.flatnonzero(dom.parent < 0)[dom.page]
    is_landmark = dom.roles & ROLE_BITS["landmark"] > 0
    is_first_landmark = is_landmark & (
        is_landmark.cumsum() - is_landmark.cumsum()[root] == 1
    )
    own_prose = np.array(list(map(len, dom.text))) - dom.link_chars
    own_unmarked = own_prose * (
        inherited_roles(dom, dom.roles) & (BOILERPLATE_MASK | ROLE_BITS["header"]) == 0
    )
    node_stats = (
        own_prose,
        own_unmarked,
        dom.shape == SHAPE_IDS["title"],
        is_first_landmark,
    )
    prose, unmarked, titles, first_landmarks = subtree_sums(
        dom, np.column_stack(node_stats)
    ).T
    has_article = (titles > 0) | (first_landmarks > 0) & (
        unmarked[root] < np.minimum(0.2 * prose, 200)
    )
    is_large = (prose > 0.3 * prose[root]) | (titles > 0) & (first_landmarks > 0)
    is_ambiguous = has_article & is_large | (dom.roles & ROLE_BITS["slug"] > 0)
    return np.where(
        is_ambiguous, dom.roles & (CONTENT_MASK | ROLE_BITS["header"]), dom.roles
    )


def inherited_roles(dom: Dom, roles: np.ndarray) -> np.ndarray:
    """Return the union of each node's roles and those of its ancestors."""
    return _propagate_down(dom, roles, np.bitwise_or)


def subtree_sums(dom: Dom, values: np.ndarray) -> np.ndarray:
    """Sum `values` (one scalar or row per node) over each node and all its descendants."""
    sums = values.astype(np.float64)
    for level in reversed(dom.levels()):
        np.add.at(sums, dom.parent[level], sums[level])
    return sums


def node_features(dom: Dom) -> np.ndarray:
    """Build the feature matrix, with shape (n_features, n_nodes)."""
    nodes = np.arange(len(dom.parent))
    parent = np.where(dom.parent < 0, nodes, dom.parent)
    root = np.flatnonzero(dom.parent < 0)[dom.page]
    trusted = trusted_roles(dom)
    inherited = inherited_roles(dom, trusted)
    nearest = _propagate_down(
        dom,
        trusted,
        lambda roles, parent_roles: np.where(roles > 0, roles, parent_roles),
    )

    own_chars = np.array(list(map(len, dom.text)))
    own_punctuation = np.array([text.count(".") + text.count(",") for text in dom.text])
    own_prose = np.where(inherited & BOILERPLATE_MASK, 0, own_chars - dom.link_chars)
    outside_boilerplate = inherited & BOILERPLATE_MASK == 0
    node_stats = (
        own_chars,
        own_prose,
        dom.link_chars,
        own_punctuation,
        np.ones(len(nodes)),
        outside_boilerplate & (dom.roles & ROLE_BITS["landmark"] > 0),
        outside_boilerplate & (dom.roles & CONTENT_MASK > 0),
        outside_boilerplate & (dom.shape == SHAPE_IDS["title"]),
    )
    sums = subtree_sums(dom, np.column_stack(node_stats)).T
    chars, prose, link_chars, punctuation, size, landmarks, content_nodes, titles = sums
    link_density = _safe_ratio(link_chars, chars)
    page_share = _safe_ratio(prose, prose[root])
    subtree = [
        chars,
        link_density,
        _safe_ratio(punctuation, chars),
        chars / size,
        page_share,
    ]
    subtree += [landmarks, content_nodes, titles, landmarks[root], content_nodes[root]]

    attributes = [
        roles & bit > 0 for roles in (nearest, inherited) for bit in ROLE_BITS.values()
    ]
    attributes += [
        roles & BOILERPLATE_MASK > 0 for roles in (trusted, nearest, inherited)
    ]

    # Add features of the nearest enclosing element with ambiguous boilerplate roles, so the model
    # can classify it. A slug on a heading, or on a section that starts with a heading and has
    # paragraph siblings, is just an anchor.
    is_heading = dom.shape == SHAPE_IDS["heading"]
    is_headed_section = (dom.shape == SHAPE_IDS["section"]) & np.roll(is_heading, -1)
    has_paragraph_sibling = (
        np.bincount(parent, dom.shape == SHAPE_IDS["paragraph"])[parent] > 0
    )
    is_anchor = (dom.roles & ROLE_BITS["slug"] > 0) & (
        is_heading | is_headed_section & has_paragraph_sibling
    )
    ambiguous = _propagate_down(
        dom, nodes * ((dom.roles & BOILERPLATE_MASK > 0) & ~is_anchor), np.maximum
    )
    ambiguous = np.maximum(ambiguous * outside_boilerplate, root)
    has_heading = np.roll(is_heading, -1)[ambiguous]
    ambiguous_features = [
        dom.depth - dom.depth[ambiguous],
        _safe_ratio(chars, chars[root])[ambiguous],
        has_heading,
    ]
    ambiguous_features += [
        link_density[ambiguous],
        (chars / size)[ambiguous],
        dom.shape[ambiguous],
    ]
    ambiguous_features += [is_headed_section[ambiguous], titles[parent[ambiguous]]]
    attributes += [
        np.where(ambiguous > root, feature, -1) for feature in ambiguous_features
    ]

    # The container whose direct paragraphs contain the most prose is usually the article.
    parent_is_block = (dom.shape[parent] == SHAPE_IDS["paragraph"]) | (
        size[parent] == 2
    )
    direct_prose = np.bincount(
        np.where(parent_is_block, parent[parent], parent), own_prose, len(nodes)
    )
    direct_prose = _safe_ratio(
        direct_prose,
        np.maximum.reduceat(direct_prose, np.flatnonzero(dom.parent < 0))[dom.page],
    )
    has_main_container = subtree_sums(dom, direct_prose == 1) > 0
    ancestry = [
        dom.depth,
        _propagate_down(dom, direct_prose, np.maximum),
        dom.shape,
        dom.shape[parent],
    ]
    ancestry += [link_density[parent], page_share[parent], page_share[parent[parent]]]
    for has_target in (has_main_container, titles > 0):
        # Lowest common ancestor of each node and the target (that container, or a title).
        lca = np.maximum(
            _propagate_down(dom, np.where(has_target, nodes, 0), np.maximum), root
        )
        ancestry += [
            dom.depth - dom.depth[lca],
            _safe_ratio(link_chars[lca], link_chars[root]),
            direct_prose[lca],
        ]
    prose_before = np.cumsum(own_prose) - own_prose
    ancestry.append(_safe_ratio(prose_before - prose_before[root], prose[root]))

    order = np.lexsort((nodes, dom.depth, parent))
    are_siblings = (np.diff(parent[order]) == 0) & (np.diff(dom.depth[order]) == 0)
    prev_sibling = order[:-1][are_siblings]
    next_sibling = order[1:][are_siblings]
    sibling_count = np.bincount(parent, minlength=len(nodes))[parent]
    shape_key = parent * len(SHAPE_IDS) + dom.shape
    siblings = [
        sibling_count,
        np.bincount(shape_key)[shape_key] / sibling_count,
        _safe_ratio(chars * sibling_count, chars[parent]),
    ]
    for feature in (chars, link_density):
        for node, neighbour in (
            (next_sibling, prev_sibling),
            (prev_sibling, next_sibling),
        ):
            siblings.append(np.full(len(nodes), -1.0))
            siblings[-1][node] = feature[neighbour]

    return np.array([*subtree, *attributes, *ancestry, *siblings], dtype=np.float32)


def _propagate_down(dom: Dom, values: np.ndarray, combine: Callable) -> np.ndarray:
    """Propagate values top-down, applying `combine(node_value, parent_result)` at each node."""
    result = values.copy()
    for level in dom.levels():
        result[level] = combine(result[level], result[dom.parent[level]])
    return result


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
