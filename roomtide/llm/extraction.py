"""Main-text extraction from web pages using tag-path ratios (based on Wu et al., 2013).

Text blocks are grouped by tag path. Article paths have a lot of text and punctuation per container, while menu and
comment paths have little. Both ratios are smoothed over the path tree so that headings and lists inherit part of the
score of neighboring paragraphs. The ratios are then combined into one score, and blocks whose paths score close to
the page maximum are extracted as content.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.batches import apply_text_udf, to_utf8_bytes
from roomtide.llm.frames import with_struct_fields
from roomtide.llm.markup import HEADING_TAGS, TextBlock, Element, Page, is_hidden

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended "
    "related replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Damping factors for propagating a ratio up to a container's parent, up to a parent that contains the headline, and
# down to a generic container. An ``article`` element is treated as a single text, so no damping applies within it.
UPWARD, TO_HEADLINE, DOWNWARD = 0.25, 0.6, 0.65
# Weight multiplier for each tree level between the text and the headline or the marked main region.
DISTANCE_DECAY = 0.2

_PUNCTUATION = ".,;:!?、。，！？،।"
# Modifier classes such as "has-sidebar" and "tag-social" do not identify the element's own role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class _Path:
    """A root-to-leaf tag path with aggregate statistics for its text blocks."""

    tag: str
    parent: "_Path | None"
    in_article: bool
    characters: int = 0
    linked: int = 0
    punctuation: int = 0
    containers: set[Element | None] = field(default_factory=set)


def extract_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, one block per line, and its length as ``n_chars``.

    A path is content if its combined score is at least ``threshold`` times the page maximum, so all ties are kept.
    Pages are parsed in full regardless of length or depth, and malformed markup is tolerated. Null or empty HTML, or
    a page without an article, gives an empty string. Rows are processed independently, other columns are preserved,
    and empty input gives empty output.
    """
    text = apply_text_udf(
        lambda: lambda html: extract_main_text(
            html.decode(errors="replace"), threshold
        ),
        "string",
        to_utf8_bytes("html"),
    )
    return with_struct_fields(pages, F.struct(text.alias("text"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    page = Page(html.removeprefix("\N{BYTE ORDER MARK}"))
    path_by_element = _build_tag_paths(page)
    blocks = [block for block in page.blocks if block.element in path_by_element]
    for block in blocks:
        path = path_by_element[block.element]
        path.characters += len(block.text)
        path.linked += block.linked
        path.punctuation += sum(map(block.text.count, _PUNCTUATION))
        path.containers.add(block.element.parent)

    paths = list(dict.fromkeys(path_by_element.values()))
    prose_paths = [path for path in paths if 3 * path.linked < 2 * path.characters]
    body_paths = [
        path for path in prose_paths if path.tag not in HEADING_TAGS or path.in_article
    ]
    text_ratios = {
        path: (path.characters - path.linked) / len(path.containers)
        for path in body_paths
    }
    punct_ratios = {
        path: (path.punctuation + 1) / len(path.containers) for path in body_paths
    }
    headline, anchor_path = _find_landmarks(blocks, path_by_element, paths, text_ratios)
    weights = _path_weights(paths, anchor_path)
    text_ratios, punct_ratios = (
        _smooth_ratios(
            paths,
            {path: weights[path] * ratios[path] for path in body_paths},
            anchor_path,
        )
        for ratios in (text_ratios, punct_ratios)
    )
    candidate_paths = {
        *prose_paths,
        *(path for path in paths if path.tag in HEADING_TAGS and path.in_article),
    }
    scores = {
        path: text_ratios[path] ** 0.75 * punct_ratios[path] ** 0.25
        for path in candidate_paths
    }
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {path for path, score in scores.items() if score >= min_score}
    return "\n".join(
        block.text
        for block in blocks
        if block is headline or path_by_element[block.element] in content_paths
    )


def _build_tag_paths(page: Page) -> dict[Element, _Path]:
    """Map each non-boilerplate element to its path, parents first. A path segment is a tag and its classes."""
    root = page.elements[0]
    wrappers = _find_layout_wrappers(page)
    path_by_element = {root: _Path("", None, False)}
    path_cache: dict[tuple, _Path] = {}
    for element in page.elements[1:]:
        parent = path_by_element.get(element.parent)
        if parent and (element in wrappers or not _is_boilerplate(element, parent)):
            key = parent, element.tag, element.attributes.get("class")
            if key not in path_cache:
                path_cache[key] = _Path(
                    element.tag, parent, parent.in_article or element.tag == "article"
                )
            path_by_element[element] = path_cache[key]
    return path_by_element


def _is_boilerplate(element: Element, parent: _Path) -> bool:
    if element.tag == "header":
        return not parent.in_article and parent.tag != "main"
    if element.tag in BOILERPLATE_TAGS or element.tag == "form":
        return True
    if not element.attributes or element.tag in ("html", "body", "main"):
        return False
    attribute_names = (
        ("class", "role") if element.tag in HEADING_TAGS else ("class", "role", "id")
    )
    words = _NAME_WORD_PATTERN.findall(
        _QUALIFIER_PATTERN.sub(
            "", " ".join(element.attributes.get(name, "") for name in attribute_names)
        )
    )
    tokens = {word.lower() for word in words}
    is_header = (
        "header" in tokens
        and tokens <= {"header", "site", "page"}
        and not parent.in_article
    )
    return (
        is_header
        or is_hidden(element.attributes)
        or not BOILERPLATE_WORDS.isdisjoint(tokens)
    )


def _find_layout_wrappers(page: Page) -> set[Element]:
    """Find containers that hold most of the page's text and a headline or main region.

    These are treated as layout wrappers even if their tag or attributes look like boilerplate.
    """
    text_lengths = dict.fromkeys(page.elements, 0)
    for block in page.blocks:
        text_lengths[block.element] += (
            0 if block.element.tag in HEADING_TAGS else len(block.text) - block.linked
        )
    landmark_ancestors = set()
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag in ("h1", "main") or element in landmark_ancestors:
            landmark_ancestors.add(element.parent)
    candidates = (
        element
        for element in landmark_ancestors
        if 2 * text_lengths[element] > text_lengths[page.elements[0]]
    )
    return {
        element
        for element in candidates
        if element.tag in ("article", "div", "form", "section")
    }


def _find_landmarks(
    blocks: list[TextBlock],
    path_by_element: dict[Element, _Path],
    paths: list[_Path],
    text_ratios: dict[_Path, float],
) -> tuple[TextBlock | None, _Path]:
    """Return the headline, if any, and the path that anchors the main content.

    The headline is the ``h1`` with the most nearby text. The anchor is the headline's parent path, or else the
    ``article`` or ``main`` region with the highest text ratio, falling back to the root.
    """
    smoothed_ratios = _smooth_ratios(paths, text_ratios, paths[0])
    subtree_max = Counter(text_ratios)
    for path in reversed(paths[1:]):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    regions = [path for tag in ("article", "main") for path in paths if path.tag == tag]
    regions = [
        path
        for path in regions
        if subtree_max[path] >= DISTANCE_DECAY**2 * subtree_max[paths[0]]
    ]
    best_region = max(regions, key=lambda path: subtree_max[path], default=None)
    headings = [block for block in blocks if block.element.tag == "h1"]
    headings = [
        block
        for block in headings
        if path_by_element[block.element].in_article or not block.linked
    ]
    headline = max(
        headings,
        key=lambda block: smoothed_ratios[path_by_element[block.element]],
        default=None,
    )
    if headline is None:
        return None, best_region or paths[0]
    headline_parent = ancestor = path_by_element[headline.element].parent
    while ancestor and ancestor.tag not in ("article", "main"):
        ancestor = ancestor.parent
    if ancestor or not best_region:
        return headline, headline_parent
    return (headline if headline_parent is best_region.parent else None), best_region


def _path_weights(paths: list[_Path], anchor_path: _Path) -> dict[_Path, float]:
    """Return path weights that are 1 within ``anchor_path`` and decay with each level outside it."""
    weights, path, weight = {}, anchor_path, 1.0
    while path:
        weights[path] = weight
        if path.tag in ("article", "main"):
            weight *= DISTANCE_DECAY**4
        elif not path.in_article:
            weight *= DISTANCE_DECAY
        path = path.parent
    for path in paths[1:]:
        weights.setdefault(path, weights[path.parent])
    return weights


def _smooth_ratios(
    paths: list[_Path], ratios: dict[_Path, float], anchor_path: _Path
) -> dict[_Path, float]:
    """Propagate damped ratios up and then down the path tree, keeping the maximum for each path."""
    upward_ratios = dict.fromkeys(paths, 0.0)
    for path in reversed(paths[1:]):
        is_headline_sibling = path.parent is anchor_path and anchor_path.tag in (
            "div",
            "section",
        )
        propagated_ratio = upward_ratios[path] * (
            1
            if path.parent.in_article
            else TO_HEADLINE if is_headline_sibling else UPWARD
        )
        own_ratio = ratios.get(path, 0) * (
            UPWARD if path.tag in ("article", "main", "td") else 1
        )
        upward_ratios[path.parent] = max(
            upward_ratios[path.parent], own_ratio, propagated_ratio
        )
    smoothed = {}
    for path in paths:
        damping = (
            DOWNWARD if path.tag in ("div", "section") and not path.in_article else 1
        )
        smoothed[path] = max(
            ratios.get(path, 0),
            upward_ratios[path],
            damping * smoothed.get(path.parent, 0),
        )
    return smoothed
