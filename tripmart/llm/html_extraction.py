"""Extract the main article from a web page using text-to-tag ratios.

Prose has a high text-to-tag ratio, and menus have a low one. The per-line ratios are smoothed and
split into two clusters, following Weninger, Hsu and Han, "CETR: content extraction via tag ratios"
(2010). Lines in the upper cluster locate the content region, which is then expanded to element
boundaries so that the article's headings and short paragraphs are retained.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tripmart.llm.batches import map_texts
from tripmart.llm.html_blocks import HEADING_TAGS, Element, LineCollector

# Standard deviation of the Gaussian smoothing kernel, in lines.
SMOOTHING_SIGMA = 1.0
# A line with at least this link density is treated as navigation, unless it is a paragraph, a
# heading, or an isolated link line within the content.
LINK_DENSITY_THRESHOLD = 0.7
# Score multiplier for a container that is marked up as the article or follows the title.
MARKED_WEIGHT = 8
# A similar sibling continues the article if it has at least this ratio of the top content length.
CONTINUATION_RATIO = 0.2
# Maximum byline length and line count (including the byline) of an unlabelled reader comment.
BYLINE_CHARS, COMMENT_LINES = 50, 4

_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_SIGMA) ** 2)
_CONTAINER_TAGS = frozenset(
    ["", "article", "body", "center", "div", "form", "main", "section", "td"]
)


def gaussian_smooth(ratios: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``ratios``."""
    radius = len(_KERNEL) // 2
    return np.convolve(ratios, _KERNEL / _KERNEL.sum())[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper cluster from 1-D k-means (k=2, lower centroid fixed at zero)."""
    mask = values > 0
    while mask.any():
        next_mask = values >= values[mask].mean() / 2
        if np.count_nonzero(next_mask) >= np.count_nonzero(mask):
            break
        mask = next_mask
    return mask


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_comment_threads(page: LineCollector) -> list[Element]:
    """Find comments: two or more matching siblings outside any article, each led by a byline."""
    siblings = defaultdict(list)
    for element in page.elements:
        if element.tag in ("div", "li") and not element.in_article:
            siblings[element.parent, element.tag, element.names].append(element)

    def is_comment(element: Element) -> bool:
        if not 2 <= element.end - element.first <= COMMENT_LINES:
            return False
        byline = page.lines[element.first]
        return len(byline.text) <= BYLINE_CHARS and byline.element.tag not in (
            "h1",
            "h2",
            "h3",
        )

    threads = (
        group
        for group in siblings.values()
        if len(group) > 1 and all(map(is_comment, group))
    )
    return [comment for thread in threads for comment in thread]


def _non_boilerplate_mask(page: LineCollector, prose_chars: np.ndarray) -> np.ndarray:
    """Return a mask of the lines outside boilerplate elements and reader comments.

    If no title or article line remains, ignore the boilerplate flag on elements that contain a
    title and most of the prose, such as a form that wraps the whole page.
    """
    is_title = np.array([line.element.tag == "h1" for line in page.lines])
    in_article = np.array([line.element.in_article for line in page.lines])

    def mask_excluding(elements: Iterable[Element]) -> np.ndarray:
        mask = np.ones(len(prose_chars), bool)
        for element in elements:
            mask[element.first : element.end] = False
        return mask

    def wraps_page(element: Element) -> bool:
        span = slice(element.first, element.end)
        return is_title[span].any() and 2 * prose_chars[span].sum() > prose_chars.sum()

    boilerplate = [
        elem for elem in page.elements if elem.furniture
    ] + _find_comment_threads(page)
    is_candidate = mask_excluding(boilerplate)
    if (is_candidate & (is_title | in_article)).any():
        return is_candidate
    return mask_excluding(filterfalse(wraps_page, boilerplate))


def _find_containers(page: LineCollector) -> dict[Element, Element]:
    """Map each element to its enclosing article, or else to its nearest multi-line container."""
    containers = {}
    for element in page.elements:
        enclosing = containers.get(element.parent)
        is_multiline_container = (
            element.tag in _CONTAINER_TAGS and element.end - element.first > 1
        )
        is_container = is_multiline_container or element.tag in ("article", "main")
        starts_container = enclosing is None or (
            is_container and enclosing.tag != "article"
        )
        containers[element] = element if starts_container else enclosing
    return containers


def _find_content_region(
    page: LineCollector, content_chars: np.ndarray, is_candidate: np.ndarray
) -> tuple[int, int]:
    """Return the line range of the top-scoring container, its continuations and preceding title."""
    lines = page.lines
    containers = _find_containers(page)
    scores: Counter[Element] = Counter()
    for line, chars in zip(lines, content_chars.tolist()):
        scores[containers[line.element]] += chars
    candidates = np.flatnonzero(is_candidate).tolist()
    title_idx = next((i for i in candidates if lines[i].element.tag == "h1"), None)
    body_idx = next(
        (i for i in candidates if title_idx is not None and i > title_idx), None
    )

    def weighted_score(container: Element) -> int:
        follows_title = (
            body_idx is not None and containers[lines[body_idx].element] is container
        )
        return scores[container] * MARKED_WEIGHT ** (
            follows_title + (container.tag in ("article", "main"))
        )

    best = max(scores, key=weighted_score)
    parts = [
        other
        for other in scores
        if (other.parent, other.tag) == (best.parent, best.tag)
        and best.tag != "article"
        and (best.tag == "section" or other.names == best.names != "")
        and (
            other.names == best.names
            or scores[other] >= CONTINUATION_RATIO * scores[best]
        )
    ] or [best]
    start = min(part.first for part in parts)
    end = max(part.end for part in parts)
    if title_idx is not None and title_idx < start and best.tag != "article":
        # Extend the region back to the title if they have a common ancestor below the page root.
        ancestor = next(
            element
            for element in _iter_self_and_ancestors(best)
            if element.first <= title_idx
        )
        if ancestor.tag not in ("", "html", "body") or body_idx >= start:
            start = title_idx
    return start, end


def extract_article(html: str) -> str:
    """Extract a page's article text, with one line per block."""
    page = LineCollector()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    chars, tag_counts, link_chars = np.array(
        [(len(line.text), line.tags, line.link_chars) for line in page.lines]
    ).T
    prose_chars = chars - link_chars
    is_candidate = _non_boilerplate_mask(page, prose_chars)
    ratios = np.sqrt(is_candidate * prose_chars / np.maximum(tag_counts, 1))
    is_content = upper_cluster_mask(is_candidate * gaussian_smooth(ratios))
    if not is_content.any():
        return ""
    start, end = _find_content_region(page, is_content * prose_chars, is_candidate)
    is_link_dense = np.pad(link_chars >= LINK_DENSITY_THRESHOLD * chars, 1)
    is_navigation = is_link_dense[1:-1] & (
        is_link_dense[:-2] | is_link_dense[2:] | ~is_content
    )
    return "\n".join(
        line.text
        for i, line in enumerate(page.lines[start:end], start=start)
        if is_candidate[i]
        and (not is_navigation[i] or line.element.tag in HEADING_TAGS | {"p"})
    )


def _extract_articles(pages: pa.Array) -> pa.Array:
    return pa.array([extract_article(html) for html in pages.to_pylist()], pa.string())


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add the extracted article as ``text`` and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines; ``<br>`` also ends a block. A page that is null, empty or has
    no prose yields an empty string. Each row is parsed in full and independently, with no shuffle.
    """
    extracted = pages.withColumn(
        "text", map_texts(_extract_articles, "STRING", html_column)
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
