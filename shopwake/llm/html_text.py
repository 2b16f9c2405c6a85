"""HTML main text extraction, based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).

Each node gets a composite text density: characters per tag, with a penalty for links. A node's density sum is the total
of its children's densities, and the highest sum identifies the article. The minimum density on the path from the
article to the body is the threshold for additional content. Boilerplate that the page marks as navigation, ads,
comments and so on contributes to the densities but is never extracted.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shopwake.llm.frames import limit_arrow_batch_size
from shopwake.llm.html_tree import Node, parse_page

# Elements that can contain a whole article rather than a single paragraph, list or table.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_MAIN_CONTENT_TAGS = ("article", "main")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` in ``pages (html, ...)`` with the extracted ``text``, overwriting any existing ``text`` column.

    Each row is parsed independently and in full. Null or empty HTML, or a page with no content, yields an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        raw_pages = (page.as_py() or b"" for page in html_batch.cast(pa.binary()))
        return pa.array(
            [html_to_main_text(page.decode(errors="replace")) for page in raw_pages],
            pa.string(),
        )

    limit_arrow_batch_size(pages)
    return pages.withColumn("text", arrow_udf(extract_batch, "string")("html")).drop(
        "html"
    )


def html_to_main_text(html: str) -> str:
    """Return the main content blocks in document order, one per line, with whitespace collapsed."""
    page = _PageMetrics(parse_page(html))
    return "\n".join(
        node.text
        for node, is_content in zip(page.nodes, page.content())
        if is_content and node.text
    )


def composite_density(
    n_chars: int, n_tags: int, n_link_chars: int, n_links: int, body_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero divisors are treated as one."""
    if not n_chars:
        return 0.0
    n_non_link_chars = max(n_chars - n_link_chars, 1)
    n_tags = max(n_tags, 1)
    n_link_chars = max(n_link_chars, 1)
    n_links = max(n_links, 1)
    base = math.log(
        n_chars / n_non_link_chars * n_link_chars + body_link_ratio * n_chars + math.e
    )
    return n_chars / n_tags * math.log(n_chars / n_link_chars * n_tags / n_links, base)


class _PageMetrics:
    """Per-node metrics for a page. Parents precede their children, so no pass needs recursion, even on deep pages."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.characters = self._totals([len(node.text) for node in nodes])
        self.link_characters = self._totals([node.link_characters for node in nodes])
        link_counts = self._totals([node.links for node in nodes])
        inclusive_tag_counts = self._totals(
            [node.tags + bool(node.tag) for node in nodes]
        )
        tag_counts = [
            count - bool(node.tag) for count, node in zip(inclusive_tag_counts, nodes)
        ]
        body_link_ratio = self.link_characters[0] / max(self.characters[0], 1)
        counts = zip(self.characters, tag_counts, self.link_characters, link_counts)
        self.density = [
            composite_density(*node_counts, body_link_ratio) for node_counts in counts
        ]

        self.excluded = self._furniture()
        self.density_sum = [0.0] * len(nodes)
        # Index of the nearest article element at or above each node, or 0 (the body) if there is none.
        self.article_of = [0] * len(nodes)
        for index, node in enumerate(nodes[1:], 1):
            self.article_of[index] = (
                index if node.tag == "article" else self.article_of[node.parent]
            )
            if not self.excluded[index]:
                self.density_sum[node.parent] += self.density[index]

    def content(self) -> list[bool]:
        """Return a mask of the nodes that belong to the main content."""
        best_containers = self._best_containers()
        article = self._whole_article(best_containers[0])
        path = self._path(article)
        threshold = min(self.density[index] for index in path)

        is_content = [index == article for index in range(len(self.nodes))]
        # Content may continue in another container if it and all ancestors below the body meet the density threshold.
        meets_threshold = [True] * len(self.nodes)
        path_nodes = set(path)
        for index, node in enumerate(self.nodes[1:], 1):
            meets_threshold[index] = (
                meets_threshold[node.parent] and self.density[index] >= threshold
            )
            candidate = best_containers[index]
            if (
                meets_threshold[index]
                and index not in path_nodes
                and candidate is not None
                and self._continues(article, candidate)
            ):
                is_content[self._whole_article(candidate)] = True
        if (headline := self._headline_before(is_content.index(True))) is not None:
            is_content[headline] = True
        for index, node in enumerate(self.nodes[1:], 1):
            is_menu = (
                index not in path_nodes
                and self._is_link_list(index)
                and self.density[index] < threshold
            )
            is_content[index] = (
                (is_content[index] or is_content[node.parent])
                and not self.excluded[index]
                and not is_menu
            )
        return is_content

    def _totals(self, counts: list[int]) -> list[int]:
        for index in range(len(counts) - 1, 0, -1):
            counts[self.nodes[index].parent] += counts[index]
        return counts

    def _path(self, index: int) -> list[int]:
        """Return the node indices on the path from ``index`` up to the body."""
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _furniture(self) -> list[bool]:
        """Flag boilerplate subtrees, except wrappers that contain an ``h1`` or ``main`` and most of the page text."""
        landmark_counts = self._totals(
            [int(node.tag in ("h1", "main")) for node in self.nodes]
        )
        excluded = [False] * len(self.nodes)
        for index, node in enumerate(self.nodes[1:], 1):
            has_most_text = 2 * self.characters[index] > self.characters[0]
            is_page_wrapper = (
                node.tag in _CONTAINER_TAGS and landmark_counts[index] and has_most_text
            )
            excluded[index] = excluded[node.parent] or (
                node.furniture and not is_page_wrapper
            )
        return excluded

    def _best_containers(self) -> list[int | None]:
        """Return the container with the highest density sum in each node's subtree.

        Wrappers whose text is mostly inside ``article`` or ``main`` elements are skipped. Their sum already includes
        the article as a child, so they could only outscore it because of the surrounding text.
        """
        content_chars = self._totals(
            [
                0 if skip else len(node.text)
                for node, skip in zip(self.nodes, self.excluded)
            ]
        )
        article_chars = [0] * len(self.nodes)
        best: list[int | None] = [None] * len(self.nodes)
        for index in range(len(self.nodes) - 1, -1, -1):
            node = self.nodes[index]
            if self.excluded[index]:
                continue
            if (
                node.tag in _CONTAINER_TAGS
                and 2 * article_chars[index] <= content_chars[index]
            ):
                best[index] = self._denser(index, best[index])
            if index:
                best[node.parent] = self._denser(best[index], best[node.parent])
                article_chars[node.parent] += (
                    content_chars[index]
                    if node.tag in _MAIN_CONTENT_TAGS
                    else article_chars[index]
                )
        return best

    def _denser(self, left: int | None, right: int | None) -> int | None:
        candidates = (index for index in (left, right) if index is not None)
        return max(candidates, key=self.density_sum.__getitem__, default=None)

    def _whole_article(self, index: int) -> int:
        """Expand a node to its enclosing ``article`` element, if any, to include the headline and short sections."""
        return self.article_of[index] or index

    def _continues(self, article: int, candidate: int) -> bool:
        """Check whether ``candidate`` is a continuation of the article.

        It needs at least half the article's density sum, and ``article`` or ``main`` markup if the article has it.
        """
        if (
            self.nodes[article].tag in _MAIN_CONTENT_TAGS
            and self.nodes[self._whole_article(candidate)].tag not in _MAIN_CONTENT_TAGS
        ):
            return False
        return 2 * self.density_sum[candidate] >= self.density_sum[article]

    def _headline_before(self, content_start: int) -> int | None:
        """Find the ``h1`` directly preceding content that is not inside an ``article`` element.

        Headlines are too short to meet the density threshold on their own.
        """
        if self.article_of[content_start]:
            return None
        text_nodes = (
            i
            for i in range(content_start - 1, 0, -1)
            if self.nodes[i].text and not self.excluded[i]
        )
        block = self.nodes[next(text_nodes, 0)].parent
        return (
            block
            if block > 0
            and self.nodes[block].tag == "h1"
            and not self.link_characters[block]
            else None
        )

    def _is_link_list(self, index: int) -> bool:
        is_group = self.nodes[index].tag in ("div", "ol", "section", "ul")
        return is_group and 3 * self.link_characters[index] > 2 * self.characters[index]
