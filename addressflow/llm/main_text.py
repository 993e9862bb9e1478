"""Main text extraction from web pages, using a tree-structured graphical model over the DOM.

Every node is in one of three states: a frame (a wrapper around the article), content, or
boilerplate. A node's features give it a potential for each state, and parent-child potentials
couple neighbours, so that a two-word paragraph is classified with its article and a long comment
with its thread. Sum-product message passing yields exact marginals, and the blocks that are likely
content form the extracted text.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from addressflow.llm.arrays import (
    as_binary,
    as_lists,
    bytes_of,
    lengths_to_offsets,
    parent_indices,
    run_sums,
)
from addressflow.llm.batches import text_or_empty, map_to_struct, text_slices
from addressflow.llm.page_tree import Kind, Node, PageTree
from addressflow.llm.random_field import (
    NO_PARENT,
    Forest,
    RandomField,
    fit_random_field,
)
from addressflow.llm.selection import sample_by_hash
from addressflow.session import get_parallelism

TRAINING_PAGES, TRAINING_NODES = 1_000, 300_000

_BOILERPLATE, _CONTENT, _FRAME = range(3)
_L2_PENALTY = 0.1
# Most pages have an article, so a page is treated as empty only if no block exceeds this.
_MIN_PROBABILITY = 0.02
# Text weights for locating the article body. They apply, in order, inside elements that look like
# boilerplate, an article or a user post, inside a single-block container, and in the container
# that holds the lead paragraph.
_FURNITURE_WEIGHT = 0.005
_ARTICLE_WEIGHT = 4.0
_POST_WEIGHT = 0.3
_BOXED_WEIGHT, _OPENING_WEIGHT = 0.6, 20.0
_MAX_NAME_LENGTH = 30


class PageBatch:
    """A batch of pages parsed into one forest; ``nodes`` holds one array per field."""

    def __init__(self, htmls: pa.Array):
        trees = [PageTree(html) for html in htmls.to_pylist()]
        self.blocks = [tree.blocks for tree in trees]
        self.offsets = lengths_to_offsets([len(tree.nodes) for tree in trees])
        self.page = parent_indices(self.offsets)
        values = chain.from_iterable(chain.from_iterable(tree.nodes for tree in trees))
        self.nodes = Node(
            *np.fromiter(values, np.int64).reshape(-1, len(Node._fields)).T
        )
        parent = self.nodes.parent + self.offsets[self.page]
        self.forest = Forest(
            np.where(self.nodes.depth > 0, parent, NO_PARENT), self.nodes.depth
        )
        self.is_text = self.nodes.kind == Kind.TEXT
        self.n_blocks = self.forest.subtree_sums(self.is_text)
        self.is_short = self.is_text & (self.nodes.n_chars <= _MAX_NAME_LENGTH)
        self.is_short &= self.nodes.ends_sentence == 0
        self.is_article = np.isin(self.nodes.kind, (Kind.ARTICLE, Kind.MAIN))
        self.is_article |= self.nodes.named_article > 0
        self.is_furniture = np.isin(self.nodes.kind, (Kind.FURNITURE, Kind.HEADER))
        self.is_furniture |= self.nodes.named_furniture > 0
        # An article that contains a headline is never boilerplate, regardless of its name.
        has_h1 = (
            self.forest.subtree_sums(self.nodes.is_h1 & (self.nodes.n_link_chars == 0))
            > 0
        )
        self.is_furniture &= ~(
            has_h1 & np.isin(self.nodes.kind, (Kind.ARTICLE, Kind.MAIN))
        )
        # Some sites wrap the entire page, including navigation, in a form.
        has_all_blocks = self.n_blocks == self.n_blocks[self.offsets[self.page]]
        self.is_furniture &= ~has_all_blocks | (
            self.forest.subtree_sums(self._is_container()) < 3
        )

    def join(self, mask: np.ndarray) -> pa.Array:
        """Concatenate each page's text nodes selected by ``mask``, one block per line."""
        blocks = pa.array(chain.from_iterable(self.blocks), pa.string())
        offsets = lengths_to_offsets(
            run_sums(mask & self.is_text, self.offsets, np.int64)
        )
        return pc.binary_join(
            as_lists(blocks.filter(mask[self.is_text]), offsets), "\n"
        )

    def content(self, model: RandomField) -> np.ndarray:
        """Flag the blocks whose content probability is more than half of their page's maximum."""
        probs = (
            model.marginals(self.forest, self.features())[:, _CONTENT] * self.is_text
        )
        non_boilerplate = self.forest.path_sums(self.is_furniture) == 0
        # A page with only boilerplate has no article, and boilerplate is never used as a fallback.
        is_candidate = (non_boilerplate & self.is_text) | (
            self.nodes.is_h1 > self.nodes.n_link_chars
        )
        has_article = run_sums(is_candidate, self.offsets, np.int64)[self.page] > 0
        is_eligible = non_boilerplate | (has_article & (probs > 0.5))
        max_prob = np.maximum.reduceat(probs * is_eligible, self.offsets[:-1])[
            self.page
        ]
        return (max_prob > _MIN_PROBABILITY) & (probs > max_prob / 2)

    def states(self, main_texts: list[str]) -> np.ndarray:
        """Derive each node's state label from the pages' ground-truth main texts."""
        block_labels = []
        for blocks, text in zip(self.blocks, main_texts):
            flags = [False] * len(blocks)
            for match in SequenceMatcher(
                None, blocks, text.split("\n"), False
            ).get_matching_blocks():
                flags[match.a : match.a + match.size] = [True] * match.size
            block_labels += flags
        is_content = np.zeros(len(self.page))
        is_content[self.is_text] = block_labels
        n_content = self.forest.subtree_sums(is_content)
        has_all_content = (
            n_content == n_content[self.offsets[self.page]]
        ) & self._is_container()
        is_frame = self.forest.subtree_sums(has_all_content) > has_all_content
        return np.where(
            n_content == 0, _BOILERPLATE, np.where(is_frame, _FRAME, _CONTENT)
        )

    def features(self) -> np.ndarray:
        """Build features for each node's type, contents and position relative to the article body."""
        nodes = self.nodes
        subtree_sums = self.forest.subtree_sums
        path_sums = self.forest.path_sums
        weight = _FURNITURE_WEIGHT ** path_sums(self.is_furniture).clip(0, 4)
        weight *= np.where(path_sums(self.is_article) > 0, _ARTICLE_WEIGHT, 1)
        title_score = (
            nodes.is_h1 & (nodes.n_chars > nodes.n_link_chars)
        ) + 2 * nodes.repeats_title
        headline_score = np.where(
            title_score > 0,
            title_score + weight / (1 + weight),
            self._heads_article() / 2,
        )
        headline = self._best(headline_score)
        in_post = path_sums(self._is_post() & (subtree_sums(headline) == 0)) > 0
        prose = (nodes.n_chars - nodes.n_link_chars) * weight
        n_chars = subtree_sums(nodes.n_chars)
        subtree_prose = subtree_sums(prose)
        link_density = subtree_sums(nodes.n_link_chars) / np.maximum(n_chars, 1)
        lead = self._opening(headline, prose)
        direct_prose = self._own_prose(prose * np.where(in_post, _POST_WEIGHT, 1))
        body = self._best(
            direct_prose * np.where(self._own_prose(lead), _OPENING_WEIGHT, 1)
        )
        features = [
            np.eye(len(Kind))[nodes.kind],
            nodes.named_furniture & self.is_furniture,
            nodes.named_article,
            nodes.style > 0,
            nodes.ends_sentence,
            path_sums(self.is_furniture) > 0,
            in_post,
            subtree_sums(self.is_short) / np.maximum(self.n_blocks, 2),
            subtree_sums(nodes.n_chars * in_post) / np.maximum(n_chars, 1),
            path_sums(self._prevails_in(body, subtree_prose)) > 0,
            np.log1p(n_chars) / 5,
            self.n_blocks == 0,
            (self.n_blocks > 1) & (nodes.kind == Kind.BOX),
            link_density,
            link_density > 0.5,
            subtree_prose / np.maximum(subtree_prose[self.offsets[self.page]], 1e-12),
            *self._positions(body, subtree_sums(headline) > 0, subtree_sums(lead) > 0),
        ]
        return np.column_stack(features)

    def _positions(
        self, body: np.ndarray, has_headline: np.ndarray, has_lead: np.ndarray
    ) -> list:
        """Build position features relative to ``body`` and to the wrapper of body and headline."""
        nodes = self.nodes
        subtree_sums = self.forest.subtree_sums
        path_sums = self.forest.path_sums
        has_body = subtree_sums(body) > 0
        in_body = path_sums(body) > body
        body_idx = run_sums(body * np.arange(len(body)), self.offsets)[self.page]
        is_sibling = (self.forest.parent == self.forest.parent[body_idx]) & ~body
        similar_sibling = (
            is_sibling & (nodes.style > 0) & (nodes.style == nodes.style[body_idx])
        )
        in_article = path_sums(has_body & (nodes.kind == Kind.ARTICLE)) > 0
        wrapper_candidates = has_body & (has_headline | (nodes.kind == Kind.ARTICLE))
        wrapper = wrapper_candidates & (subtree_sums(wrapper_candidates) == 1)
        boilerplate_root = self.is_furniture & ~has_body
        non_boilerplate = (path_sums(boilerplate_root) == 0) | has_headline
        outside_body = ~has_body & ~in_body
        only_headline = has_headline & (self.n_blocks == 1)
        node_idx = np.arange(len(body))
        is_styled_box = (nodes.kind == Kind.BOX) & (nodes.style > 0)
        headline_idx = run_sums(has_headline * self.is_text * node_idx, self.offsets)[
            self.page
        ]
        # A single block in a container with its own class is often an ad that is not named as one.
        possible_ad = (
            is_styled_box
            & (self.n_blocks == 1)
            & (body[self.forest.parent] | is_sibling & ~similar_sibling)
        )
        return [
            *(body, has_body & ~body, is_sibling, in_body & non_boilerplate),
            (body | in_body) & ~has_headline[self.offsets[self.page]],
            *(
                has_headline,
                only_headline,
                only_headline & has_lead[body_idx],
                has_lead,
            ),
            *(
                wrapper,
                wrapper & has_lead[body_idx],
                boilerplate_root & ~has_headline,
                ~non_boilerplate,
            ),
            non_boilerplate & (path_sums(similar_sibling) > 0),
            np.bincount(
                self.forest.parent[similar_sibling], minlength=len(similar_sibling)
            )
            > 0,
            non_boilerplate & in_article,
            outside_body & ~in_article & in_article[body_idx],
            outside_body & non_boilerplate & (path_sums(wrapper) > 0),
            outside_body & non_boilerplate & (path_sums(wrapper & self.is_article) > 0),
            outside_body
            & non_boilerplate
            & (path_sums(wrapper & (nodes.depth > 0) & (nodes.style > 0)) > 0),
            outside_body & (path_sums(wrapper | similar_sibling) == 0),
            outside_body & (node_idx > body_idx),
            (node_idx < headline_idx) & ~has_headline,
            path_sums(possible_ad & ~has_headline) > 0,
        ]

    def _prevails_in(self, body: np.ndarray, prose: np.ndarray) -> np.ndarray:
        """Flag the single-block children of ``body`` whose style and kind hold most of its prose."""
        nodes = self.nodes
        is_dominant = np.zeros(len(body), bool)
        mask = body[self.forest.parent] & (nodes.depth > 0) & (self.n_blocks == 1)
        group_keys = (self.page[mask] << 32 | nodes.style[mask]) * len(
            Kind
        ) + nodes.kind[mask]
        group_idx = np.unique(group_keys, return_inverse=True)[1]
        total = prose[self.forest.parent[mask]]
        is_dominant[mask] = 2 * np.bincount(group_idx, prose[mask])[group_idx] > total
        return is_dominant

    def _heads_article(self) -> np.ndarray:
        """Flag the headings that are the first block of an ``<article>`` outside boilerplate."""
        non_boilerplate = self.forest.path_sums(self.is_furniture) == 0
        articles = (
            (self.nodes.kind == Kind.ARTICLE) & non_boilerplate & (self.n_blocks > 1)
        )
        is_first = (
            np.bincount(self._first_blocks()[articles], minlength=len(non_boilerplate))
            > 0
        )
        return is_first & (self.nodes.kind[self.forest.parent] == Kind.HEADING)

    def _first_blocks(self) -> np.ndarray:
        """Return the index of the first text block at or after each node."""
        text_idx = np.append(np.flatnonzero(self.is_text), 0)
        return text_idx[np.searchsorted(text_idx[:-1], np.arange(len(self.page)))]

    def _is_post(self) -> np.ndarray:
        """Flag likely user posts: the first block, and many overall, are as short as a byline."""
        has_byline = self.is_short[self._first_blocks()]
        is_post_kind = np.isin(
            self.nodes.kind, (Kind.BOX, Kind.ARTICLE, Kind.PARAGRAPH)
        )
        has_many_short_blocks = (
            3 * self.forest.subtree_sums(self.is_short) >= self.n_blocks
        )
        return has_byline & is_post_kind & has_many_short_blocks & (self.n_blocks > 1)

    def _is_container(self) -> np.ndarray:
        return self.nodes.kind >= Kind.CELL

    def _opening(self, headline: np.ndarray, prose: np.ndarray) -> np.ndarray:
        """Flag the lead: the first block after a headline that isn't boilerplate or mostly links."""
        n_seen = np.cumsum(headline) - headline
        is_candidate = (n_seen > n_seen[self.offsets[self.page]]) & (
            2 * prose > self.nodes.n_chars
        )
        return self._best(is_candidate.astype(int))

    def _own_prose(self, prose: np.ndarray) -> np.ndarray:
        """Sum each container's prose, excluding nested multi-block containers and items."""
        totals = prose.astype(float)
        is_container = self._is_container()
        is_outermost = self.n_blocks[self.forest.parent] > 1
        weights = np.where(is_container & is_outermost, _BOXED_WEIGHT, 1)
        weights[
            (is_container | (self.nodes.kind == Kind.PARAGRAPH)) & (self.n_blocks > 1)
        ] = 0
        weights[self.nodes.kind == Kind.CELL] = 0
        for level in reversed(self.forest.levels):
            np.add.at(totals, self.forest.parent[level], totals[level] * weights[level])
        return totals * is_container

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first node with the highest positive score in each page."""
        is_best = np.zeros(len(scores), bool)
        is_best[np.lexsort((-scores, self.page))[self.offsets[:-1]]] = True
        return is_best & (scores > 0)


def label_by_markup(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> DataFrame:
    """Build labelled ``(html, text)`` rows from sampled pages with exactly one ``<article>``.

    The label is the text of that element, excluding any boilerplate inside it.
    """

    def label_batch(htmls: pa.Array) -> list:
        batch = PageBatch(htmls)
        in_boilerplate = batch.forest.path_sums(batch.is_furniture) > 0
        articles = (batch.nodes.kind == Kind.ARTICLE) & ~in_boilerplate
        has_one_article = run_sums(articles, batch.offsets, np.int64)[batch.page] == 1
        is_eligible = has_one_article & (~in_boilerplate | (batch.nodes.is_h1 > 0))
        return [batch.join(is_eligible & (batch.forest.path_sums(articles) > 0))]

    sample = _sample_pages(pages.select(text_or_empty("html")), max_pages)
    text = map_to_struct(label_batch, col("html"), "text STRING")["text"]
    return sample.withColumn("text", text).filter("text <> ''")


def fit_page_model(
    labelled: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_nodes: int = TRAINING_NODES,
) -> RandomField:
    """Train on pages' ``html`` and their main ``text``, which has one block per line.

    Samples the ``max_pages`` pages with the lowest hashes, dropping the largest pages to stay within
    ``max_nodes`` elements and blocks. Raises ``ValueError`` if the sample contains no main text.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            pages = PageBatch(batch["html"])
            states = pages.states(batch["text"].to_pylist())
            tree = pages.nodes[:2]
            nodes = np.column_stack([*tree, states, pages.features()]).astype(
                np.float32
            )
            packed = as_binary(nodes.ravel(), pages.offsets * nodes.shape[1])
            yield pa.record_batch({"n_nodes": np.diff(pages.offsets), "nodes": packed})

    sample = _sample_pages(
        labelled.select(text_or_empty("html"), text_or_empty("text")), max_pages
    )
    featurized = sample.mapInArrow(featurize, "n_nodes BIGINT, nodes BINARY")
    running_total = expr(
        "sum(n_nodes) OVER (ORDER BY n_nodes, xxhash64(nodes) ROWS UNBOUNDED PRECEDING)"
    )
    training_set = featurized.withColumn("total", running_total).filter(
        col("total") <= max_nodes
    )
    sizes, packed, _ = training_set.toArrow().columns
    offsets = lengths_to_offsets(sizes.to_numpy())
    nodes = bytes_of(packed)[0].view(np.float32).reshape(offsets[-1] or 1, -1)
    if _CONTENT not in nodes[:, 2:3]:
        raise ValueError("no labelled page shows a main text to learn from")
    parent, depth, states = nodes[:, :3].T.astype(int)
    forest = Forest(
        np.where(depth > 0, parent + offsets[parent_indices(offsets)], NO_PARENT), depth
    )
    return fit_random_field(forest, nodes[:, 3:], states, 3, _L2_PENALTY)


def main_text(model: RandomField, column: str = "html") -> Column:
    """Extract each page's content blocks in order, one per line; empty without content or HTML.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A ``<br>`` ends a block. Malformed markup is repaired, never rejected. If two articles score
    equally, the first is treated as the main one. Duplicate rows produce the same text.
    """

    def extract_text(htmls: pa.Array) -> list:
        pages = PageBatch(htmls)
        return [pages.join(pages.content(model))]

    return map_to_struct(extract_text, text_or_empty(column), "text STRING")["text"]


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    return sample_by_hash(pages, "html", max_pages).repartition(
        get_parallelism(pages.sparkSession)
    )
