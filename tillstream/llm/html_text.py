"""Extract the main text of web pages using two-pass boilerplate removal (based on Pomikálek, 2011).

The first pass classifies each block by its length, link density and stop-word density. The second labels blocks that
are too short to classify from their nearest classified neighbours. Markup that identifies the article or boilerplate
(``furniture``) is used as a prior: boilerplate is labelled bad, and article boundaries count as good neighbours.
Blocks outside an article are still considered.
"""

import string
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.html_blocks import TextBlock, extract_blocks
from tillstream.llm.stop_words import STOP_WORDS
from tillstream.llm.text import null_to_empty

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in code points; densities are fractions of a block's characters or words."""

    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.4
    max_article_link_density: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with all good blocks of ``html`` in page order, one per line. Requires no shuffle.

    Null or empty pages, and pages without content, produce an empty string. Malformed HTML is parsed leniently. Rows
    are processed independently, so duplicates are preserved and empty input returns an empty DataFrame. An existing
    ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), rules) for html in html_batch], pa.string()
        )

    return pages.withColumn(
        "text", extract_text_udf(F.make_valid_utf8(null_to_empty("html")))
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's main text by running both passes over all blocks, inside and outside articles."""
    blocks = _demote_weak_regions(extract_blocks(html), rules)
    labels = [classify_block(block, rules) for block in blocks]
    # Promote near-good blocks if they are marked as content or the page has no good blocks.
    labels = [
        GOOD if label == NEAR_GOOD and block.place.content else label
        for block, label in zip(blocks, labels)
    ]
    if GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    headings = [block.place.heading for block in blocks]
    for indices in _find_content_regions(blocks):
        region_labels = propagate_labels(
            [labels[i] for i in indices],
            [headings[i] for i in indices],
            in_article=True,
        )
        for index, label in zip(indices, region_labels):
            labels[index] = label
    labels = propagate_labels(labels, headings, in_article=False)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def classify_block(block: TextBlock, rules: BlockRules) -> str:
    """Classify a block by length, link density and stop-word density (first pass).

    Inside an article, a block without stop words may be a list or code, so it is left undecided.
    """
    in_article = block.place.content
    is_link_heavy = block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.place.furniture or (
        is_link_heavy and not (in_article and block.place.heading)
    ):
        return BAD
    if "©" in block.text and not in_article and len(block.text) <= rules.long_length:
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) > rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return NEAR_GOOD
    return SHORT if in_article else BAD


def propagate_labels(
    labels: list[str], headings: list[bool], in_article: bool
) -> list[str]:
    """Label each run of undecided blocks from the classified blocks on either side (second pass).

    Article boundaries count as good and page boundaries as bad. A run between equal labels inherits that label.
    Between a good and a bad block, the good label extends to the farthest near-good block in the run, or back to a
    heading that precedes the good block. Inside an article, it extends over the entire run.
    """
    boundary_label = GOOD if in_article else BAD
    padded = [boundary_label, *labels, boundary_label]
    resolved = [GOOD if label == GOOD else BAD for label in labels]
    for is_undecided, indices in groupby(
        range(len(labels)), key=lambda i: labels[i] in (NEAR_GOOD, SHORT)
    ):
        run = list(indices)
        prev_label, next_label = padded[run[0]], padded[run[-1] + 2]
        if is_undecided and GOOD in (prev_label, next_label):
            anchor_indices = [
                i
                for i in run
                if labels[i] == NEAR_GOOD or (headings[i] and next_label == GOOD)
            ]
            start = (
                run[0]
                if in_article or prev_label == GOOD
                else min(anchor_indices, default=run[-1] + 1)
            )
            end = (
                run[-1] + 1
                if in_article or next_label == GOOD
                else max(anchor_indices, default=run[0] - 1) + 1
            )
            resolved[start:end] = [GOOD] * (end - start)
    return resolved


def _find_content_regions(blocks: list[TextBlock]) -> list[list[int]]:
    """Return the indices of the non-boilerplate blocks in each element marked as content."""
    regions = defaultdict(list)
    for index, block in enumerate(blocks):
        if block.place.content and not block.place.furniture:
            regions[block.place.region].append(index)
    return list(regions.values())


def _demote_weak_regions(blocks: list[TextBlock], rules: BlockRules) -> list[TextBlock]:
    """Clear the content flag on low-confidence regions with less non-link text than the rest of the page.

    Their blocks are then classified without the content prior.
    """
    regions = [
        [blocks[i] for i in indices] for indices in _find_content_regions(blocks)
    ]
    weak_lengths = {
        region[0].place.region: _non_link_text_length(region)
        for region in regions
        if _is_low_confidence_region(region, rules)
    }
    if not weak_lengths:
        return blocks
    other_blocks = (
        block
        for block in blocks
        if block.place.region not in weak_lengths and not block.place.furniture
    )
    min_length = _non_link_text_length(
        block
        for block in other_blocks
        if block.place.content or classify_block(block, rules) in (GOOD, NEAR_GOOD)
    )
    min_length = max(
        [
            min_length,
            *(
                _non_link_text_length(region)
                for region in regions
                if not region[0].place.wrapped
            ),
        ]
    )
    demoted_ids = {
        region_id
        for region_id, length in weak_lengths.items()
        if length < min_length or not length
    }

    def demote_if_weak(block: TextBlock) -> TextBlock:
        if block.place.region not in demoted_ids:
            return block
        boilerplate = block.place.furniture | (
            {"wrapper"} if block.place.wrapped else set()
        )
        return block._replace(
            place=block.place._replace(
                content=False, heading=False, furniture=boilerplate
            )
        )

    return list(map(demote_if_weak, blocks))


def _is_low_confidence_region(region: list[TextBlock], rules: BlockRules) -> bool:
    """Return whether a region is inside boilerplate, or is short and either a teaser or marked as content only by name."""
    context = region[0].place
    has_link_heavy_block = any(
        block.link_density > rules.max_article_link_density for block in region
    )
    is_teaser = has_link_heavy_block or all(block.place.heading for block in region)
    is_short = not context.main and _non_link_text_length(region) <= rules.long_length
    return context.wrapped or (is_short and (is_teaser or not context.article))


def _non_link_text_length(blocks: Iterable[TextBlock]) -> float:
    """Return the total length of the text outside links."""
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)
