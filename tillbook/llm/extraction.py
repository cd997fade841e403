"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Words get positive scores and tags negative scores, based on how often each token kind occurs in the
main text of labelled pages. A single pass then finds the contiguous span with the highest sum. See
Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
WWW 2009.

An article detected from the markup is a soft signal, not a hard boundary: tokens outside it are
scored as on any other page, and a span only gets a fixed bonus for ending at the article boundary.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import decodable, map_texts
from tillbook.llm.corpus import deterministic_uniform, text_or_empty
from tillbook.llm.markup import (
    BLOCK_TAGS,
    Element,
    ContentSignal,
    Page,
    Token,
    extract_text_blocks,
)

# Tags typically used in body text.
_PROSE_TAGS = frozenset(
    """abbr b blockquote br cite code em h1 h2 h3 h4 h5 h6 i mark p pre q s small strong sub sup
    u""".split()
)
_NAMED_TAGS = BLOCK_TAGS | _PROSE_TAGS | {"a", "img", "span"}
_PARAGRAPH_TAGS = BLOCK_TAGS & _PROSE_TAGS

# Prior probability that a token of each kind is part of the main text.
# The last two kinds replace the others inside the detected article element.
_PRIORS = {
    "word": 0.8,
    "word in link": 0.1,
    "tag": 0.2,
    **{
        f"tag {tag}": 0.95 if tag in _PROSE_TAGS else 0.2 for tag in sorted(_NAMED_TAGS)
    },
    "word in article": 0.95,
    "tag in article": 0.99,
}
_PRIOR_WEIGHT = 10
# Probability floor: any tag can appear in an article, even if it never does in the training data.
_MIN_TAG_SHARE = 0.02
# The bonus for ending at the article boundary is about the score of a short sentence if paragraphs
# continue beyond it, or of a short paragraph if non-paragraph text or another article is adjacent.
# These can't be learned, because labels derived from the markup always match that boundary.
_WEAK_BOUNDARY_BONUS = 8.0
_STRONG_BOUNDARY_BONUS = 32.0


@dataclass(frozen=True)
class TokenWeights:
    """Training counts per token kind: occurrences in the main text and total occurrences."""

    counts: dict[str, tuple[int, int]] = field(default_factory=dict)

    def by_kind(self) -> dict[str, float]:
        """Return the weights: the smoothed main-text probability for words, its log for tags."""
        weights = {}
        for kind, prior in _PRIORS.items():
            inside, total = self.counts.get(kind, (0, 0))
            prob = (inside + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)
            is_word = kind.startswith("word")
            weights[kind] = prob if is_word else math.log(max(prob, _MIN_TAG_SHARE))
        return weights


def label_by_markup(pages: DataFrame, sample_size: int = 5_000) -> DataFrame:
    """Label about `sample_size` pages from their markup, returning `html` and the article `text`.

    The text is null for pages without an explicitly marked article.
    """

    def extract_article_text(html: str) -> str | None:
        page = Page(html)
        if not page.article or page.article.marking is not ContentSignal.ARTICLE:
            return None
        article_tokens = [token for token in page.tokens if token.element.in_article]
        return "\n".join(text for _, _, text in extract_text_blocks(article_tokens))

    sample = pages.filter(
        deterministic_uniform("html") < sample_size / max(pages.count(), 1)
    )
    text = map_texts(
        lambda chunk: _map_pages(extract_article_text, chunk), "string", column="html"
    )
    return sample.select("html", text.alias("text"))


def fit_token_weights(labelled: DataFrame) -> TokenWeights:
    """Count the tokens in each page's `html` that fall inside and outside its labelled `text`.

    The main text spans from the first to the last block that matches a line of `text`. Pages with
    no matching block are skipped. Only one row per token kind is collected to the driver.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for batch in batches:
            for html, text in zip(*map(decodable, batch.columns)):
                for kind, count, is_inside in _extract_observations(
                    html.as_py(), text.as_py()
                ):
                    total[kind] += count
                    inside[kind] += count * is_inside
        columns = [
            list(_PRIORS),
            *([freqs[kind] for kind in _PRIORS] for freqs in (inside, total)),
        ]
        yield pa.record_batch(columns, ["kind", "inside", "total"])

    texts = labelled.select(
        *[text_or_empty(column).alias(column) for column in ("html", "text")]
    )
    counts = texts.mapInArrow(
        count_tokens, "kind string, inside long, total long"
    ).groupBy("kind")
    return TokenWeights(
        {kind: tuple(sums) for kind, *sums in counts.sum("inside", "total").collect()}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main `text` of each page's full `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with "\\n". Blocks are never split. Boilerplate inside an article is dropped without truncating
    the article. Null and boilerplate-only pages produce an empty string. Ties go to the first span.
    Does not shuffle.
    """
    weights_by_kind = weights.by_kind()

    def extract(html: str) -> str:
        page = Page(html)
        best_span = find_max_subarray(_score_tokens(page, weights_by_kind))
        blocks = extract_text_blocks(page.tokens)
        return "\n".join(
            text
            for start, end, text in blocks
            if start < best_span.stop and best_span.start < end
        )

    text = map_texts(lambda chunk: _map_pages(extract, chunk), "string", column="html")
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no score is positive."""
    best_span, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


def _score_tokens(page: Page, weights: dict[str, float]) -> list[float]:
    """Score each token. A boundary bonus is subtracted again just outside the boundary."""
    tokens = page.tokens
    scores = [
        weights[_token_kinds(token, page)[-1]] * _token_count(token) for token in tokens
    ]
    text_indices = [
        i for i, token in enumerate(tokens) if token.words and not token.in_link
    ]
    for left, right in pairwise(text_indices):
        left_in_article = tokens[left].element.in_article
        if left_in_article != tokens[right].element.in_article:
            inner, outer, step = (
                (left, right, 1) if left_in_article else (right, left, -1)
            )
            boundary = _last_word_in_article(page, range(inner, outer, step))
            bonus = _boundary_bonus(tokens[outer].element)
            scores[boundary] += bonus
            scores[boundary + step] -= bonus
    return scores


def _last_word_in_article(page: Page, indices: range) -> int:
    word_indices = (i for i in reversed(indices) if page.tokens[i].words)
    return next(
        i
        for i in word_indices
        if "word in article" in _token_kinds(page.tokens[i], page)
    )


def _boundary_bonus(outer_element: Element) -> float:
    path_to_root = [outer_element, *outer_element.ancestors()]
    in_paragraph = any(element.tag in _PARAGRAPH_TAGS for element in path_to_root)
    in_other_article = any(
        element.marking is ContentSignal.ARTICLE for element in path_to_root
    )
    return (
        _WEAK_BOUNDARY_BONUS
        if in_paragraph and not in_other_article
        else _STRONG_BOUNDARY_BONUS
    )


def _extract_observations(html: str, text: str) -> Iterator[tuple[str, int, bool]]:
    page, lines = Page(html), set(text.split("\n"))
    if matched_blocks := [
        block for block in extract_text_blocks(page.tokens) if block[2] in lines
    ]:
        span = range(matched_blocks[0][0], matched_blocks[-1][1])
        # The tags that open the first block and close the last belong to the main text too.
        main_elements = {
            token.element
            for token in page.tokens[span.start : span.stop]
            if not token.text
        }
        for i, token in enumerate(page.tokens):
            is_inside = i in span if token.text else token.element in main_elements
            for kind in _token_kinds(token, page):
                yield kind, _token_count(token), is_inside


def _token_kinds(token: Token, page: Page) -> list[str]:
    """Return the token's general kind, plus its in-article kind if in the detected article."""
    if token.text:
        base_kind = "word"
        general_kind = "word in link" if token.in_link else "word"
    else:
        tag = token.element.tag
        base_kind = "tag"
        general_kind = f"tag {tag}" if tag in _NAMED_TAGS else "tag"
    element = token.element
    if not element.in_article:
        return [general_kind]
    # An article that is inferred rather than explicitly marked may also contain link lists.
    if page.article.marking is not ContentSignal.ARTICLE and not element.words:
        return [general_kind]
    return [general_kind, f"{base_kind} in article"]


def _token_count(token: Token) -> int:
    return token.words if token.text else 1


def _map_pages(func: Callable[[str], str | None], pages: pa.Array) -> pa.Array:
    return pa.array(map(func, pages.to_pylist()), pa.string())
