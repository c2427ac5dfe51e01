"""Main content extraction from web pages using text-to-tag ratios.

An event-based parser splits a page into lines, one per text block. The text-to-tag ratios of the
lines are smoothed with a Gaussian kernel, and two-means clustering sets the threshold between
content and non-content (based on Weninger, Hsu and Han, WWW 2010). Ratios alone cannot distinguish
a long cookie notice from an article, or a closing "Thanks." from a footer. Text that the markup
identifies as boilerplate is therefore ignored, and the highest-scoring region is kept in full,
along with any adjacent content.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, udf

from ratingyard.llm.columns import sanitize_text
from ratingyard.llm.tables import load_corpus_table

SMOOTHING_LINES = 1.0
# Lines above this link density are treated as navigation, except for paragraphs and headings.
MAX_LINK_DENSITY = 0.5
# Score multiplier for a region that is inside an article or follows the page's headline.
MARKUP_BONUS = 4

# HTML elements grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th "
    "thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = frozenset(
    "article body center details div fieldset hgroup hr html main section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements implicitly closed by each start tag. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget widgets".split()
)
# Classes with these prefixes describe the element's context or topic, not the element itself.
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9][0-9A-Za-z]*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises when parsing integers with thousands of digits, and no code point is this long.
OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class _Block:
    """A block element and the range of lines it spans."""

    tag: str
    names: str
    parent: "_Block | None"
    first: int
    end: int = 0
    is_furniture: bool = False
    has_headline: bool = False
    has_paragraph: bool = False
    # The nearest enclosing non-prose block, which may be this block.
    container: "_Block | None" = None
    # The nearest enclosing article, which may be this block.
    article: "_Block | None" = None


@dataclass
class _Line:
    """A block's text and the number of tags seen since the end of the previous line."""

    text: str
    n_tags: int
    link_share: float
    block: _Block

    @property
    def is_readable(self) -> bool:
        is_paragraph = self.block.tag == "p" or self.block.tag in HEADING_TAGS
        return not self.block.is_furniture and (
            is_paragraph or self.link_share <= MAX_LINK_DENSITY
        )


class _LineParser(HTMLParser):
    """Parses HTML into lines and blocks, tolerating missing and unmatched end tags.

    An unclosed link or hidden element is closed with its enclosing block.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.blocks = [_Block("", "", None, 0)]
        self._block = self.blocks[0]
        self._open_blocks: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_tags = self._link_chars = 0
        self._after_break = False
        self._link_holder: _Block | None = None
        self._unseen_tag = ""
        self._open_unseen: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._open_unseen[tag] += 1
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
        if tag in BLOCK_TAGS and tag not in VOID_TAGS:
            self._open_block(tag, attributes)
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in INVISIBLE_TAGS or (tag not in VOID_TAGS and _is_hidden(attributes)):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag == "a":
            self._link_holder = self._block if "href" in attributes else None
        self._n_tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = ""
        elif tag == "a":
            self._link_holder = None
        elif self._open_blocks[tag]:
            self._unseen_tag = ""
            self._end_line()
            while self._close_block() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_holder else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._block:
            self._close_block()

    def _open_block(self, tag: str, attrs: dict[str, str]) -> None:
        while self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_block()
        block = _Block(tag, attrs.get("class", ""), self._block, len(self.lines))
        block.is_furniture = tag in BOILERPLATE_TAGS or (
            tag not in ("html", "body")
            and (_is_hidden(attrs) or _has_boilerplate_keyword(attrs))
        )
        block.has_headline = tag in ("h1", "main")
        self.blocks.append(block)
        self._open_blocks[tag] += 1
        self._block = block

    def _close_block(self) -> str:
        block, self._block = self._block, self._block.parent
        block.end = len(self.lines)
        self._open_blocks[block.tag] -= 1
        if block is self._link_holder:
            self._link_holder = None
        if self._block:
            self._block.has_headline |= block.has_headline
        return block.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._link_chars / len(text), 1.0)
            self.lines.append(
                _Line(text, max(self._n_tags, 1), link_density, self._block)
            )
            self._n_tags = 0
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _has_boilerplate_keyword(attrs: dict[str, str]) -> bool:
    return any(
        word.lower() in BOILERPLATE_KEYWORDS
        for attribute in ("class", "id", "role")
        for name in attrs.get(attribute, "").split()
        if not name.startswith(DESCRIPTIVE_PREFIXES)
        for word in NAME_TOKEN_PATTERN.findall(name)
    )


def _propagate_block_attributes(blocks: list[_Block], lines: list[_Line]) -> None:
    """Propagate attributes from parent to child blocks once their line ranges are known.

    A nested article without a headline is treated as the outer article's body, or as a comment if
    it follows a paragraph.
    """
    char_offsets = np.cumsum([0, *(len(line.text) for line in lines)]).tolist()
    blocks[0].container = blocks[0]
    for block in blocks[1:]:
        parent = block.parent
        block.container = parent.container if block.tag in PROSE_TAGS else block
        is_nested = (
            block.tag == "article" and bool(parent.article) and not block.has_headline
        )
        block.article = (
            block if block.tag == "article" and not is_nested else parent.article
        )
        block.is_furniture |= is_nested and block.article.has_paragraph
        n_chars = char_offsets[block.end] - char_offsets[block.first]
        wraps_page = (
            block.has_headline
            and block.tag != "header"
            and 2 * n_chars > char_offsets[-1]
        )
        is_title = (
            block.tag == "h1" and block.article and not block.article.is_furniture
        )
        is_boilerplate = block.is_furniture and not wraps_page
        block.is_furniture = (is_boilerplate or parent.is_furniture) and not is_title
        if block.tag == "p" and block.article and n_chars and not block.is_furniture:
            block.article.has_paragraph = True


def _gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the two-means decision boundary, with one centroid fixed at zero."""
    threshold = 0.0
    while (new_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = new_threshold
    return threshold


def _find_content_lines(
    lines: list[_Line], sigma: float
) -> tuple[list[int], list[int]]:
    """Return the content line indices and the subset that also meets the threshold unsmoothed.

    Ratios are log-scaled so that one very long paragraph cannot dominate the content cluster.
    """
    ratios = np.array(
        [
            line.is_readable * len(line.text) * (1 - line.link_share) / line.n_tags
            for line in lines
        ]
    )
    density = np.log1p(_gaussian_smooth(ratios, sigma))
    threshold = _two_means_threshold(density)
    indices = np.flatnonzero((density >= threshold) & (ratios > 0))
    return indices.tolist(), indices[np.log1p(ratios[indices]) >= threshold].tolist()


def _find_core_block(lines: list[_Line], content_idx: list[int]) -> _Block:
    """Return the article or container with the highest weighted content length."""
    scores: Counter[_Block] = Counter()
    for line in (lines[index] for index in content_idx):
        bonus = MARKUP_BONUS if line.block.article else 1
        scores[line.block.article or line.block.container] += bonus * len(line.text)
    headlines = [
        i for i, line in enumerate(lines) if line.block.tag == "h1" and line.is_readable
    ]
    after_headline = (
        lines[i].block for i in content_idx if headlines and i > headlines[-1]
    )
    if lead_paragraph := next(
        (block for block in after_headline if block.tag == "p"), None
    ):
        scores[lead_paragraph.article or lead_paragraph.container] *= MARKUP_BONUS
    return max(scores, key=scores.get)


def _find_outermost_wrapper(block: _Block) -> _Block:
    """Return the outermost ancestor with the same line range, or the block itself if none."""
    while block.parent and (block.parent.first, block.parent.end) == (
        block.first,
        block.end,
    ):
        block = block.parent
    return block


def _find_adjacent_containers(core: _Block, containers: set[_Block]) -> set[_Block]:
    """Return the containers in, next to or directly around the core, or in its headline wrapper."""
    wrapper = scope = _find_outermost_wrapper(core)
    while scope.parent and not scope.has_headline:
        scope = scope.parent
    inner = core
    while (inner.first, inner.end) != (scope.first, scope.end):
        inner = inner.parent
    if not scope.has_headline or inner.tag in ("", "html", "body"):
        scope = wrapper
    return {
        container
        for container in containers
        if (scope.first <= container.first and container.end <= scope.end)
        or wrapper.parent in (container, _find_outermost_wrapper(container).parent)
    }


def _find_main_region(
    lines: list[_Line], content_idx: list[int], dense_idx: list[int]
) -> range:
    """Return the line range of the core, matching siblings, adjacent content and leading headings.

    A container is adjacent if it has a line in ``dense_idx`` and no menu, article or headline
    separates it from the core.
    """
    core = _find_core_block(lines, content_idx)
    if core.tag == "article":
        return range(core.first, core.end)
    merge_siblings = (
        bool(core.names) or core.tag == "section" or core.end - core.first == 1
    )

    def belongs_to_core(block: _Block) -> bool:
        owner = block.container
        matches_core = (owner.parent, owner.tag, owner.names) == (
            core.parent,
            core.tag,
            core.names,
        )
        is_adjacent = (
            core.tag == "section" and owner is core.parent and block.tag in PROSE_TAGS
        )
        return owner is core or (merge_siblings and matches_core) or is_adjacent

    def extend(boundary: int, step: int) -> int:
        """Extend the boundary over short lines that belong to the same text."""
        for index in range(boundary + step, len(lines) if step > 0 else -1, step):
            if step < 0 and lines[boundary].block.tag == "h1":
                break
            if lines[index].is_readable:
                block = lines[index].block
                if not (
                    belongs_to_core(block) or (step < 0 and block.tag in HEADING_TAGS)
                ):
                    break
                boundary = index
        return boundary

    def add_adjacent(boundary: int, step: int) -> int:
        """Extend the boundary over adjacent containers and any captions or headings in between."""
        for index in range(boundary + step, len(lines) if step > 0 else -1, step):
            line = lines[index]
            later_line = lines[max(index, index - step)]
            if later_line.block.tag == "h1" and later_line.is_readable:
                break
            if line.block.is_furniture:
                continue
            owner = line.block.container
            wraps_core = (
                owner.first <= core.first
                and core.end <= owner.end
                and owner is not core
            )
            if line.block.article or (wraps_core and not line.is_readable):
                break
            if owner in neighbours:
                boundary = index
            elif not (index in content_set or line.block.tag in HEADING_TAGS):
                break
        return boundary

    dense_blocks = (lines[index].block for index in dense_idx)
    containers = {
        block.container for block in dense_blocks if block.tag not in HEADING_TAGS
    }
    neighbours = _find_adjacent_containers(core, containers)
    content_set = set(content_idx)
    seeds = [index for index in content_idx if belongs_to_core(lines[index].block)]
    first = add_adjacent(extend(seeds[0], -1), -1)
    last = add_adjacent(extend(seeds[-1], 1), 1)
    return range(extend(first, -1), extend(last, 1) + 1)


def parse_main_text(html: str, sigma: float = SMOOTHING_LINES) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    parser = _LineParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    lines = parser.lines
    _propagate_block_attributes(parser.blocks, lines)
    content_idx, dense_idx = _find_content_lines(lines, sigma) if lines else ([], [])
    region = _find_main_region(lines, content_idx, dense_idx) if content_idx else []
    return "\n\n".join(
        lines[index].text for index in region if lines[index].is_readable
    )


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_LINES) -> DataFrame:
    """Add ``text``, the main content of each page's full ``html``, without boilerplate or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Malformed HTML is parsed on a best-effort basis. Null,
    empty and boilerplate-only pages produce an empty string. ``sigma`` is the standard deviation
    of the smoothing kernel, in lines. Does not trigger a shuffle.
    """
    extract_udf = udf(
        lambda html: parse_main_text(html, sigma), "string", useArrow=True
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
