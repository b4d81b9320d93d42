"""Split an HTML page into text blocks and record the structural context of each block."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is never rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Boilerplate is identified by tag, ARIA role, or a word in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sidebar sponsor
    sponsored subscribe""".split()
)

# Classes and ids that mark the main content on pages without an article element.
CONTENT_NAME_PATTERN = re.compile(
    r"(?i)(article|content|entry|main|post|story)([-_]*(body|content|text))?"
)

# Boilerplate that can wrap the whole page, including the article, because of the layout or a missing end tag.
_WRAPPERS = frozenset("form header menu nav navbar navigation sidebar".split())

# Modifier classes such as "has-sidebar" or "tag-cookies" describe the content rather than the element's purpose.
# The same applies to all classes on these tags and to compound class names on an article.
_NAME_EXEMPT_TAGS = HEADING_TAGS | {"html", "body", "code"}
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Start tag -> (siblings, containers). The tag implicitly closes an open sibling unless a container was opened later.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}


class ElementContext(NamedTuple):
    """Context that a text node inherits from its ancestor elements.

    ``unseen`` marks hidden text, and ``furniture`` holds boilerplate markers. ``content`` is true if an ancestor is
    marked as content, and ``article`` if it is also an article. ``wrapped`` marks an article nested in a form, menu
    or sidebar. ``region`` is the ID of the innermost article, falling back to the outermost content element, or 0
    outside both. ``main`` is true if that region is the page's main element.
    """

    unseen: bool = False
    furniture: frozenset[str] = frozenset()
    content: bool = False
    article: bool = False
    wrapped: bool = False
    heading: bool = False
    link: bool = False
    region: int = 0
    main: bool = False


class TextBlock(NamedTuple):
    text: str
    link_density: float
    place: ElementContext


def extract_blocks(html: str) -> list[TextBlock]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Truncate numeric references to stay under Python's int parsing limit. Eight digits already exceed any code point.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[tuple[str, ElementContext]] = []
        self._after_break = False
        self._numbers = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_visible = not self._open[-1][1].unseen
        if is_visible and tag == "br":
            self._line_break()
        if tag in BLOCK_TAGS and (is_visible or self._open[-1][0] == "p"):
            self._end_block()
            self._close_to(self._depth({"p"}))
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, container_depth = map(self._depth, _IMPLIED_END_TAGS[tag])
            self._close_to(sibling_depth if sibling_depth > container_depth else 0)
        if tag not in VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                (
                    tag,
                    _derive_child_context(
                        self._open[-1][1], tag, dict(attrs), next(self._numbers)
                    ),
                )
            )

    def handle_endtag(self, tag: str) -> None:
        self._close_to(self._depth({tag}))
        if tag in BLOCK_TAGS and not self._open[-1][1].unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.unseen:
            self._pieces.append((data, context))
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment that the base class would emit as text."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _depth(self, tags: set[str]) -> int:
        """Return the stack depth of the innermost open element in ``tags``, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_to(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()

    def _end_block(self) -> None:
        fragments, self._pieces, self._after_break = self._pieces, [], False
        lengths = Counter()
        for data, context in fragments:
            lengths[context] += len(data.strip())
        if not lengths.total():
            return
        # Strip inline boilerplate, such as ads, from blocks that also contain content.
        content_contexts = [context for context in +lengths if not context.furniture]
        contexts = content_contexts or list(+lengths)
        text = "".join(
            data
            for data, context in fragments
            if not (content_contexts and context.furniture)
        )
        link_density = sum(
            lengths[context] for context in contexts if context.link
        ) / sum(map(lengths.get, contexts))
        self.blocks.append(TextBlock(" ".join(text.split()), link_density, contexts[0]))


def _derive_child_context(
    parent: ElementContext, tag: str, attrs: dict[str, str | None], element_index: int
) -> ElementContext:
    role = (attrs.get("role") or "").lower()
    style = (attrs.get("style") or "").lower().replace(" ", "")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    is_main = tag == "main" or role == "main" or attrs.get("itemprop") == "articleBody"
    is_article = is_main or "article" in (tag, role)
    names = (
        []
        if tag in _NAME_EXEMPT_TAGS
        else f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    )
    tokens = set(names) if is_article else _tokenize_names(names)
    boilerplate = (
        parent.furniture
        | (BOILERPLATE_TAGS & {tag})
        | (BOILERPLATE_ROLES & {role})
        | (BOILERPLATE_NAMES & tokens)
    )
    if not parent.article:
        boilerplate |= {"header"} & {tag, *tokens}
    is_wrapped = (
        is_article and bool(parent.furniture) and (is_main or boilerplate <= _WRAPPERS)
    )
    is_content = (
        parent.content or is_article or any(map(CONTENT_NAME_PATTERN.fullmatch, names))
    )
    # A marked article body belongs to the enclosing article's region.
    starts_region = (is_article and not (is_main and parent.article)) or (
        is_content and not parent.content
    )
    return ElementContext(
        unseen=parent.unseen or is_hidden or tag in HIDDEN_TAGS,
        furniture=frozenset() if is_wrapped or is_main else boilerplate,
        content=is_content,
        article=parent.article or is_article,
        wrapped=parent.wrapped or (is_wrapped and not is_main),
        heading=tag in HEADING_TAGS or (parent.heading and tag not in BLOCK_TAGS),
        link=parent.link or (tag == "a" and "href" in attrs),
        region=element_index if starts_region else parent.region,
        main=is_main if starts_region else parent.main,
    )


def _tokenize_names(names: list[str]) -> set[str]:
    non_modifier_names = (
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    return {
        word.lower()
        for name in non_modifier_names
        for word in _NAME_WORD_PATTERN.findall(name)
    }
