"""Parse a page's containers and text, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by their role in a page.
_CONTAINER_TAGS = frozenset("article center div form main section table td".split())
_LIST_TAGS = frozenset("dl ol ul".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg template".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _LIST_TAGS
    | _BOILERPLATE_TAGS - {"button", "select", "svg", "template"}
) | frozenset(
    "address blockquote br caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " hgroup hr legend li p pre summary tbody tfoot th thead tr".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, IDs and roles that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header"
    " masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup"
    " promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Combined with one of these keywords, "sidebar" may describe the layout of the whole page.
_LAYOUT_WORDS = frozenset(
    "container content layout main page site wrap wrapper".split()
)

# Class names that describe a page's state or topic rather than the element's role.
_MODIFIER_CLASS = re.compile(
    r"(?:has|is|no|with|without|tag|category|author)[-_]|.+[-_](?:open|closed|enabled|disabled)$"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_GENERATED_ID = re.compile(r"(?<![a-z])[0-9a-f]*\d[0-9a-f]*(?![a-z])|\d+")

_MAX_PATH_DEPTH = 8
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.8

# Fraction of a container's weight propagated to its parent, which favours the innermost container.
_DECAY = 0.6

# An element's context: outside boilerplate, only inside possible page wrappers, or inside other
# boilerplate.
_OPEN, _FRAMED, _COVERED = range(3)


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    steps: tuple[str, ...]
    furniture: bool = False
    suspect: bool = False
    cover: int = _OPEN
    promise: float = 1.0
    holds_article: bool = False
    in_article: bool = False
    weight: float = 0.0
    chars: int = 0
    headline_chars: int = 0
    link_chars: int = 0
    links: int = 0
    chosen: bool = False


class Page:
    """A parsed HTML page.

    A container's path lists the tags and classes of its ancestor containers, followed by its own.
    Numbers are replaced with wildcards so that the path is stable across pages sharing a template.
    """

    def __init__(self, html: str):
        self._open = [_Element("body", None, ("body",))]
        self._open_tags: Counter[str] = Counter()
        self._elements = list(self._open)
        self._pieces: list[tuple[_Element | None, str]] = []
        self._read(html)
        self._look_through_frames()
        self._weigh()

    def best_path(self) -> str | None:
        """Return the path of the most article-like container, or None if there is no text."""
        scores: Counter[tuple[str, ...]] = Counter()
        for element in self._containers():
            if element.weight:
                scores[element.steps] += element.weight * element.promise
        return ">".join(max(scores, key=scores.get)) if scores else None

    def filled_paths(self) -> set[str]:
        """Return the paths of all containers with non-boilerplate text."""
        return {
            ">".join(element.steps) for element in self._containers() if element.chars
        }

    def extract(self, paths: Sequence[str] = ()) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first path with text, or else for :meth:`best_path`."""
        non_empty_paths = self.filled_paths()
        for path in paths:
            if path in non_empty_paths and (text := self._text_under(path)):
                return text, path
        path = self.best_path()
        return self._text_under(path), path

    def _text_under(self, path: str | None) -> str:
        for element in self._containers():
            element.chosen = ">".join(element.steps) == path
        for element in self._elements[1:]:
            is_root = element.chosen and element.tag in _CONTAINER_TAGS
            element.chosen = not element.furniture and (
                is_root or element.parent.chosen
            )
        fragments = (
            _unescape_html(text)
            for element, text in self._pieces
            if not element or element.chosen
        )
        return " ".join("".join(fragments).split())

    def _containers(self) -> list[_Element]:
        root, *descendants = self._elements
        return [
            root,
            *(
                element
                for element in descendants
                if element.tag in _CONTAINER_TAGS and not element.furniture
            ),
        ]

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._pieces.append((None, " "))
            if closing:
                self._end(tag)
            elif tag in _HIDDEN_TAG_END_PATTERNS:
                if not attributes.endswith("/"):
                    position = (
                        _HIDDEN_TAG_END_PATTERNS[tag].search(html, position).end()
                    )
            elif tag not in _NO_CONTENT_TAGS and (
                tag in _BLOCK_TAGS or not attributes.endswith("/")
            ):
                self._start(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        self._pieces.append((element, text))
        element.chars += len(text.strip())
        element.weight = element.chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].tag)
        elif tag == "a":
            self._end("a")
        parent = self._open[-1]
        element = _Element(tag, parent, parent.steps, tag in _BOILERPLATE_TAGS)
        if tag == "form":
            element.suspect, element.cover = True, _FRAMED
        names = (
            _classify_element(element, attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else []
        )
        element.cover = (
            _COVERED if element.furniture else max(element.cover, parent.cover)
        )
        if tag in _CONTAINER_TAGS:
            element.steps = (
                *parent.steps[1 - _MAX_PATH_DEPTH :],
                ".".join([tag, *names]),
            )
        if tag in ("article", "main"):
            element.promise = 2.0
        element.in_article = parent.in_article or tag == "article"
        self._open.append(element)
        self._open_tags[tag] += 1
        self._elements.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline tags don't close blocks."""
        while self._open_tags.get(tag) and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _look_through_frames(self) -> None:
        """Preserve the article when the page is wrapped in a form or a sidebar layout.

        The wrapper must contain most of the text and all containers with article-like names.
        """
        chars_by_context: Counter[int] = Counter()
        candidates = []
        for element in self._elements:
            chars_by_context[element.cover] += element.chars
            if (
                element.promise > 1
                and element.tag in _CONTAINER_TAGS
                and not element.suspect
            ):
                candidates.append(element)
        if chars_by_context[_FRAMED] > 2 * chars_by_context[_OPEN] and all(
            candidate.cover != _OPEN for candidate in candidates
        ):
            for element in candidates:
                element.holds_article |= element.cover == _FRAMED

    def _weigh(self) -> None:
        """Aggregate text weights bottom-up, then propagate the boilerplate flag to descendants.

        Forms and elements with boilerplate keywords count as boilerplate unless they wrap the
        article or its headline. Lists and containers with high link density count as menus. A
        headline boosts the score of its article, or else the innermost container with enough text.
        """
        for element in reversed(self._elements[1:]):
            tag, parent = element.tag, element.parent
            if tag == "h1":
                element.headline_chars = element.chars
            elif tag == "a":
                element.links, element.link_chars = 1, element.chars
                element.weight /= 10
            elif tag == "article":
                element.weight = max(element.weight, element.chars - element.link_chars)
            has_headline = element.headline_chars > 0
            element.holds_article |= (
                tag == "main" or has_headline and element.in_article
            )
            if tag == "header" and element.holds_article:
                element.furniture = False
            can_boost = (
                tag == "article" or tag in _CONTAINER_TAGS and not element.in_article
            )
            if (
                has_headline
                and can_boost
                and element.chars > 2 * element.headline_chars
            ):
                element.promise, element.headline_chars = 2 * element.promise, 0
            is_menu = (
                element.links >= _MENU_LINKS
                and element.link_chars > _MENU_LINK_SHARE * element.chars
                and (tag in _LIST_TAGS or tag in _CONTAINER_TAGS)
            )
            element.furniture |= (
                element.suspect or is_menu
            ) and not element.holds_article
            if not element.furniture:
                parent.weight += element.weight * (
                    _DECAY if tag in _CONTAINER_TAGS else 1
                )
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.headline_chars += element.headline_chars
                parent.holds_article |= element.holds_article
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture


def _unescape_html(text: str) -> str:
    """Decode character references, truncating very long numeric ones that Python would reject."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _classify_element(element: _Element, attributes: str) -> list[str]:
    """Classify the element in place from its attributes and return its normalized classes or ID."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not _MODIFIER_CLASS.match(name)
    ]
    labels = [*classes, *(values.get(name, "") for name in ("id", "role", "itemprop"))]
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_GENERATED_ID.sub(" ", " ".join(labels)))
    }
    if boilerplate_words := words & _BOILERPLATE_WORDS:
        is_layout = boilerplate_words == {"sidebar"} and not _LAYOUT_WORDS.isdisjoint(
            words
        )
        element.suspect, element.cover = True, _FRAMED if is_layout else _COVERED
    element.furniture |= (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    if values.get("role") == "main" or values.get("itemprop") == "articleBody":
        element.promise, element.holds_article = 2.0, True
    elif not _ARTICLE_WORDS.isdisjoint(words):
        element.promise = 1.1
    return sorted(
        {
            _GENERATED_ID.sub("*", name.lower())
            for name in classes or values.get("id", "").split()
        }
    )
