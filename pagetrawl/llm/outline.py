"""Lenient, linear-time parsing of an HTML page into DOM branches and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Branch roles inferred from the page's markup. "Furniture" means boilerplate.
FURNITURE = "furniture"
UNMARKED = "unmarked"
ARTICLE = "article"


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav search")
_CONTAINER_TAGS = _BOILERPLATE_TAGS | _word_set(
    "article body center details div dl fieldset main ol section table td th ul"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _word_set(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p pre "
    "summary tbody tfoot thead tr"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is not markup, and inline elements whose content is not prose.
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IGNORED_TAGS = _word_set(
    "audio button canvas datalist label object select svg template video"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords matched against class names, ids and roles. Layout words indicate boilerplate unless
# the same label also contains a content word.
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright footer masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing social sponsor sponsored subscribe widget"
)
_LAYOUT_WORDS = _word_set("aside header side sidebar")
_CONTENT_WORDS = _word_set("article content entry post story")
_MODIFIER_WORDS = _word_set("category has no tag with without")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
DIGITS = re.compile("[0-9]+")


@dataclass(eq=False)
class Branch:
    """A container element that owns the text of its paragraphs, headings and list items."""

    signature: str
    parent: "Branch | None" = None
    region: str | None = None
    is_furniture: bool = False
    is_labelled: bool = False
    has_title: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    # Child element signatures in order, with consecutive duplicates collapsed.
    style: list[str] = field(default_factory=list)
    role: str = UNMARKED
    path: int = 0

    @property
    def node(self) -> int:
        """The id of this branch's node in the site style tree."""
        return fingerprint(self.role, self.path)


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a signed long."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def extract_text_blocks(html: str, site: str) -> list[tuple[Branch, str]]:
    """Return the visible text blocks in document order as ``(branch, text)`` pairs."""
    parser = _OutlineParser()
    for text, tag, attributes in _tokenize_html(html):
        if text:
            parser.add_text(text)
        if attributes is None:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.end_block()
    _assign_paths(parser.branches, site)
    _propagate_boilerplate(parser.branches)
    _assign_roles([branch for branch in parser.branches if branch.n_chars])
    return parser.blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(preceding text, tag name, attributes)`` for each tag.

    Only start tags have attributes. Comments have an empty tag name.
    """
    pos = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
    while match := _MARKUP.search(html, pos):
        is_end_tag, tag, attributes = match.groups("")
        text = html[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if tag in _RAW_TEXT_TAGS and not is_end_tag and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        yield text, tag, (
            None if is_end_tag or not tag or tag in _RAW_TEXT_TAGS else attributes
        )
    yield html[pos:], "", None


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's labels (id, role and class names) and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("id", "role", "class")).split()
    return labels, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


def _is_boilerplate_label(label: str) -> bool:
    words = {word.lower() for word in _NAME_WORD.findall(label)}
    is_layout = words & _LAYOUT_WORDS and not words & _CONTENT_WORDS
    return bool(is_layout or words & _BOILERPLATE_WORDS) and not words & _MODIFIER_WORDS


class _OutlineParser:
    """Tracks the stack of open elements, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        self.branches = [Branch("")]
        self.blocks: list[tuple[Branch, str]] = []
        self._open: list[tuple[str, Branch, bool]] = [("", self.branches[0], False)]
        self._n_open: dict[str, int] = {}
        self._parts: list[str] = []
        self._in_link = False

    def add_text(self, text: str) -> None:
        _, branch, is_ignored = self._open[-1]
        if not is_ignored:
            self._parts.append(unescape(text))
            branch.n_link_chars += self._in_link and len(text.strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            branch = self._open[-1][1]
            branch.n_chars += len(text)
            self.blocks.append((branch, text))
        self._parts.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        labels, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                current_tag := self._open[-1][0]
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, self._branch_for(tag, labels), is_hidden)
        elif is_hidden or tag in _IGNORED_TAGS or self._n_open.get(tag):
            if not attributes.endswith("/"):
                self._push(tag, self._open[-1][1], True)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _CONTAINER_TAGS:
            self._in_link = False
        if self._n_open.get(tag):
            while self._pop() != tag:
                pass

    def _push(self, tag: str, branch: Branch, is_ignored: bool) -> None:
        self._open.append((tag, branch, is_ignored or self._open[-1][2]))
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._n_open[tag] -= 1
        return tag

    def _branch_for(self, tag: str, labels: list[str]) -> Branch:
        """Return a new branch for a container or boilerplate element, otherwise the current one."""
        parent = self._open[-1][1]
        signature = f"{tag} {DIGITS.sub('', ' '.join(labels))}" if labels else tag
        if parent.style[-1:] != [signature]:
            parent.style.append(signature)
        parent.has_title |= tag == "h1"
        has_boilerplate_label = tag not in ("body", "main") and any(
            map(_is_boilerplate_label, labels)
        )
        # Inside an <article>, a <header> holds the title and a nested <article> is a user comment.
        is_nested = parent.region == "article" and tag in ("header", "article")
        is_boilerplate = has_boilerplate_label or (
            tag == "article" if is_nested else tag in _BOILERPLATE_TAGS
        )
        if not is_boilerplate and tag not in _CONTAINER_TAGS:
            return parent
        region = tag if tag in ("article", "main") else parent.region
        self.branches.append(
            Branch(signature, parent, region, is_boilerplate, bool(labels))
        )
        return self.branches[-1]


def _assign_paths(branches: list[Branch], site: str) -> None:
    """Assign each branch a DOM path hash that identifies its site, layout and position.

    Siblings with the same signature are distinguished by their count and order.
    """
    root, *descendants = branches
    root.path = fingerprint(site)
    sibling_counts = Counter(
        (branch.parent, branch.signature) for branch in descendants
    )
    seen = Counter()
    for branch in descendants:
        key = branch.parent, branch.signature
        seen[key] += 1
        path_segment = f"{branch.signature} {seen[key]}/{sibling_counts[key]}"
        branch.path = fingerprint(path_segment, branch.parent.path)


def _propagate_boilerplate(branches: list[Branch]) -> None:
    """Clear the boilerplate flag on the main content's ancestors, then propagate it down the tree.

    Those ancestors can be flagged by mistake when an end tag is missing, or when the whole page
    is wrapped in a form or in an element named after a sidebar.
    """
    total_chars = sum(branch.n_chars for branch in branches)

    def is_main_candidate(branch: Branch) -> bool:
        has_most_text = "p" in branch.style and 2 * branch.n_chars > total_chars
        return branch.has_title and (branch.region == "article" or has_most_text)

    main_branch = next((branch for branch in branches if branch.region == "main"), None)
    best_candidate = max(
        filter(is_main_candidate, branches),
        key=lambda branch: branch.n_chars,
        default=None,
    )
    ancestor = main_branch or best_candidate
    while ancestor and (ancestor := ancestor.parent):
        ancestor.is_furniture = False
    for branch in branches[1:]:
        branch.is_furniture |= branch.parent.is_furniture


def _assign_roles(branches: list[Branch]) -> None:
    """Classify branches as article (if marked up as one) or boilerplate, including link lists."""
    candidates = [branch for branch in branches if not branch.is_furniture]
    region = _find_main_region(candidates)
    region_chars = sum(
        branch.n_chars for branch in candidates if branch.region == region
    )
    for branch in branches:
        in_region = branch.region == region
        is_body_text = not branch.is_labelled or 2 * branch.n_chars > region_chars
        if branch.is_furniture or (region and not in_region and not branch.has_title):
            branch.role = FURNITURE
        elif region == "article" and in_region and is_body_text:
            branch.role = ARTICLE
        elif 2 * branch.n_link_chars > branch.n_chars:
            branch.role = FURNITURE


def _find_main_region(branches: list[Branch]) -> str | None:
    """Return ``article`` or ``main`` if that region has a title or over 25% of non-link text."""
    non_link_chars = {
        branch: branch.n_chars - branch.n_link_chars for branch in branches
    }
    for region in ("article", "main"):
        region_branches = [branch for branch in branches if branch.region == region]
        is_large = 4 * sum(map(non_link_chars.get, region_branches)) > sum(
            non_link_chars.values()
        )
        if region_branches and (
            is_large or any(branch.has_title for branch in region_branches)
        ):
            return region
    return None
