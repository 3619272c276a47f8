"""Parse HTML into a flat list of text blocks and extract shallow features for boilerplate classification."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

# Matches a tag's attributes, where quoted values may contain ">". None of these patterns backtrack.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea|noscript|iframe|noframes)(?![^\s/>]){_ATTRIBUTES_PATTERN}"
    r"(?:(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by structural role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr html legend li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Keywords in tag names, classes, ids and roles that commonly identify page regions.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_HEADER_WORDS = frozenset("header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer form gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing side sidebar signup skip social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Keywords that only describe position or layout. Any other extra word makes a boilerplate name ambiguous.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container inner item left links list page panel primary right secondary section site "
    "top wrap wrapper".split()
)
_KNOWN_WORDS = _CONTENT_WORDS | _HEADER_WORDS | _BOILERPLATE_WORDS | _LAYOUT_WORDS
# Classes with these prefixes describe the page's features or topic rather than the element's role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# The word-count ratio a non-content region needs to be treated as main content, and a baseline for unmarked words.
_CLEAR_LEAD, _SHORTEST_STORY = 4, 5


class Role(IntEnum):
    """An element's role, inferred from its markup. Ambiguous names such as ``binary-search`` are ``DOUBTFUL``."""

    UNKNOWN = 0
    CONTENT = 1
    DOUBTFUL = 2
    HEADER = 3
    FURNITURE = 4
    UNREAD = 5


@dataclass(eq=False, slots=True)
class _NonContentRegion:
    """An element marked as non-content, with a reference to its nearest non-content ancestor."""

    role: Role
    around: _NonContentRegion | None


class _Element(NamedTuple):
    """An open element and the context that its text inherits from it and its ancestors."""

    tag: str
    role: Role
    role_from: str
    part: _NonContentRegion | None
    content_rank: int
    container: int
    in_link: bool
    text_tag: str


@dataclass(slots=True)
class Block:
    """A text block. ``content_rank`` is 2 inside ``<article>``, 1 inside any other content element, and 0 otherwise."""

    text: str
    n_words: int
    link_density: float
    role: Role
    content_rank: int
    container: int
    tag: str
    part: _NonContentRegion | None


FEATURES = (
    "n_words",
    "link_density",
    "previous_n_words",
    "previous_link_density",
    "next_n_words",
    "next_link_density",
    "role",
    "content_rank",
    "below_best_content_rank",
    "heading_level",
    "is_text_element",
    "container_weight",
    "shares_container_with_title",
)


def split_blocks(page: str) -> list[Block]:
    """Split a page's visible text at block-level tags, decoding character references and collapsing whitespace.

    A single ``<br>`` becomes a space, and two in a row end a block. Tolerates malformed HTML and runs in linear time.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP_RE.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    _unmark_content_wrappers(parser.blocks)
    return parser.blocks


def _unmark_content_wrappers(blocks: list[Block]) -> None:
    """Clear non-content roles from elements that wrap the main content, such as misnamed or unclosed elements.

    The main content is in the region with the most non-link words after an ``<h1>``. Without such a heading, the
    region with the most non-link words is chosen only if it has several times as many as all unmarked text.
    """
    word_counts, words_after_h1 = Counter(), {}
    for block in blocks:
        non_link_words = block.n_words * (1 - block.link_density)
        word_counts[block.part] += non_link_words
        if block.tag == "h1" and non_link_words:
            in_content_header = (
                block.part and block.part.role == Role.HEADER and block.content_rank
            )
            words_after_h1.setdefault(
                block.part.around if in_content_header else block.part, 0
            )
        elif block.part in words_after_h1:
            words_after_h1[block.part] += non_link_words
    scores = {
        region: weight
        for region, weight in words_after_h1.items()
        if weight and not (region and region.role == Role.HEADER)
    }
    if scores:
        scores.setdefault(None, word_counts[None] / _CLEAR_LEAD)
    else:
        scores = {
            None: _CLEAR_LEAD * (word_counts.pop(None, 0) + _SHORTEST_STORY),
            **word_counts,
        }
    region, roles = max(scores, key=scores.get), {}
    while region:
        roles[region], region = Role.UNKNOWN, region.around
    for block in blocks if roles else ():
        unresolved, region = [], block.part
        while region and region not in roles:
            unresolved.append(region)
            region = region.around
        for region in reversed(unresolved):
            roles[region] = max(region.role, roles.get(region.around, Role.UNKNOWN))
        block.role = max(
            roles.get(block.part, Role.UNKNOWN), Role(block.content_rank > 0)
        )


def extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return the ``FEATURES`` values for each block of a page.

    A container's weight is its non-link word count, normalised by the maximum across containers. Header and
    boilerplate blocks are not counted, and unambiguous boilerplate (``Role.FURNITURE``) gets a weight of -1.
    """
    candidate_blocks = [block for block in blocks if block.role <= Role.DOUBTFUL]
    best_rank = max((block.content_rank for block in candidate_blocks), default=0)
    title_container = next(
        (
            block.container
            for block in candidate_blocks
            if block.tag == "h1" and block.link_density < 1
        ),
        None,
    )
    weights = Counter()
    for block in candidate_blocks:
        weights[block.container] += block.n_words * (1 - block.link_density)
    max_weight = max([1, *weights.values()])
    padded_stats = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            block.role,
            block.content_rank,
            block.content_rank < best_rank,
            int(block.tag[1]) if block.tag in _HEADING_TAGS else 7,
            block.tag in _TEXT_BLOCK_TAGS,
            (
                weights[block.container] / max_weight
                if block.role != Role.FURNITURE
                else -1
            ),
            block.container == title_container,
        )
        for index, block in enumerate(blocks)
    ]


@lru_cache(maxsize=4096)
def _infer_role_from_names(tag: str, names: str) -> Role:
    tokenised_names = [
        [token.lower() for token in _NAME_TOKEN_RE.findall(name)]
        for name in names.split()
    ]
    token_sets = [
        {tag},
        *(
            set(tokens)
            for tokens in tokenised_names
            if tokens and tokens[0] not in _MODIFIER_WORDS
        ),
    ]
    words = set().union(*token_sets)
    if tag in ("html", "body"):
        return Role.UNKNOWN
    if tag != "main" and words & _BOILERPLATE_WORDS:
        is_unambiguous = any(
            tokens & _BOILERPLATE_WORDS and tokens <= _KNOWN_WORDS
            for tokens in token_sets
        )
        return Role.FURNITURE if is_unambiguous else Role.DOUBTFUL
    return (
        Role.HEADER
        if words & _HEADER_WORDS
        else Role.CONTENT if words & _CONTENT_WORDS else Role.UNKNOWN
    )


def _infer_element_role(tag: str, attributes: str) -> Role:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    if (
        tag in _SKIPPED_TAGS
        or ("hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", "")))
        and tag != "body"
    ):
        return Role.UNREAD
    return _infer_role_from_names(
        tag,
        " ".join(values[name] for name in ("class", "id", "role") if name in values),
    )


class _BlockParser:
    """Maintains the stack of open elements and accumulates page text into blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", Role.UNKNOWN, "", None, 0, 0, False, "")]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._n_containers = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if self._open[-1].role != Role.UNREAD:
            text = (
                html.unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append((text, self._open[-1]))
            self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            self.close("p")
            if tag in _IMPLICIT_CLOSE_RULES.get(self._open[-1].text_tag, ()):
                self.close(self._open[-1].text_tag)
        if tag not in _VOID_TAGS and attributes[-2:] not in ("/", " /", '"/', "'/"):
            self._open.append(self._child(tag, _infer_element_role(tag, attributes)))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join([text for text, _ in fragments]).split():
            fragment_sizes = [
                (size, element)
                for text, element in fragments
                if (size := len(text.strip()))
            ]
            link_density = sum(
                size for size, element in fragment_sizes if element.in_link
            ) / sum(size for size, _ in fragment_sizes)
            source = min(
                (element for _, element in fragment_sizes),
                key=lambda element: element.role,
            )
            context = (
                source.role,
                source.content_rank,
                source.container,
                source.text_tag,
                source.part,
            )
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, *context)
            )

    def _line_break(self) -> None:
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True

    def _child(self, tag: str, own_role: Role) -> _Element:
        parent = self._open[-1]
        # Any ancestor of <main>, or a <form> around an <article>, is just a wrapper, so its role is not inherited.
        resets_role = parent.role != Role.UNREAD and (
            tag == "main" or tag == "article" and parent.role_from == "form"
        )
        role, role_from = (
            (own_role, tag)
            if own_role > parent.role or resets_role
            else (parent.role, parent.role_from)
        )
        parent_region = None if resets_role else parent.part
        self._n_containers += tag in _CONTAINER_TAGS
        return _Element(
            tag,
            role,
            tag if own_role == role and role_from == "form" else role_from,
            (
                _NonContentRegion(own_role, parent_region)
                if own_role > Role.CONTENT
                else parent_region
            ),
            max(
                parent.content_rank,
                2 if tag == "article" else int(own_role == Role.CONTENT),
            ),
            self._n_containers if tag in _CONTAINER_TAGS else parent.container,
            parent.in_link or tag == "a",
            tag if tag in _BLOCK_TAGS else parent.text_tag,
        )
