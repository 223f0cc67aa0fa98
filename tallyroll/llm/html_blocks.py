"""Parse a page's HTML into text blocks, each linked to its enclosing element. Any input string is accepted."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?![\w-])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong
    sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
# Start tags that implicitly close each open element. A paragraph is closed by any block element.
IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
    "option": ("option",),
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), ("td", "th", "tr"))
WIDGET_TAGS = frozenset(
    "audio button canvas input label object select svg template video".split()
)

# Tags, ARIA roles and class or id words that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = WIDGET_TAGS | frozenset(
    "aside dialog footer form header menu nav".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup related replies share sidebar social subscribe toolbar
    widget""".split()
)
# Classes with these prefixes describe an element's topic or context, such as "tag-social" or "has-sidebar".
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

MAIN, ARTICLE, HEADER, FURNITURE, HIDDEN = (
    "main",
    "article",
    "header",
    "furniture",
    "hidden",
)


class Element(NamedTuple):
    """An element. `parent` indexes an earlier one, `label` is its tag and classes, `role` is inferred from markup."""

    parent: int
    tag: str
    label: str
    role: str | None


class TextBlock(NamedTuple):
    """A block of `text` inside the element at index `element`, with its link count and link text length."""

    text: str
    element: int
    links: int
    link_chars: int


class PageLayout(NamedTuple):
    """A page's elements in document order (starting with a synthetic root), its text blocks and its title."""

    elements: list[Element]
    blocks: list[TextBlock]
    title: str


def parse_layout(html: str) -> PageLayout:
    """Parse HTML, skipping comments, scripts and styles, decoding character references and collapsing whitespace."""
    elements, blocks, title = [Element(0, "", "", None)], [], ""
    stack, open_counts = [0], {}
    parts, links, link_chars, in_link = [], 0, 0, False

    def flush_block() -> None:
        nonlocal links, link_chars
        if text := " ".join("".join(parts).split()):
            blocks.append(TextBlock(text, stack[-1], links, link_chars))
        parts.clear()
        links = link_chars = 0

    def close_element() -> str:
        closed_tag = elements[stack.pop()].tag
        open_counts[closed_tag] -= 1
        return closed_tag

    position = 0
    for markup in (*MARKUP_PATTERN.finditer(html), None):
        if text := html[position : markup.start() if markup else None]:
            parts.append(unescape(text))
            link_chars += len(parts[-1].strip()) if in_link else 0
        if not markup:
            break
        position, tag, is_end_tag = (
            markup.end(),
            (markup["tag"] or "").lower(),
            bool(markup["end"]),
        )
        if tag == "a":
            in_link = not is_end_tag and "href" in markup["attributes"].lower()
            links += in_link
        elif tag == "br":
            parts.append(" ")
        elif not tag:
            if not title and (markup["raw"] or "").lower() == "title":
                title = " ".join(
                    unescape(markup[0].partition(">")[2].rpartition("<")[0]).split()
                )
        elif (
            tag not in INLINE_TAGS
            or open_counts.get(tag)
            or tag != "img"
            and _is_hidden_or_ad(markup["attributes"])
        ):
            flush_block()
            if is_end_tag:
                while open_counts.get(tag) and close_element() != tag:
                    pass
                in_link = False
                continue
            while _is_implicitly_closed(elements[stack[-1]].tag, tag):
                close_element()
            if tag not in VOID_TAGS and not markup["attributes"].endswith("/"):
                elements.append(_build_element(stack[-1], tag, markup["attributes"]))
                stack.append(len(elements) - 1)
                open_counts[tag] = open_counts.get(tag, 0) + 1
    flush_block()
    return PageLayout(elements, blocks, title)


def _is_implicitly_closed(open_tag: str, next_tag: str) -> bool:
    return (
        next_tag not in WIDGET_TAGS
        if open_tag == "p"
        else next_tag in IMPLICITLY_CLOSED_BY.get(open_tag, ())
    )


def _is_hidden_or_ad(raw_attributes: str) -> bool:
    """Return whether an inline element is hidden or an ad, and therefore not part of the surrounding text."""
    attributes = _parse_attributes(raw_attributes)
    return bool(attributes) and (
        _is_hidden(attributes)
        or not ADVERT_NAMES.isdisjoint(_extract_class_and_id_words(attributes))
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def _extract_class_and_id_words(attributes: dict[str, str]) -> list[str]:
    """Return the lowercased words in an element's classes and id that may indicate its role."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return [
        part.lower()
        for part in NAME_PART_PATTERN.findall(DESCRIPTIVE_CLASS_PATTERN.sub("", names))
    ]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _build_element(parent: int, tag: str, raw_attributes: str) -> Element:
    attributes = _parse_attributes(raw_attributes)
    classes = attributes.get("class", "")
    aria_role = attributes.get("role", "").lower()
    hints = (
        BOILERPLATE_NAMES.intersection(_extract_class_and_id_words(attributes))
        if attributes and tag not in ("html", "body")
        else ()
    )
    if _is_hidden(attributes):
        inferred_role = HIDDEN
    elif MAIN in (tag, aria_role):
        inferred_role = MAIN
    elif aria_role in BOILERPLATE_ROLES or any(hint != HEADER for hint in hints):
        inferred_role = FURNITURE
    elif ARTICLE in (tag, aria_role):
        inferred_role = ARTICLE
    else:
        inferred_role = (
            HEADER
            if hints or tag == HEADER
            else FURNITURE if tag in BOILERPLATE_TAGS else None
        )
    return Element(parent, tag, f"{tag} {classes}".rstrip(), inferred_role)
