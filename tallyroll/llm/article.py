"""Extract a page's article blocks using its markup and the text repeated across its host's pages."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyroll.llm.html_blocks import ARTICLE, FURNITURE, HEADER, MAIN, PageLayout
from tallyroll.llm.suffix_array import MAX_WEIGHT
from tallyroll.llm.words import RaggedArray, lengths_to_offsets

PHRASE_END_PATTERN = re.compile(r"[.!?:;|·] ")
TITLE_SEPARATOR_PATTERN = re.compile(r" [-–—|·:»]+ ")
# Matches a class such as "part2" or "text-block-2".
NUMBERED_CLASS_PATTERN = re.compile(r"(.*[a-z]{4}[-_]?)([0-9]{1,9})", re.IGNORECASE)
# Weight, in words, of the markup between two blocks (an end tag and a start tag with its class).
MARKUP_WEIGHT = 3
# Tags that structure article text, as opposed to layout containers.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A container whose first block is exactly one of these captions is boilerplate, regardless of its markup.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"""[\W\d]*(?: advert(?:isement)?s? | sponsored(?:\ \w+)? | (?:reader\ )?comments? | replies | responses
                 | leave\ a\ (?:comment|reply) | related(?:\ (?:articles|posts|stories))? | share\ this(?:\ \w+)?
    )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
# After one of these headings, text whose markup differs from the article's is the comment section.
COMMENTS_CAPTION_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|responses)[\W\d]*", re.IGNORECASE
)
BYLINE_TAGS = frozenset("div dt li".split())
# Maximum length of a caption or byline.
MAX_LABEL_CHARS = 60
# Weight of repeated text and bylined posts when locating the article. They matter only if there is little other text.
REPEATED_WEIGHT = 0.05
# The article is at the first DOM path after the headline with at least this fraction of the top path's text weight.
SUBSTANTIAL_TEXT_RATIO = 0.25
# Articles quote and copy one another, so text within the prose is boilerplate only if it appears on this fraction of
# the host's pages. Inside a declared article, it must also appear on at least this many pages.
EVERYWHERE, EVERYWHERE_PAGES = 0.9, 5
# Repeated text that exceeds this length and makes up most of an article is a duplicate article, not a notice.
NOTICE_CHARS = 1000


class Passage(NamedTuple):
    """A text block outside the elements marked up as boilerplate.

    `slot` identifies its DOM path of tags and classes across pages, so it ignores numeric suffixes. `place` identifies
    the path within the page and ignores a paragraph's class. For `place`, `part2` continues `part1`, but `c1` and `c2`
    are different containers unless they are inside an article or are siblings of the headline.

    `container` is the element range of the enclosing layout container, and `division` is its tag and classes.
    `region` is the index of the enclosing declared article or main element, or 0. `is_title` is true if the text is
    most of the page title or its first segment.
    """

    text: str
    tag: str
    element: int
    slot: int
    place: int
    container: range
    division: str
    region: int
    in_article: bool
    links: int
    own_chars: int
    is_title: bool

    @property
    def is_link(self) -> bool:
        return 2 * self.own_chars < len(self.text)

    @property
    def is_byline(self) -> bool:
        return (
            self.tag in BYLINE_TAGS
            and len(self.text) <= MAX_LABEL_CHARS
            or self.is_link
        )


def extract_passages(layout: PageLayout) -> list[Passage]:
    """Return the blocks not marked up as boilerplate. Article wrappers are kept regardless of their names."""
    elements, blocks, title = layout
    chars = [0] * len(elements)
    ends = list(range(1, len(elements) + 1))
    first_blocks = [len(blocks)] * len(elements)
    has_headline = [element.tag == "h1" for element in elements]
    for block_idx, block in enumerate(blocks):
        has_headline[block.element] |= elements[
            block.element
        ].tag in HEADING_TAGS and _is_title(block.text, title)
        chars[block.element] += len(block.text)
        first_blocks[block.element] = min(first_blocks[block.element], block_idx)
    content_chars = list(chars)
    headline_parents = {element.parent for element in compress(elements, has_headline)}
    for i in range(len(elements) - 1, 0, -1):
        parent, _, _, role = elements[i]
        chars[parent], ends[parent] = chars[parent] + chars[i], max(
            ends[parent], ends[i]
        )
        has_headline[parent], first_blocks[parent] = has_headline[
            parent
        ] or has_headline[i], min(first_blocks[parent], first_blocks[i])
        content_chars[parent] += (
            content_chars[i] if has_headline[i] or role != FURNITURE else 0
        )

    is_wrapper = _flag_article_wrappers(layout, has_headline, content_chars)
    captioned = {
        i
        for i in _find_captioned_boilerplate(layout, first_blocks, chars)
        if not has_headline[i]
    }
    contexts = {0: (0, 0, range(len(elements)), "", 0, False)}
    paths = {0: 0}
    sibling_paths = {}
    for i, (parent, tag, label, role) in enumerate(elements):
        if i and parent in contexts:
            slot, _, container, division, region, in_article = contexts[parent]
            # A nested article is a comment, while a header inside an article holds its headline.
            is_content = {
                None: True,
                ARTICLE: not in_article,
                HEADER: region and has_headline[i],
            }
            if is_wrapper[i] or is_content.get(role) and i not in captioned:
                starts_article = ARTICLE in (tag, role)
                base_label = label.rstrip("0123456789 ")
                segment = (
                    base_label if in_article or parent in headline_parents else label
                )
                path = sibling_paths.get(
                    (parent, _get_previous_label(label))
                ) or xxh3_64_intdigest(segment, paths[parent])
                paths[i] = sibling_paths[parent, label] = path
                contexts[i] = (
                    xxh3_64_intdigest(base_label, slot),
                    xxh3_64_intdigest(
                        tag if tag in PROSE_TAGS else base_label, paths[parent]
                    ),
                    *(
                        (container, division)
                        if tag in PROSE_TAGS
                        else (range(i, ends[i]), label)
                    ),
                    i if starts_article or role == MAIN and not in_article else region,
                    in_article or starts_article,
                )
    return [
        Passage(
            text,
            elements[i].tag,
            i,
            *contexts[i],
            links,
            max(len(text) - link_chars, 0),
            _is_title(text, title),
        )
        for text, i, links, link_chars in blocks
        if i in contexts
    ]


def tokenize_passages(page: Sequence[Passage]) -> RaggedArray:
    """Tokenize each passage into one markup token and one token per phrase, weighted by its word count."""
    tokens, lengths = [], []
    for passage in page:
        phrases = PHRASE_END_PATTERN.split(passage.text)
        tokens.append(passage.slot & ~MAX_WEIGHT | MARKUP_WEIGHT)
        tokens += [
            xxh3_64_intdigest(part) & ~MAX_WEIGHT | min(part.count(" ") + 1, MAX_WEIGHT)
            for part in phrases
        ]
        lengths.append(1 + len(phrases))
    return RaggedArray(np.array(tokens, np.uint64), lengths_to_offsets(lengths))


def select_article_passages(
    page: Sequence[Passage], repeat_counts: Sequence[int], num_host_pages: int
) -> list[Passage]:
    """Select the article's passages. `repeat_counts` is the number of host pages sharing each passage, or 0."""
    card_paths = _find_comment_and_teaser_paths(page)
    weights = [
        passage.own_chars
        * (REPEATED_WEIGHT if repeat_count or passage.place in card_paths else 1)
        for passage, repeat_count in zip(page, repeat_counts)
    ]
    unique = [i for i in range(len(page)) if not repeat_counts[i]]
    titles = [i for i in unique if page[i].is_title]
    longest_title = max((page[i].text for i in titles), key=len, default=None)
    headlines = [i for i in unique if page[i].tag == "h1"] or [
        i for i in titles if page[i].text == longest_title
    ]
    scope = _find_declared_scope(page, weights, headlines) or _find_densest_scope(
        page, weights, headlines
    )
    scope = _truncate_at_cards(
        page, _truncate_at_comments(page, scope), weights, headlines, repeat_counts
    )
    text_paths = {page[i].place for i in scope if not page[i].is_link}
    scope = [
        i for i in scope if i in headlines[:1] or not _is_in_menu(page, i, text_paths)
    ]

    repeated_chars = sum(len(page[i].text) for i in scope if repeat_counts[i])
    unique_chars = sum(len(page[i].text) for i in scope) - repeated_chars
    has_unique_text = (
        num_host_pages >= EVERYWHERE_PAGES and unique_chars > MAX_LABEL_CHARS
    )
    is_original = (
        headlines
        or has_unique_text
        and not any(page[i].is_title or page[i].tag == "h1" for i in scope)
    )
    is_duplicate = repeated_chars > unique_chars and (
        repeated_chars > NOTICE_CHARS or not is_original
    )
    prose_slots = {page[i].slot for i in scope if not repeat_counts[i]}

    def is_boilerplate(i: int) -> bool:
        is_sitewide = repeat_counts[i] >= EVERYWHERE * num_host_pages
        if page[i].in_article:
            return is_sitewide and repeat_counts[i] >= EVERYWHERE_PAGES
        return is_sitewide or page[i].slot not in prose_slots and page[i].tag != "h1"

    return [
        page[i]
        for i in scope
        if is_duplicate or not repeat_counts[i] or not is_boilerplate(i)
    ]


def _is_title(text: str, title: str) -> bool:
    if title.startswith(text) and TITLE_SEPARATOR_PATTERN.match(title, len(text)):
        return True
    return 2 * len(text) >= len(title) and text in title


def _get_previous_label(label: str) -> str | None:
    match = label[-1].isdigit() and NUMBERED_CLASS_PATTERN.fullmatch(label)
    return f"{match[1]}{int(match[2]) - 1}" if match else None


def _flag_article_wrappers(
    layout: PageLayout, has_headline: Sequence[bool], content_chars: Sequence[int]
) -> list[bool]:
    """Flag the elements that contain the article. `content_chars` excludes nested boilerplate with no headline."""
    is_wrapper = [False] * len(layout.elements)
    for i in range(len(is_wrapper) - 1, 0, -1):
        parent, tag, _, role = layout.elements[i]
        has_most_content = role == FURNITURE and 2 * content_chars[i] > content_chars[0]
        is_wrapper[i] |= (
            role == MAIN or has_headline[i] and (tag == ARTICLE or has_most_content)
        )
        is_wrapper[parent] |= is_wrapper[i]
    return is_wrapper


def _find_comment_and_teaser_paths(page: Sequence[Passage]) -> set[int]:
    """Find the DOM paths of comments and teasers: multiple cards whose text follows the same kind of byline."""
    bylines, ends = defaultdict(dict), {}
    for previous, passage in pairwise(page):
        # A line directly after the previous text's container separates the two and belongs to neither card.
        is_separator = (
            previous.element == ends.get(passage.place)
            and previous.element not in passage.container
        )
        has_byline, ends[passage.place] = (
            previous.is_byline and not is_separator,
            passage.container.stop,
        )
        bylines[passage.place].setdefault(
            passage.container, previous.place if has_byline else passage.place
        )
    byline_paths = {
        path: set(by_container.values())
        for path, by_container in bylines.items()
        if len(by_container) > 1
    }
    return {
        path
        for path, paths in byline_paths.items()
        if len(paths) == 1 and path not in paths
    }


def _find_captioned_boilerplate(
    layout: PageLayout, first_blocks: Sequence[int], chars: Sequence[int]
) -> Iterator[int]:
    """Yield containers that start with a boilerplate caption, which must be a heading if they span most of the page."""
    elements = layout.elements
    for block_idx, (text, i, links, _) in enumerate(layout.blocks):
        if (
            len(text) <= MAX_LABEL_CHARS
            and not links
            and BOILERPLATE_CAPTION_PATTERN.fullmatch(text)
        ):
            max_chars = (
                chars[0]
                if elements[i].tag in HEADING_TAGS
                else len(text) + chars[0] / 2
            )
            while chars[i] == len(text) and elements[i].tag in PROSE_TAGS:
                i = elements[i].parent
            if (
                first_blocks[i] == block_idx
                and elements[i].tag in ("div", "section")
                and chars[i] <= max_chars
            ):
                yield i


def _find_declared_scope(
    page: Sequence[Passage], weights: Sequence[float], headlines: list[int]
) -> list[int]:
    """Return the indices of passages in declared articles that have a headline.

    Fall back to declared regions with substantial text, provided the largest outweighs the text outside any region.
    """
    regions = {
        passage.region for passage in page if passage.in_article and passage.tag == "h1"
    }
    regions = regions or {page[i].region for i in headlines if page[i].in_article}
    if not regions:
        region_weights = _sum_by_key([passage.region for passage in page], weights)
        if region_weights[0] < (max_weight := max(region_weights.values(), default=0)):
            regions = {
                region
                for region, weight in region_weights.items()
                if weight >= SUBSTANTIAL_TEXT_RATIO * max_weight
            }
            regions |= {passage.region for passage in page if passage.tag == "h1"}
    return [
        i
        for i, passage in enumerate(page)
        if passage.region and passage.region in regions
    ]


def _find_densest_scope(
    page: Sequence[Passage], weights: Sequence[float], headlines: list[int]
) -> range:
    """Return the passage range from the headline to the end of the elements that contain the unique text."""
    if not page:
        return range(0)
    start = headlines[0] if headlines else 0
    body = [
        page[i]
        for i in _find_body_passages(page, range(start, len(page)), weights, headlines)
    ]
    # If the headline's container has no class to identify it, treat similar siblings as separate page columns.
    is_standalone = (
        bool(headlines)
        and page[start].element in body[0].container
        and " " not in body[0].division
    )
    elements = range(
        body[0].container.start, body[0 if is_standalone else -1].container.stop
    )
    indices = [i for i, passage in enumerate(page) if passage.element in elements]
    return range(start if headlines else indices[0], indices[-1] + 1)


def _find_body_passages(
    page: Sequence[Passage],
    scope: Sequence[int],
    weights: Sequence[float],
    headlines: list[int],
) -> list[int]:
    """Return the passage indices at the article body's DOM path. Without a headline, use the highest-weight path."""
    candidates = [i for i in scope if i not in headlines[:1]] or scope
    path_weights = _sum_by_key(
        [page[i].place for i in candidates], [weights[i] for i in candidates]
    )
    min_weight = max(path_weights.values()) * (
        SUBSTANTIAL_TEXT_RATIO if headlines else 1
    )
    body_path = next(
        path for path, weight in path_weights.items() if weight >= min_weight
    )
    return [i for i in scope if page[i].place == body_path]


def _truncate_at_comments(
    page: Sequence[Passage], scope: Sequence[int]
) -> Sequence[int]:
    """Truncate the scope at a comments heading, unless the next passage shares a DOM path with the article."""
    seen_paths = set()
    for position, (i, next_idx) in enumerate(pairwise(scope)):
        is_caption = page[i].tag in HEADING_TAGS and COMMENTS_CAPTION_PATTERN.fullmatch(
            page[i].text
        )
        if (
            is_caption
            and len(seen_paths) > 1
            and page[next_idx].place not in seen_paths
        ):
            return scope[:position]
        seen_paths.add(page[i].place)
    return scope


def _truncate_at_cards(
    page: Sequence[Passage],
    scope: Sequence[int],
    weights: list[float],
    headlines: list[int],
    repeat_counts: Sequence[int],
) -> Sequence[int]:
    """Truncate the scope at the first comment or teaser card after the body, also dropping the heading above it.

    A `div` after the body is a card if at least two of three signals hold: it starts with a byline or link, it is one
    of several similar containers, and the body is more than a lead paragraph. Any container holds cards if it starts
    with a heading repeated across the host's pages, followed by a byline or link.
    """
    if len({page[i].container for i in scope}) < 2:
        return scope
    body = _find_body_passages(page, scope, weights, headlines)
    last_body_element = page[body[-1]].element
    candidates = [
        i for i in scope if i > body[-1] and last_body_element not in page[i].container
    ]
    candidates = [i for i in candidates if page[i].tag not in ("pre", "figcaption")]
    container_sizes = Counter(page[i].container for i in candidates)
    containers_by_slot = defaultdict(set)
    for i in candidates:
        containers_by_slot[page[i].slot].add(page[i].container)

    def is_card_start(i: int) -> bool:
        passage = page[i]
        next_passage = page[min(i + 1, len(page) - 1)]
        is_first = page[i - 1].element not in passage.container
        if (
            is_first
            and repeat_counts[i]
            and passage.tag in HEADING_TAGS
            and next_passage.is_byline
        ):
            return True
        is_header = (
            is_first
            and container_sizes[passage.container] > 1
            and (passage.is_link or passage.tag == "div")
        )
        num_signals = (
            (is_header and passage.is_byline)
            + (len(containers_by_slot[passage.slot]) > 1)
            + (len(body) > 1)
        )
        return passage.division.partition(" ")[0] == "div" and num_signals >= 2

    if (end := next(filter(is_card_start, candidates), None)) is None:
        return scope
    end -= end - 1 > body[-1] and page[end - 1].tag in HEADING_TAGS
    return [i for i in scope if i < end]


def _is_in_menu(page: Sequence[Passage], i: int, text_paths: set[int]) -> bool:
    """Check whether a passage is a row of links, one of consecutive links, or a link `div` outside `text_paths`."""
    if not page[i].is_link or page[i].tag == "h1":
        return False
    if page[i].tag == "div" and page[i].place not in text_paths:
        return True
    return (
        page[i].links > 1
        or sum(passage.is_link for passage in page[max(i - 1, 0) : i + 2]) > 1
    )


def _sum_by_key(keys: Sequence[int], weights: Sequence[float]) -> Counter:
    totals = Counter()
    for key, weight in zip(keys, weights):
        totals[key] += weight
    return totals
