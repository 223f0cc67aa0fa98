"""Test pagination link traversal against hand-computed results and a Python reference implementation."""

import json
import random

from tallyroll.operators.page_chains import check_page_chains
from tests.builders import day, make_envelope, make_df, make_page
from tests.compare import row_multiset, rows


def page_url(source_id, page_no):
    return f"https://s{source_id}.example/?page={page_no}"


def make_linked_pages(source_id, next_pages):
    """Build pages from a mapping of page number to next page number. Each page has `page_no % 3` records."""
    links = {
        page_no: None if target is None else page_url(source_id, target)
        for page_no, target in next_pages.items()
    }
    return [
        make_page(
            source_id, 1, page_no, make_envelope([None] * (page_no % 3), next=link)
        )
        for page_no, link in links.items()
    ]


def expected_chain_summary(source_id, next_pages):
    path, current_page = [], 1
    while current_page in next_pages and current_page not in path:
        path.append(current_page)
        current_page = next_pages[current_page]
    if not path:
        return source_id, day(1), len(next_pages), 0, 0, None, "no_start", None
    terminal_status = "complete" if len(path) == len(next_pages) else "unlinked"
    status = (
        terminal_status
        if current_page is None
        else "loop" if current_page in next_pages else "lost_page"
    )
    missing_url = page_url(source_id, current_page) if status == "lost_page" else None
    return (
        source_id,
        day(1),
        len(next_pages),
        len(path),
        sum(page_no % 3 for page_no in path),
        path[-1],
        status,
        missing_url,
    )


def test_links_and_urls_are_read_from_responses(spark):
    escaped_body = make_envelope([1], next=page_url(1, 2)).replace("/", "\\/")
    pages = [
        *[make_page(1, 1, 1, escaped_body)] * 2,
        make_page(1, 1, 1, make_envelope([], next=page_url(1, 9)), second=20),
        make_page(1, 1, 2, json.dumps([{"next": page_url(1, 9)}])),
        make_page(2, 1, 1, make_envelope([1], next=page_url(2, 2))),
        make_page(2, 1, 2, make_envelope([1], next=page_url(2, 3)), status=503),
        {**make_page(2, 1, 2, None, status=None), "url": "moved"},
        make_page(3, 1, 1, make_envelope([1], next="twin")),
        *(
            {
                **make_page(3, 1, page_no, make_envelope([1] * page_no, next="")),
                "url": "twin",
            }
            for page_no in (5, 3)
        ),
        make_page(4, 1, 1, make_envelope([1], next=2)),
        make_page(5, 1, 1, make_envelope([1], next=page_url(5, 2))),
        make_page(5, 2, 2, make_envelope([1])),
    ]
    assert rows(check_page_chains(make_df(spark, "api_pages", pages))) == row_multiset(
        (1, day(1), 2, 2, 2, 2, "complete", None),
        (2, day(1), 2, 2, 1, 2, "failed", None),
        (3, day(1), 3, 2, 4, 3, "unlinked", None),
        (4, day(1), 1, 1, 1, 1, "complete", None),
        (5, day(1), 1, 1, 1, 1, "lost_page", page_url(5, 2)),
        (5, day(2), 1, 0, 0, None, "no_start", None),
    )


def test_random_page_chains_match_reference_traversal(spark):
    rng = random.Random(0)
    page_numbers = [-1, 0, 1, 1, 2, 3, 4, 5, 6, 2**31 - 1]
    runs = [
        {
            page_no: rng.choice([None, *[page_no + 1] * 4, *page_numbers])
            for page_no in rng.sample(page_numbers, size)
        }
        for size in [*range(1, 11)] * 40
    ]
    runs.append({1: 100, 2: 50} | {page_no: page_no - 1 for page_no in range(3, 101)})
    runs += [
        {page_no: page_no + 1 for page_no in range(1, 5000)},
        {1: 2, 2: 0, 0: 4, 4: 3, 3: None},
    ]
    pages = [
        page
        for source_id, next_pages in enumerate(runs)
        for page in make_linked_pages(source_id, next_pages)
    ]
    actual = rows(check_page_chains(make_df(spark, "api_pages", pages)))
    assert actual == row_multiset(
        *(expected_chain_summary(*run) for run in enumerate(runs))
    )
    assert len({status for *_, status, _ in actual}) == 5
