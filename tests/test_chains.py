import random

import pytest

from shelfspark.operators.chains import follow_links
from shelfspark.plans.pages import read_pages
from shelfspark.plans.paging import PAGED_KINDS, follow_pages
from shelfspark.queries.crawling import seed_requests
from shelfspark.sources.tables import read_table
from tests.brute_force import crawl_results
from tests.compare import assert_rows_equal


def walk_chains_sequentially(seeds, links):
    pages = {(site, url): (state, next_url) for site, url, state, next_url in links}
    for site, url, chain_id in seeds:
        path = [url]
        while path[-1]:
            step = pages.get((site, path[-1]), ("missing", None))
            step = ("revisit", None) if path[-1] in path[:-1] else step
            yield site, chain_id, len(path), path[-1], *step
            path.append(step[1])


@pytest.mark.parametrize(
    "max_task_rows", [1000, 50, 0], ids=["in tasks", "mixed", "by doubling"]
)
def test_follow_links_matches_sequential_traversal(spark, max_task_rows):
    rng = random.Random(max_task_rows)
    seeds, links = [], []
    for site, size in [("large", 200), ("small", 20), (None, 8), ("single", 1)]:
        urls = [f"p{i}" for i in range(size + 1)]
        seeds += [(site, rng.choice(urls), chain_id) for chain_id in range(20)]
        for url in urls[:size]:
            successor = rng.choice(urls) if rng.random() < 0.95 else None
            state = "read" if successor else rng.choice(["read", "broken"])
            links.append((site, url, state, successor))
    for length in (1, 2, 3, 4, 15, 16, 17):
        for site, last_link in [(f"line{length}", None), (f"ring{length}", "p0")]:
            seeds.append((site, "p0", 0))
            successor = [*(f"p{i}" for i in range(1, length)), last_link]
            links += [(site, f"p{i}", "read", url) for i, url in enumerate(successor)]
    for category_no, last_link in enumerate([None, "s1?1", "s2?9", "s0?2", "p0"]):
        seeds.append(("large", f"s{category_no}?1", category_no))
        links.append(("large", f"s{category_no}?1", "read", f"s{category_no}?2"))
        links.append(("large", f"s{category_no}?2", "read", last_link))
    seeds += [("large", None, 99), ("nothing landed", "p0", 0), ("small", None, 99)]

    chains_df = follow_links(
        spark.createDataFrame(seeds, "site STRING, url STRING, chain INT"),
        spark.createDataFrame(
            links, "site STRING, url STRING, state STRING, next_url STRING"
        ),
        ["site"],
        max_task_rows,
    )

    assert_rows_equal(chains_df, walk_chains_sequentially(seeds, links))


def test_follow_pages_matches_reference_when_crawls_exceed_max_task_rows(
    spark, odd_dir
):
    pages_df = read_pages(read_table(spark, odd_dir, "responses"), PAGED_KINDS)
    chains_df = follow_pages(seed_requests(spark, odd_dir), pages_df, max_task_rows=3)
    columns = ["crawl_id", "category_no", "page_no", "url", "outcome", "next_url"]
    assert_rows_equal(chains_df.select(*columns), crawl_results.follow_pages(odd_dir))
