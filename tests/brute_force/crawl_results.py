"""Expected results of the crawl and page queries. Each function is named after its query."""

from tests.brute_force import crawls, html_tree
from tests.brute_force.tables import group_by, table


def _get_replays(data_dir, *layouts):
    return [
        crawl
        for crawl in crawls.replays(data_dir)
        if not layouts or crawl.layout in layouts
    ]


def _pages(data_dir, *kinds):
    return [
        page for page in crawls.landed_pages(data_dir).values() if page.kind in kinds
    ]


def _page_ids(page):
    return page.response_id, page.crawl_id, page.url


def _make_reference_job(layout):
    return lambda data_dir: [
        (crawl.crawl_id, *row)
        for crawl in _get_replays(data_dir, layout)
        for row in crawl.rows
    ]


def _items(kind):
    return lambda data_dir: [
        (*_page_ids(page), item_no, *item)
        for page in _pages(data_dir, kind)
        for item_no, item in page.good
    ]


catalog_from_brand_api = _make_reference_job("brand_api")
catalog_from_tabbed_site = _make_reference_job("tabbed")
catalog_from_collections = _make_reference_job("collections")
catalog_from_brand_pages = _make_reference_job("brand_pages")
listings_from_grid = _make_reference_job("grid")
listings_from_promos = _make_reference_job("promos")
listings_from_marketplace = _make_reference_job("marketplace")
flyer_manifest = _make_reference_job("flyer")

extract_attribute_cards = _items("grid_page")
extract_promo_cards = _items("promo_page")
extract_marketplace_cards = _items("market_page")
extract_brand_products = _items("brand_page")
extract_brand_tiles = _items("tab_index")
extract_product_refs = _items("tab_brand")


def union_catalogs(data_dir):
    layouts = ["brand_api", "tabbed", "collections", "brand_pages"]
    return [
        (n, *row)
        for n, layout in enumerate(layouts, 1)
        for row in _make_reference_job(layout)(data_dir)
    ]


def build_load_row(site, listing, new):
    category, manufacturer, brand, name, spec, price, promo, url = listing
    source_fields = (f"{site}.py", url, "爬蟲", f"Online_{site}")
    return (
        *source_fields,
        name,
        category,
        manufacturer,
        brand,
        spec,
        price,
        promo,
        new,
        "",
    )


def load_promo_listings(data_dir):
    categorized_rows = sorted(
        row for row in listings_from_promos(data_dir) if row[5] != ""
    )
    return [
        (n, *build_load_row(row[4], row[5:], 0))
        for n, row in enumerate(categorized_rows, 1)
    ]


def run_all_sources(data_dir):
    csv_layouts = [
        "brand_api",
        "tabbed",
        "collections",
        "brand_pages",
        "grid",
        "marketplace",
    ]
    for crawl in _get_replays(data_dir):
        if crawl.layout == "promos":
            output_summary = "table", sum(row[4] != "" for row in crawl.rows)
        elif crawl.layout == "flyer":
            output_summary = "file", sum(row[-1] is not None for row in crawl.rows)
        else:
            output_summary = "csv" if crawl.layout in csv_layouts else None, len(
                crawl.rows
            )
        yield crawl.crawl_id, crawl.site, crawl.layout, *output_summary


def export_per_source(data_dir):
    csv_layouts = [
        "brand_api",
        "tabbed",
        "collections",
        "brand_pages",
        "grid",
        "marketplace",
    ]
    sorted_crawls = sorted(
        _get_replays(data_dir, *csv_layouts), key=lambda c: (c.started_at, c.crawl_id)
    )
    for source, crawl in {
        (crawl.site, crawl.layout): crawl for crawl in sorted_crawls
    }.items():
        for line_no, row in enumerate(crawl.rows, 1):
            if crawl.layout in ("grid", "marketplace"):
                fields = row[4], None, None, *row[5:12]
            else:
                fields = *row[2:5], None, *row[5:], None, None, None
            yield *source, line_no, *(field or None for field in fields)


def brand_directory(data_dir):
    return [
        (r.crawl_id, n, *b)
        for r in _get_replays(data_dir)
        for n, b in enumerate(r.brands, 1)
    ]


def follow_pages(data_dir):
    return [
        (crawl.crawl_id, *step)
        for crawl in _get_replays(data_dir)
        for step in crawl.steps
    ]


def _iter_requests(data_dir):
    for crawl in _get_replays(data_dir):
        for request, page in crawl.asked.items():
            http_failure = None if page.http_status == 200 else "failed"
            reason = page.state if page.state in ("missing", "broken") else http_failure
            yield (crawl.crawl_id, *request), page, reason


def crawl_frontier(data_dir):
    return [
        (*key, reason, p.attempts, p.http_status)
        for key, p, reason in _iter_requests(data_dir)
        if reason
    ]


def quarantined(data_dir):
    for request, page, reason in _iter_requests(data_dir):
        item_errors = [
            ("bad_item", item_no)
            for item_no, item in enumerate(page.items, 1)
            if item is None
        ]
        for error in [(reason, None)] * bool(reason) + item_errors:
            yield (*request, page.response_id, *error)


def layout_drift(data_dir):
    kinds = "grid_page", "promo_page", "market_page"
    pages_by_crawl = group_by(_pages(data_dir, *kinds), lambda page: page.crawl_id)
    last_valid_counts = {}
    retailer_crawls = _get_replays(data_dir, "grid", "promos", "marketplace")
    for crawl in sorted(retailer_crawls, key=lambda c: (c.started_at, c.crawl_id)):
        pages = pages_by_crawl[crawl.crawl_id]
        broken_page_count = sum(page.state == "broken" for page in pages)
        valid_count = sum(len(page.good) for page in pages)
        invalid_count = sum(page.items.count(None) for page in pages)
        previous_count = last_valid_counts.get((crawl.site, crawl.layout))
        last_valid_counts[crawl.site, crawl.layout] = valid_count
        alert = (
            valid_count == 0
            or valid_count < (previous_count or 0) / 2
            or broken_page_count > len(pages) / 5
        )
        yield crawl.crawl_id, crawl.site, crawl.layout, len(
            pages
        ), broken_page_count, valid_count, invalid_count, previous_count, alert


def _tree_paths(crawl):
    roots = (
        crawl.page("category_tree", f"{crawl.base_url}/api/shop_category").value or []
    )
    stack = [(node, "", 1) for node in roots]
    paths = {}
    while stack:
        node, parent_path, depth = stack.pop(0)
        name = ((node or {}).get("displayName") or {}).get("zh_TW")
        if name is not None:
            path = parent_path + "-" * bool(parent_path) + name
            paths[path] = node.get("shopCategoryKey"), depth
            stack[:0] = [
                (child, path, depth + 1) for child in node.get("children") or []
            ]
    return paths


def flatten_category_tree(data_dir):
    for crawl in _get_replays(data_dir, "marketplace"):
        for path_no, (path, node) in enumerate(_tree_paths(crawl).items(), 1):
            yield crawl.crawl_id, path, *node, path_no


def lookup_category_codes(data_dir):
    for crawl in _get_replays(data_dir, "marketplace"):
        paths = _tree_paths(crawl)
        for category in crawl.categories:
            code = paths.get(category.label, (None,))[0]
            outcome = "same" if code == category.code else "changed"
            match = code and (code, f"{crawl.base_url}/category/{code}", outcome)
            result = match or (None, None, "not_found")
            yield crawl.crawl_id, category.category_no, category.label, *result


def extract_labelled_cell(data_dir):
    for page in _pages(data_dir, "product_page"):
        if page.state == "broken" or not page.has_table:
            outcome = "broken" if page.state == "broken" else "no_table"
        else:
            outcome = "no_value" if page.value is None else "found"
        yield *_page_ids(page), page.value, outcome


def extract_records(data_dir):
    for page in table(data_dir, "pages"):
        root = html_tree.parse(page.html or "")
        heading = root.one("h1").text
        if not root.one("nav"):
            yield page.page_id, 0, None, None, heading, "no_container"
        for item_no, item in enumerate(root.one("nav").each("li"), 1):
            link = item.one("a")
            error = None if link else "bad_item"
            yield page.page_id, item_no, link.text, link["href"], heading, error


def extract_brand_links(data_dir):
    base_urls = {crawl.crawl_id: crawl.base_url for crawl in _get_replays(data_dir)}
    for *ids, brand, href in _items("brand_index")(data_dir):
        yield *ids, brand, base_urls[ids[1]] + href if ids[1] in base_urls else None


def extract_category_tabs(data_dir):
    for page in _pages(data_dir, "tab_index"):
        tabs = getattr(page, "tabs", [])
        codes = [code for code, _ in tabs]
        for code, name in dict(tabs).items():
            if code:
                yield page.crawl_id, page.url, page.form, codes.index(
                    code
                ) + 1, code, name


def lookup_code(data_dir):
    for page in _pages(data_dir, "tab_index"):
        for item_no, (brand, code) in page.good:
            yield page.crawl_id, page.url, page.form, code, item_no, brand, dict(
                page.tabs
            ).get(code)


def join_categories_brands(data_dir):
    brands_by_category = group_by(
        _items("brand_list")(data_dir), lambda row: (row[1], row[4])
    )
    for _, crawl_id, _, category_no, category in _items("category_list")(data_dir):
        matched_brands = [
            (row[3], *row[5:])
            for row in brands_by_category[crawl_id, category]
            if category is not None
        ]
        for brand in matched_brands or [(None, None, None)]:
            yield crawl_id, category, category_no, *brand


def extract_embedded_html(data_dir):
    return [
        (*_page_ids(p), p.form, p.state, p.value)
        for p in _pages(data_dir, "spec_reply")
    ]


def extract_next_link(data_dir):
    for page in _pages(data_dir, "grid_page", "market_page"):
        is_relative = page.next and page.kind == "grid_page"
        next_url = (
            f"{page.url.rsplit('?', 1)[0]}?{page.next}" if is_relative else page.next
        )
        yield *_page_ids(page), page.kind, page.state, next_url


def rewrite_share_link(data_dir):
    landing_pages = _pages(data_dir, "flyer_landing")
    return [
        (*_page_ids(page), page.value, *crawls.parse_share_link(page.value))
        for page in landing_pages
    ]
