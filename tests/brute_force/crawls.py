"""Reference implementation that replays each crawl sequentially against its landed responses."""

from functools import cache
from hashlib import sha256
from operator import attrgetter

from tests.brute_force import documents, labels
from tests.brute_force.tables import group_by, rules, table

DOWNLOAD_URL_TEMPLATE = "https://files.example/uc?id={}&export=download"


@cache
def landed_pages(data_dir):
    """Return the latest response for each request, parsed and with its attempt count."""
    pages = {}
    request_key = attrgetter("crawl_id", "kind", "url", "form")
    for request, responses in group_by(
        table(data_dir, "responses"), request_key
    ).items():
        pages[request] = documents.read(
            max(responses, key=lambda r: (r.fetched_at, r.response_id))
        )
        pages[request].attempts = len({response.response_id for response in responses})
    return pages


@cache
def replays(data_dir):
    categories = group_by(table(data_dir, "crawl_categories"), lambda row: row.crawl_id)
    return [
        CrawlReplay(data_dir, row, categories[row.crawl_id])
        for row in table(data_dir, "crawls")
    ]


def parse_share_link(link):
    viewer_url = None if link is None else "view".join(link.split("preview"))
    file_id = viewer_url.rsplit("/", 2)[-2] if "/" in (viewer_url or "") else None
    return (
        viewer_url,
        file_id,
        None if file_id is None else DOWNLOAD_URL_TEMPLATE.format(file_id),
    )


def build_marketplace_listing(data_dir, company, card):
    url, title, price, promo = card
    name = title.strip().replace(f"【{company}】", "")
    brand, manufacturer = labels.brand(
        rules(data_dir, "product2brand2manufacturer"), name
    )
    category = labels.label(rules(data_dir, "product2category"), name)
    return (
        category,
        manufacturer,
        brand,
        name,
        labels.extract_pack_size(name),
        price,
        promo,
        url,
    )


class _MissingPage:
    state, good, attempts = "missing", [], 0
    value = next = http_status = response_id = None
    items = []


class CrawlReplay:
    """Replay of a single crawl.

    Records the requested pages (``asked``), ``brands``, pagination ``steps``,
    (title, site brand) pairs (``stated``) and output ``rows``.
    """

    def __init__(self, data_dir, crawl, categories):
        vars(self).update(vars(crawl))
        self.data_dir = data_dir
        self.categories = sorted(categories, key=lambda category: category.category_no)
        self.asked = {}
        self.brands = []
        self.steps = []
        self.stated = []
        self.rows = []
        getattr(self, f"_run_{crawl.layout}", list)()

    def page(self, kind, url, form=""):
        return landed_pages(self.data_dir).get(
            (self.crawl_id, kind, url, form), _MissingPage
        )

    def _ask(self, kind, url, form=""):
        if url is not None and form is not None:
            self.asked[kind, url, form] = self.page(kind, url, form)
        return self.page(kind, url, form)

    def _label(self, ruleset, text):
        return labels.label(rules(self.data_dir, ruleset), text)

    def _coded(self):
        return [category for category in self.categories if category.code]

    def _products(self, kind):
        for entry_no, (category, brand, url) in enumerate(self.brands, 1):
            for item_no, item in self._ask(kind, url).good:
                yield (entry_no, item_no), category, brand, item

    def _run_brand_api(self):
        categories = self._ask(
            "category_list", f"{self.base_url}/api/brand-category-list"
        )
        brands = self._ask("brand_list", f"{self.base_url}/api/brand-list-by-all-sort")
        url_prefix = f"{self.base_url}/api/product-list-by-brand-id/"
        for _, (category,) in categories.good if brands.state == "read" else []:
            category_brands = [
                b[1:]
                for _, b in brands.good
                if category is not None and b[0] == category
            ]
            for brand, brand_id in category_brands or [(None, None)]:
                url = None if brand_id is None else url_prefix + brand_id
                self.brands.append((category, brand, url))
        for position, category, brand, (subcategory, *rest) in self._products(
            "brand_products"
        ):
            self.rows.append(
                (*position, category, subcategory, self.company, brand, *rest)
            )

    def _run_tabbed(self):
        index_page = self._ask("tab_index", f"{self.base_url}/brands.html")
        tabs = dict(getattr(index_page, "tabs", []))
        category_by_brand = {
            brand: tabs[code] for _, (brand, code) in index_page.good if code in tabs
        }
        self.brands = [
            (c, b, f"{self.base_url}/brands-{b}.html")
            for b, c in category_by_brand.items()
        ]
        for position, category, brand, (product_id, name) in self._products(
            "tab_brand"
        ):
            form = (
                None
                if product_id is None
                else f"action=GetProductData&pdID={product_id}"
            )
            spec = self._ask("spec_reply", f"{self.base_url}/api.html", form).value
            self.rows.append(
                (*position, category, category, self.company, brand, name, spec)
            )

    def _run_collections(self):
        for category in self._coded():
            url = f"{self.base_url}/collections/{category.code}/search_products.json?page=1&per=1000"
            for item_no, (title,) in self._ask("collection", url).good:
                entry = (
                    category.label,
                    category.label,
                    self.company,
                    self.company,
                    title,
                    "",
                )
                self.rows.append((category.category_no, item_no, *entry))

    def _run_brand_pages(self):
        tiles = self._ask("brand_index", f"{self.base_url}/Product").good
        self.brands = [
            (None, brand, self.base_url + href) for _, (brand, href) in tiles
        ]
        for position, _, brand, (name, detail) in self._products("brand_page"):
            spec = "".join(c for c in detail if c not in " \t\r\n").replace(
                "容量：", ""
            )
            category_levels = [
                self._label(s, name)
                for s in ("subcategory2category", "product2subcategory")
            ]
            self.rows.append(
                (*position, *category_levels, self.company, brand, name, spec)
            )

    def _cards_along_chains(self, kind, path, resolve_url):
        for category in self._coded():
            urls = [self.base_url + path + category.code]
            while urls[-1] is not None:
                url, page = urls[-1], self._ask(kind, urls[-1])
                outcome = "revisit" if url in urls[:-1] else page.state
                next_url = (
                    resolve_url(urls[0], page.next)
                    if outcome == "read" and page.next
                    else None
                )
                self.steps.append(
                    (category.category_no, len(urls), url, outcome, next_url)
                )
                for item_no, card in page.good if outcome == "read" else []:
                    yield (
                        category.category_no,
                        len(urls),
                        item_no,
                        self.site,
                    ), url, card
                urls.append(next_url)

    def _run_grid(self):
        cards = list(self._cards_along_chains("grid_page", "/zh/", "{}?{}".format))
        self.stated = [
            (card[0], "" if card[2] == "null" else card[2]) for _, _, card in cards
        ]
        self.places = [position[:3] for position, _, _ in cards]
        categorized = [
            entry for entry in cards if self._label("product2category", entry[2][0])
        ]
        brands = labels.assign_and_learn_brands(
            rules(self.data_dir, "product2brand2manufacturer"),
            [
                product
                for product in self.stated
                if self._label("product2category", product[0])
            ],
        )
        for (position, url, (title, price, _, spec)), (
            brand,
            manufacturer,
            adds_rule,
        ) in zip(categorized, brands):
            category = self._label("product2category", title)
            if brand != "":
                listing = (category, manufacturer, brand, title, spec, price, None, url)
                self.rows.append((*position, *listing, adds_rule))

    def _run_promos(self):
        brand_rules = rules(self.data_dir, "product2brand2manufacturer")
        for crawl_category in self._coded():
            url = f"{self.base_url}/{crawl_category.code}"
            for item_no, (title, promo, price) in self._ask("promo_page", url).good:
                category = self._label("product2category", title)
                brand, manufacturer = (
                    labels.brand(brand_rules, title) if category else (None, None)
                )
                self.stated += [(title, None)] * bool(category)
                amount = labels.extract_integer(price)
                price = None if amount is None else str(amount)
                listing = (
                    category,
                    manufacturer,
                    brand,
                    *labels.split_name_and_spec(title),
                    price,
                    promo,
                    url,
                )
                self.rows.append(
                    (crawl_category.category_no, 1, item_no, self.site, *listing)
                )

    def _run_marketplace(self):
        cards = self._cards_along_chains(
            "market_page", "/category/", lambda _, link: link
        )
        for occurrences in group_by(cards, lambda entry: entry[2][0]).values():
            position, _, card = occurrences[0]
            self.rows.append(
                (
                    *position,
                    *build_marketplace_listing(self.data_dir, self.company, card),
                )
            )

    def _run_flyer(self):
        links = parse_share_link(
            self._ask("flyer_landing", f"{self.base_url}/edm").value
        )
        file_name = self._ask("flyer_viewer", links[0]).value
        content = self._ask("flyer_file", links[2]).value
        size_and_hash = (
            (None, None)
            if content is None
            else (len(content), sha256(content).hexdigest())
        )
        self.rows.append((*links, file_name, *size_and_hash))
