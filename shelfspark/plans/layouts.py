"""URL templates, selectors and JSON keys for the eight site layouts.

A site redesign should only require changes to this file.
"""

from __future__ import annotations

from dataclasses import dataclass

from shelfspark.functions.elements import Tag
from shelfspark.functions.markup import Attribute, Classes, Each, Present, Text
from shelfspark.operators.trees import TreeFormat
from shelfspark.plans.page_kinds import FilePage, HtmlPage, JsonPage, PageKind, TreePage


@dataclass(frozen=True)
class Layout:
    """A site layout, identified by ``crawls.layout``, and the page kinds its job requires.

    Attributes:
        entry: pages requested once per crawl.
        per_category: the seed page for each of the crawl's categories.
        linked: pages whose URLs are discovered on other pages.
    """

    name: str
    entry: tuple[PageKind, ...] = ()
    per_category: PageKind | None = None
    linked: tuple[PageKind, ...] = ()

    @property
    def kinds(self) -> list[PageKind]:
        """All page kinds in this layout."""
        return [kind for kind in (*self.entry, self.per_category, *self.linked) if kind]


# A manufacturer with three JSON endpoints.

CATEGORY_LIST = JsonPage(
    name="category_list",
    url="{base_url}/api/brand-category-list",
    member="data",
    fields={"category": "name_zh"},
)
BRAND_LIST = JsonPage(
    name="brand_list",
    url="{base_url}/api/brand-list-by-all-sort",
    member="data",
    fields={
        "category": "brand_category_name_zh",
        "brand": "name_zh",
        "brand_id": "brand_id",
    },
)
BRAND_PRODUCTS = JsonPage(
    name="brand_products",
    url="{base_url}/api/product-list-by-brand-id/{brand_id}",
    member="data",
    fields={
        "subcategory": "brand_sub_category_name_zh",
        "product": "name_zh",
        "spec": "capacity",
    },
)
BRAND_API = Layout(
    "brand_api", entry=(CATEGORY_LIST, BRAND_LIST), linked=(BRAND_PRODUCTS,)
)


# A manufacturer with brand tiles under category tabs, and one POST for each product's pack size.

_TAB_BAR = Tag("ul", classes="nav nav-tabs products")
_TILE_BOX = [
    Tag("div", has_class="bd"),
    Tag("div", classes="brand-list-xs brand-box-xs"),
]
_CAROUSEL = Tag("div", classes="carousel product-list")
_LINK = Tag("a")

TAB_INDEX = HtmlPage(
    name="tab_index",
    url="{base_url}/brands.html",
    containers=[_TAB_BAR, _TILE_BOX],
    fields={
        "tabs": Each(
            _TAB_BAR, _LINK, {"code": Attribute("data-rel"), "category": Text()}
        ),
        "items": Each(
            _TILE_BOX,
            Tag("div", child=True),
            {"classes": Classes(), "brand": Attribute("alt", Tag("img"))},
        ),
    },
    required=["classes", "brand"],
)
TAB_BRAND = HtmlPage(
    name="tab_brand",
    url="{base_url}/brands-{brand}.html",
    containers=[_CAROUSEL],
    fields={
        "items": Each(
            _CAROUSEL,
            Tag("div", has_class="product-box"),
            {
                "has_link": Present(_LINK),
                "product_id": Attribute("data-rel", _LINK),
                "product": Attribute("data-name", _LINK),
            },
        )
    },
    required=["has_link"],
)
SPEC_REPLY = HtmlPage(
    name="spec_reply",
    url="{base_url}/api.html",
    form="action=GetProductData&pdID={product_id}",
    embedded_in="html",
    fields={"spec": Text(Tag("span"))},
)
TABBED = Layout("tabbed", entry=(TAB_INDEX,), linked=(TAB_BRAND, SPEC_REPLY))


# A manufacturer's own shop, with one JSON collection per category.

COLLECTION = JsonPage(
    name="collection",
    url="{base_url}/collections/{code}/search_products.json?page=1&per=1000",
    member="products",
    fields={"product": "title"},
)
COLLECTIONS = Layout("collections", per_category=COLLECTION)


# A manufacturer with a brand index and one page per brand.

_BRAND_ROW = Tag("div", classes="row mt-3 g-3 pb-5")
_PRODUCT_ROW = Tag("div", has_class="kc-product-items")
PACK_SIZE_LABEL = "容量："

BRAND_INDEX = HtmlPage(
    name="brand_index",
    url="{base_url}/Product",
    containers=[_BRAND_ROW],
    fields={
        "items": Each(
            _BRAND_ROW,
            Tag("div", has_class="kc-brand"),
            {"brand": Text(Tag("h1")), "href": Attribute("href", _LINK)},
        )
    },
    required=["brand", "href"],
)
BRAND_PAGE = HtmlPage(
    name="brand_page",
    url="{base_url}{href}",
    containers=[_PRODUCT_ROW],
    fields={
        "items": Each(
            _PRODUCT_ROW,
            Tag("div", classes="col-6 col-lg-3 col-md-4"),
            {
                "product": Text(Tag("h1")),
                "detail": Text(Tag("div", has_class="mb-3", nth=2)),
            },
        )
    },
    required=["product", "detail"],
)
BRAND_PAGES = Layout("brand_pages", entry=(BRAND_INDEX,), linked=(BRAND_PAGE,))


# A retailer with paginated product grids whose cards include a brand.

_GRID = Tag("div", id="productgrid")
_GRID_LINK = Tag("a", has_class="gtm-product-alink")
_NEXT_BUTTON = [Tag("ul", id="pagination"), Tag("li", nth=-2)]
DISABLED_CLASS = "disabled"
NO_BRAND_TEXT = "null"

GRID_PAGE = HtmlPage(
    name="grid_page",
    url="{base_url}/zh/{code}",
    containers=[_GRID],
    fields={
        "items": Each(
            _GRID,
            Tag("div", classes="hot-recommend-item line"),
            {
                "has_link": Present(_GRID_LINK),
                "title": Attribute("data-name", _GRID_LINK),
                "price": Attribute("data-price", _GRID_LINK),
                "site_brand": Attribute("data-brand", _GRID_LINK),
                "spec": Attribute("data-variant", _GRID_LINK),
            },
        ),
        "next_classes": Classes(_NEXT_BUTTON),
        "next_onclick": Attribute("onclick", [*_NEXT_BUTTON, _LINK]),
    },
    required=["has_link"],
)
GRID = Layout("grid", per_category=GRID_PAGE)


# A retailer with one page of promotions per category.

PROMO_PAGE = HtmlPage(
    name="promo_page",
    url="{base_url}/{code}",
    fields={
        "items": Each(
            (),
            Tag("div", classes="deal-card deal-card--product"),
            {
                "title": Text(Tag("h5")),
                "promo": Text(Tag("ul", has_class="deal-list")),
                "price": Text(Tag("div", classes="deal-price gap-3")),
            },
        )
    },
    required=["title", "promo", "price"],
)
PROMOS = Layout("promos", per_category=PROMO_PAGE)


# A retailer's shop on a marketplace: paginated results, a category tree, and product pages.

_RESULTS = Tag("div", has_class="results")
_DETAILS = Tag("div", id="item-detail")
SHOP_TAG = "【{company}】"
NET_CONTENT_LABEL = "內容量"

MARKET_PAGE = HtmlPage(
    name="market_page",
    url="{base_url}/category/{code}",
    containers=[_RESULTS],
    no_results="未有任何商品相符。",
    fields={
        "items": Each(
            _RESULTS,
            Tag("div", classes="tile tile-product"),
            {
                "request_url": Attribute("href", Tag("a", classes="tile-link plain")),
                "title": Text([Tag("div", has_class="tile-name"), Tag("span")]),
                "price": Text(Tag("div", classes="amount tile-price")),
                "promo": Text(Tag("div", classes="note price-prefix")),
            },
        ),
        "next_href": Attribute("href", Tag("link", token=("rel", "next"))),
    },
    required=["request_url", "title", "price"],
)
CATEGORY_TREE = TreePage(
    name="category_tree",
    url="{base_url}/api/shop_category",
    tree=TreeFormat(
        roots="categories",
        name="displayName.zh_TW",
        code="shopCategoryKey",
        children="children",
    ),
)
PRODUCT_PAGE = HtmlPage(
    name="product_page",
    url="{request_url}",
    containers=[_DETAILS],
    fields={
        "items": Each(
            [_DETAILS, Tag("table")],
            Tag("tr"),
            {"label": Text(Tag("td")), "value": Text(Tag("td", nth=2))},
        )
    },
)
MARKETPLACE = Layout("marketplace", per_category=MARKET_PAGE)


# A retailer's flyer, embedded from a file-sharing service.

DOWNLOAD_URL = "https://files.example/uc?id={file_id}&export=download"
_FLYER_BOX = Tag("div", has_class="custom")

FLYER_LANDING = HtmlPage(
    name="flyer_landing",
    url="{base_url}/edm",
    containers=[_FLYER_BOX],
    fields={"share_link": Attribute("src", [_FLYER_BOX, Tag("iframe")])},
)
FLYER_VIEWER = HtmlPage(
    name="flyer_viewer",
    url="{viewer_url}",
    fields={
        "file_name": Attribute(
            "content", Tag("meta", attribute=("property", "og:title"))
        )
    },
)
FLYER_FILE = FilePage(name="flyer_file", url="{download_url}")
FLYER = Layout("flyer", entry=(FLYER_LANDING,), linked=(FLYER_VIEWER, FLYER_FILE))


LAYOUTS = [
    BRAND_API,
    TABBED,
    COLLECTIONS,
    BRAND_PAGES,
    GRID,
    PROMOS,
    MARKETPLACE,
    FLYER,
]
