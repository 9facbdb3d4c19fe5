"""Reference parsers for each kind of response."""

import json
from types import SimpleNamespace

from tests.brute_force.html_tree import parse


class ResponseParseError(Exception):
    """Raised when a response cannot be parsed."""


def read(response):
    """Parse a response, adding ``state``, ``items`` and the fields specific to its kind.

    Malformed items appear as None in ``items``.
    """
    page = SimpleNamespace(
        **vars(response), state="read", items=[], value=None, next=None
    )
    if page.kind == "market_page" and "未有任何商品相符。" in (page.body or ""):
        page.state = "no_results"
    elif page.kind in _PARSERS:
        try:
            vars(page).update(_PARSERS[page.kind](page))
        except ResponseParseError:
            page.state = "broken"
    page.good = [
        (item_no, item)
        for item_no, item in enumerate(page.items, 1)
        if item is not None
    ]
    return page


def _require(value):
    if not value:
        raise ResponseParseError
    return value


def _parse_html(page):
    _require(page.body is not None)
    return parse(page.body)


def _get_json_field(page, field, expected_type):
    try:
        value = json.loads(page.body)[field]
    except (TypeError, ValueError, KeyError):
        raise ResponseParseError from None
    _require(isinstance(value, expected_type))
    return value


def _make_records_parser(field, *keys):
    def parse_records(page):
        records = [
            item if isinstance(item, dict) else {}
            for item in _get_json_field(page, field, list)
        ]
        return {"items": [tuple(map(record.get, keys)) for record in records]}

    return parse_records


def _none_if_incomplete(*values):
    return None if None in values else values


def _parse_tab_index(page):
    root = _parse_html(page)
    tab_bar = _require(root.one("ul", exactly="nav nav-tabs products"))
    brand_list = _require(
        root.one("div", has="bd").one("div", exactly="brand-list-xs brand-box-xs")
    )
    tiles = [tile for tile in brand_list.children if tile.name == "div"]
    return {
        "tabs": [(tab["data-rel"], tab.text) for tab in tab_bar.each("a")],
        "items": [
            _none_if_incomplete(t.one("img")["alt"], ([None] + t.classes)[-1])
            for t in tiles
        ],
    }


def _parse_tab_brand(page):
    carousel = _require(_parse_html(page).one("div", exactly="carousel product-list"))
    links = [box.one("a") for box in carousel.each("div", has="product-box")]
    return {
        "items": [
            (link["data-rel"], link["data-name"]) if link else None for link in links
        ]
    }


def _parse_brand_index(page):
    container = _require(_parse_html(page).one("div", exactly="row mt-3 g-3 pb-5"))
    tiles = container.each("div", has="kc-brand")
    return {
        "items": [
            _none_if_incomplete(tile.one("h1").text, tile.one("a")["href"])
            for tile in tiles
        ]
    }


def _parse_brand_page(page):
    container = _require(_parse_html(page).one("div", has="kc-product-items"))
    items = container.each("div", exactly="col-6 col-lg-3 col-md-4")
    return {
        "items": [
            _none_if_incomplete(i.one("h1").text, i.one("div", 1, has="mb-3").text)
            for i in items
        ]
    }


def _parse_grid_page(page):
    root = _parse_html(page)
    cards = _require(root.one("div", id="productgrid")).each(
        "div", exactly="hot-recommend-item line"
    )
    links = [card.one("a", has="gtm-product-alink") for card in cards]
    keys = ["data-name", "data-price", "data-brand", "data-variant"]
    next_button = root.one("ul", id="pagination").one("li", -2)
    onclick_parts = (next_button.one("a")["onclick"] or "").split("'")
    _, separator, query = (
        onclick_parts[1].rpartition("?") if len(onclick_parts) > 2 else ("", "", "")
    )
    return {
        "items": [tuple(link[key] for key in keys) if link else None for link in links],
        "next": (
            query
            if separator and query and next_button.classes != ["disabled"]
            else None
        ),
    }


def _parse_promo_page(page):
    def parse_card(card):
        price = card.one("div", exactly="deal-price gap-3")
        return _none_if_incomplete(
            card.one("h5").text, card.one("ul", has="deal-list").text, price.text
        )

    cards = _parse_html(page).each("div", exactly="deal-card deal-card--product")
    return {"items": [parse_card(card) for card in cards]}


def _parse_market_page(page):
    def parse_card(card):
        required = _none_if_incomplete(
            card.one("a", exactly="tile-link plain")["href"],
            card.one("div", has="tile-name").one("span").text,
            card.one("div", exactly="amount tile-price").text,
        )
        return required and (
            *required,
            card.one("div", exactly="note price-prefix").text or "",
        )

    root = _parse_html(page)
    cards = _require(root.one("div", has="results")).each(
        "div", exactly="tile tile-product"
    )
    next_urls = [
        link["href"]
        for link in root.each("link")
        if "next" in (link["rel"] or "").split()
    ]
    return {
        "items": [parse_card(card) for card in cards],
        "next": (next_urls and next_urls[0]) or None,
    }


def _parse_product_page(page):
    table = _require(_parse_html(page).one("div", id="item-detail")).one("table")
    rows = [row for row in table.each("tr") if "內容量" in (row.one("td").text or "")]
    return {
        "has_table": bool(table),
        "value": rows[0].one("td", 1).text if rows else None,
    }


def _parse_flyer_file(page):
    _require(page.content is not None)
    return {"value": page.content}


_PARSERS = {
    "category_list": _make_records_parser("data", "name_zh"),
    "brand_list": _make_records_parser(
        "data", "brand_category_name_zh", "name_zh", "brand_id"
    ),
    "brand_products": _make_records_parser(
        "data", "brand_sub_category_name_zh", "name_zh", "capacity"
    ),
    "collection": _make_records_parser("products", "title"),
    "tab_index": _parse_tab_index,
    "tab_brand": _parse_tab_brand,
    "spec_reply": lambda page: {
        "value": parse(_get_json_field(page, "html", str)).one("span").text
    },
    "brand_index": _parse_brand_index,
    "brand_page": _parse_brand_page,
    "grid_page": _parse_grid_page,
    "promo_page": _parse_promo_page,
    "market_page": _parse_market_page,
    "category_tree": lambda page: {"value": _get_json_field(page, "categories", list)},
    "product_page": _parse_product_page,
    "flyer_landing": lambda page: {
        "value": _require(_parse_html(page).one("div", has="custom")).one("iframe")[
            "src"
        ]
    },
    "flyer_viewer": lambda page: {
        "value": _parse_html(page).one("meta", property="og:title")["content"]
    },
    "flyer_file": _parse_flyer_file,
}
