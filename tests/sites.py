"""Test data builders for synthetic crawls, pages and tables."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from html import escape
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfspark.schemas import TABLE_SCHEMAS

START = datetime(2025, 9, 1, 8)
NO_RESULTS = "未有任何商品相符。"
ERROR_PAGE = "<html><body><h2>503</h2><p>try later<hr></body></html>"


def at(minutes):
    return START + timedelta(minutes=minutes)


def write_table(path, name, rows):
    schema = pa.schema(
        field.with_nullable(True) for field in to_arrow_schema(TABLE_SCHEMAS[name])
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class TablesBuilder:
    """Accumulates rows for all input tables and writes them as Parquet."""

    def __init__(self):
        self.rows = defaultdict(list)
        self.ids = count(1)

    def add(self, table, **row):
        self.rows[table].append(row)
        return row

    def rules(self, ruleset, *rules):
        for priority, (keyword, value, *manufacturer) in enumerate(rules, 1):
            rule = {
                "keyword": keyword,
                "value": value,
                "manufacturer": (manufacturer or [None])[0],
            }
            self.add("keyword_rules", ruleset=ruleset, priority=priority * 10, **rule)

    def crawl(self, layout, site="Shop", started=0, registered=True):
        crawl = CrawlBuilder(self, next(self.ids), site)
        if registered:
            site_fields = {
                "site": site,
                "company": crawl.company,
                "base_url": crawl.base,
            }
            self.add(
                "crawls",
                crawl_id=crawl.id,
                layout=layout,
                started_at=at(started),
                **site_fields,
            )
        return crawl

    def write(self, output_dir):
        for name in TABLE_SCHEMAS:
            write_table(f"{output_dir}/{name}.parquet", name, self.rows[name])
        return str(output_dir)


class CrawlBuilder:
    def __init__(self, tables, crawl_id, site):
        self.tables = tables
        self.id = crawl_id
        self.site = site
        self.company = f"{site}量販"
        self.base = f"https://{site.lower()}.example"
        self._category_numbers = count(1)

    def category(self, code, label="飲料"):
        category_no = next(self._category_numbers)
        self.tables.add(
            "crawl_categories",
            crawl_id=self.id,
            category_no=category_no,
            label=label,
            code=code,
        )

    def land(self, kind, url, body=None, status=200, minute=0, delay=1, **columns):
        """Add a response row, prefixing the crawl's base URL if `url` starts with a slash."""
        defaults = {
            "response_id": next(self.tables.ids),
            "crawl_id": self.id,
            "site": self.site,
            "kind": kind,
            "url": self.base + url if url.startswith("/") else url,
            "form": "",
            "http_status": status,
            "body": json.dumps(body) if isinstance(body, (dict, list)) else body,
            "fetched_at": at(minute),
            "landed_at": at(minute + delay),
        }
        return self.tables.add("responses", **{**defaults, **columns})


def tag(name, content="", css=None, **attributes):
    html_attrs = {
        "class": css,
        **{key.replace("_", "-"): value for key, value in attributes.items()},
    }
    rendered_attrs = "".join(
        f' {k}="{escape(v)}"' for k, v in html_attrs.items() if v is not None
    )
    return f"<{name}{rendered_attrs}>{content}</{name}>"


def grid_card(title, brand=None, price="99", spec="1kg"):
    attrs = {
        "data_name": title,
        "data_brand": brand,
        "data_price": price,
        "data_variant": spec,
    }
    return tag(
        "div", tag("a", css="gtm-product-alink", **attrs), "hot-recommend-item line"
    )


def grid_page(*cards, query=None, button="next", onclick=None):
    handler = onclick or (query and f"go('/list?{query}')")
    buttons = tag("li", tag("a", onclick=handler), button) + tag("li", css="last")
    return tag("div", "".join(cards), id="productgrid") + tag(
        "ul", buttons, id="pagination"
    )


def promo_card(title, price="$99元", promo=""):
    parts = (
        tag("h5", title)
        + tag("ul", promo, "deal-list")
        + tag("div", price, "deal-price gap-3")
    )
    return tag("div", parts, "deal-card deal-card--product")


def market_card(url, title, price="$99", promo=None):
    parts = [
        tag("a", css="tile-link plain", href=url),
        tag("div", tag("span", title), "tile-name"),
        tag("div", price, "amount tile-price"),
        "" if promo is None else tag("div", promo, "note price-prefix"),
    ]
    return tag("div", "".join(parts), "tile tile-product")


def market_page(*cards, next_url=None):
    link = (
        ""
        if next_url is None
        else f'<link rel="prefetch next" href="{escape(next_url)}">'
    )
    return link + tag("div", "".join(cards), "wide results")


def tree_node(name, code, *children):
    return {
        "displayName": {"zh_TW": name},
        "shopCategoryKey": code,
        "children": list(children),
    }


def flyer_landing(iframe_url):
    return tag("div", tag("iframe", src=iframe_url), "block custom")
