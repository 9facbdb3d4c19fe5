"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed documents and the database password.
"""

from tests.sites import (
    ERROR_PAGE,
    NO_RESULTS,
    TablesBuilder,
    at,
    flyer_landing,
    grid_card,
    grid_page,
    market_card,
    market_page,
    promo_card,
    tag,
    tree_node,
)

PASSWORD = "made-up-password"

EDGE_CASE_TITLES = [
    "綠茶(無糖)(600ml)",
    "布丁茶(100g(3入))特價",
    "茶))",
    "茶))(",
    "茶\n(1L)",
    "茶(1L)\n",
    "　【Shop量販】 山泉醬油 ５００ ML x2【Shop量販】 ",
    "a.*b 咖啡 5 large 🎁",
    "餅乾" * 600 + "茶 1.5Kg",
    "",
]


def build():
    tables = TablesBuilder()
    for add_rows in (
        _add_keyword_rules,
        _add_brand_api_crawls,
        _add_tabbed_crawls,
        _add_collection_crawls,
        _add_brand_page_crawls,
        _add_grid_crawls,
        _add_promo_crawls,
        _add_marketplace_crawls,
        _add_category_trees,
        _add_product_pages,
        _add_flyer_crawls,
        _add_orphan_responses,
        _add_rule_files,
        _add_product_cards,
        _add_stored_products,
        _add_catalog_entries,
        _pages,
    ):
        add_rows(tables)
    tables.rows["responses"] += tables.rows["responses"][::7]
    tables.rows["product_cards"] += tables.rows["product_cards"][::3]
    for rows in tables.rows.values():
        rows.reverse()
    return tables


def _add_keyword_rules(tables):
    tables.rules(
        "product2category",
        ("油", "油"),
        ("醬油", "醬料"),
        ("茶", "飲品"),
        ("咖啡", "飲品"),
        ("it's", "'\\"),
        ("水", ""),
    )
    tables.rules("product2subcategory", ("鮮奶", "鮮乳"), ("茶", "茶"), ("", "其他"))
    tables.rules("subcategory2category", ("鮮乳", "乳品"), ("茶", "飲品"))
    filler_rules = [(f"牌{number}號", f"牌{number}", "雜牌") for number in range(70)]
    tables.rules(
        "product2brand2manufacturer",
        ("山泉", "山泉", "山泉食品"),
        (".*", "星", None),
        ("100%", "", "無名"),
        ("山泉", "遲", "遲"),
        *filler_rules,
    )


def _add_brand_api_crawls(tables):
    def make_brand(category, name, brand_id):
        return {
            "brand_category_name_zh": category,
            "name_zh": name,
            "brand_id": brand_id,
        }

    names = ["茶", "油", None, "茶", " 乳 "]
    categories = {"data": [*({"name_zh": name} for name in names), {}, None, 7]}
    brands = [
        make_brand("茶", "甲", "1"),
        make_brand("米", "乙", "2"),
        make_brand(None, "丙", "3"),
    ]
    brands += [
        make_brand("茶", None, "4"),
        make_brand("茶", "丁", None),
        make_brand(" 乳 ", "戊", ""),
    ]
    brands += [
        make_brand("茶", "己", "5"),
        make_brand("茶", "庚", "6"),
        make_brand("茶", "辛", "7"),
    ]
    product = {"name_zh": "綠茶", "capacity": "1L", "tags": [{"name_zh": "x"}]}

    crawl = tables.crawl("brand_api", "Maker")
    crawl.land("category_list", "/api/brand-category-list", categories)
    crawl.land(
        "brand_list", "/api/brand-list-by-all-sort", {"data": brands}, status=None
    )
    products_path = "/api/product-list-by-brand-id/"
    crawl.land(
        "brand_products", f"{products_path}1", {"data": [product, product, {}, None]}
    )
    crawl.land("brand_products", f"{products_path}2", {"data": [product]})
    crawl.land(
        "brand_products", f"{products_path}4", '{"data": [{"name_zh": "x"}]} trailing'
    )
    crawl.land(
        "brand_products", f"{products_path}5", '{"data": [{"name_zh": "x"}], "more": '
    )
    crawl.land("brand_products", f"{products_path}6", "{'data': []}")
    crawl.land("brand_products", f"{products_path}7", [{"data": [product]}])
    crawl.land("brand_products", products_path, {"data": [product]})

    for brand_list in ({"data": []}, {"data": None}, {"error": "busy"}):
        crawl = tables.crawl("brand_api", "Maker")
        crawl.land("category_list", "/api/brand-category-list", categories)
        crawl.land("brand_list", "/api/brand-list-by-all-sort", brand_list)
    tables.crawl("brand_api", "Maker").land(
        "category_list", "/api/brand-category-list", categories
    )


def _add_tabbed_crawls(tables):
    def make_tile(css, brand):
        return tag(
            "div", tag("div", f'<img alt="{brand}">' if brand else "", "logo t1"), css
        )

    def make_product_box(product_id, name):
        return tag(
            "div", tag("a", data_rel=product_id, data_name=name), "item product-box"
        )

    tabs = [("", "全部"), (None, "無"), ("t1", "茶"), ("t2", "油"), ("t1", " 新茶")]
    tab_bar = tag(
        "ul",
        "".join(tag("a", label, data_rel=code) for code, label in tabs),
        "nav nav-tabs products",
    )
    tiles = [
        ("x t9", "乙"),
        ("x t1", "甲"),
        ("t2", "乙"),
        ("x t2", "甲"),
        ("x t9", "甲"),
    ]
    tiles += [(None, "丙"), (" ", "丁"), ("t1", None), ("t1", "A &amp; B")]
    brand_list = tag(
        "div", "".join(make_tile(*tile) for tile in tiles), "brand-list-xs brand-box-xs"
    )
    boxes = [
        make_product_box("1", "綠茶"),
        make_product_box(None, "無號"),
        make_product_box("1", None),
        make_product_box("2", "紅茶"),
    ]
    boxes += [
        make_product_box("3", "奶茶"),
        tag("div", css="product-box"),
        make_product_box("4", "花茶"),
        make_product_box("", "空號"),
    ]

    crawl = tables.crawl("tabbed", "Tabs")
    crawl.land("tab_index", "/brands.html", tab_bar + tag("div", brand_list, "bd"))
    crawl.land(
        "tab_index",
        "/old.html",
        tab_bar.replace("茶", "舊") + tag("div", brand_list, "bd"),
    )
    crawl.land(
        "tab_brand",
        "/brands-甲.html",
        tag("div", "".join(boxes), "carousel product-list"),
    )
    crawl.land(
        "tab_brand", "/brands-乙.html", tag("div", boxes[0], "product-list carousel")
    )
    spec_responses = {
        "1": {"html": "<p><span>1<b>L</span><span>x"},
        "2": {"html": ""},
        "3": {"ok": 1},
    }
    for product_id, body in spec_responses.items():
        form = f"action=GetProductData&pdID={product_id}"
        crawl.land("spec_reply", "/api.html", body, form=form)
    tables.crawl("tabbed", "Tabs").land(
        "tab_index", "/brands.html", tab_bar + brand_list
    )
    tables.crawl("tabbed", "Tabs").land(
        "tab_index", "/brands.html", tag("div", brand_list, "bd")
    )


def _add_collection_crawls(tables):
    crawl = tables.crawl("collections", "Own")
    for code, label in zip(
        ["a", "a", "", None, "b", "c"], ["茶", None, "空", "無", "舊", "壞"]
    ):
        crawl.category(code, label)
    url_template = "/collections/{}/search_products.json?page=1&per=1000"
    titles = ['逗,號 "引號"', " 換\n行\r\n", "\\", None]
    crawl.land(
        "collection",
        url_template.format("a"),
        {"products": [{"title": t} for t in titles]},
    )
    crawl.land(
        "collection",
        url_template.format("c"),
        {"products": [{"title": "舊茶"}]},
        delay=999,
    )
    crawl.land("collection", url_template.format("c"), None, status=None, minute=2)


def _add_brand_page_crawls(tables):
    def make_tile(brand, href):
        return tag("div", tag("a", tag("h1", brand), href=href), "col kc-brand")

    def make_item(name, *details):
        blocks = "".join(tag("div", detail, "small mb-3") for detail in details)
        return tag("div", tag("h1", name) + blocks, "col-6 col-lg-3 col-md-4")

    crawl = tables.crawl("brand_pages", "Dairy")
    tiles = (
        make_tile("甲", "/a")
        + make_tile("無連結", None)
        + make_tile(" 甲 ", "/a")
        + make_tile("乙", "/b")
    )
    crawl.land("brand_index", "/Product", tag("div", tiles, "row mt-3 g-3 pb-5"))
    items = (
        make_item("低脂鮮奶", "冷藏", "\n\t容 量： 936 ml　")
        + make_item("茶", "冷藏")
        + make_item("", "", "")
    )
    crawl.land(
        "brand_page",
        "/a",
        tag("div", items + make_item("餅", "x", "y"), "row kc-product-items"),
    )


def _add_grid_crawls(tables):
    crawl = tables.crawl("grid")
    for code in ("tea", "loop", "tea", "tea?p=2", "gone", "off", "odd", "", None):
        crawl.category(code)
    first_page_cards = [
        ("Acme 茶", ""),
        ("綠茶", "Acme"),
        ("紅茶", "Acme Plus"),
        ("Acme 風茶", "Bolt"),
    ]
    second_page_cards = [
        ("奶茶", "Bolt"),
        ("Bolt 茶", "null"),
        ("冰茶", "Ac"),
        (None, "Nil"),
    ]
    second_page_cards += [
        ("餅乾", "Cookie"),
        ("Cookie 茶", None),
        ("茶 100%", "Juice"),
        ("茶.*", ""),
    ]
    second_page_cards += [("水", "Aqua"), ("it's", "Q")]
    bad_card = tag("div", tag("a", css="wish"), "hot-recommend-item line")
    first_page = grid_page(
        *(grid_card(*card) for card in first_page_cards), bad_card, query="p=2"
    )
    crawl.land(
        "grid_page",
        "/zh/tea",
        f"<!-- {grid_page(grid_card('假茶', 'Fake'))} -->{first_page}",
    )
    second_page = grid_page(
        *(grid_card(*card) for card in second_page_cards),
        query="v=1?p=3",
        button="x disabled",
    )
    crawl.land("grid_page", "/zh/tea?p=2", second_page)
    crawl.land("grid_page", "/zh/tea?p=3", ERROR_PAGE, status=503)
    crawl.land("grid_page", "/zh/tea?p=2?p=3", grid_page(grid_card("深茶", "Deep")))
    crawl.land(
        "grid_page", "/zh/tea", grid_page(grid_card("表單茶", "Form")), form="a=1"
    )
    crawl.land("grid_page", "/zh/loop", grid_page(query="p=2"))
    crawl.land("grid_page", "/zh/loop?p=2", grid_page(grid_card("山泉茶"), query="p=2"))
    crawl.land("grid_page", "/zh/off", grid_page(query="p=2", button="disabled"))
    crawl.land("grid_page", "/zh/odd", grid_page(onclick="go('/list?p=2)"))
    crawl.land("grid_page", "/zh/unlinked", grid_page(grid_card("孤茶", "Alone")))

    recrawl = tables.crawl("grid", started=60)
    recrawl.category("tea")
    recrawl.land("grid_page", "/zh/tea", grid_page(grid_card("Bolt 茶", "")), minute=60)
    tables.crawl("grid", started=60)


def _add_promo_crawls(tables):
    crawl = tables.crawl("promos")
    for code in ("deals", "error", "timeout", "deals"):
        crawl.category(code)
    prices = ["$1,299", "１２９元", "售完", "9" * 20, "007"]
    cards = [
        promo_card(*card, "<li>買1<li>送1")
        for card in zip(EDGE_CASE_TITLES, prices * 2)
    ]
    card_in_script = f"<script>'{promo_card('假茶')}'</script>"
    bad_card = tag("div", tag("h5", "無價茶"), "deal-card deal-card--product")
    crawl.land("promo_page", "/deals", promo_card("舊茶"))
    crawl.land(
        "promo_page",
        "/deals",
        card_in_script + bad_card + "".join(cards).replace("div", "DIV"),
    )
    crawl.land("promo_page", "/error", ERROR_PAGE, status=404)
    crawl.land("promo_page", "/timeout", None, status=None)


def _add_marketplace_crawls(tables):
    crawl = tables.crawl("marketplace")
    for code in ("long", "cycle", "joins", "empty", "cut"):
        crawl.category(code)
    sponsored_card = market_card("https://p.example/ad", "廣告茶", promo="滿額折")

    def add_page(path, next_path, *cards):
        next_url = next_path and f"{crawl.base}/category/{next_path}"
        body = market_page(*cards, sponsored_card, next_url=next_url)
        crawl.land("market_page", f"/category/{path}", body, minute=len(path))

    add_page(
        "long",
        "long/2",
        *(market_card(f"u{n}", title) for n, title in enumerate(EDGE_CASE_TITLES)),
    )
    for number in range(2, 140):
        add_page(
            f"long/{number}",
            f"long/{number + 1}",
            market_card(f"u{number}", f"牌{number}號茶"),
        )
    add_page("cycle", "b", market_card(None, "無連結茶"), market_card("", "空連結茶"))
    add_page("b", "c")
    add_page("c", "cycle", market_card("u0", "改名茶"))
    add_page("joins", "c")
    add_page("empty", "b", market_card("suggested", NO_RESULTS))
    add_page("cut", "")


def _add_category_trees(tables):
    deep_tree = tree_node("底", "deepest")
    for _ in range(120):
        deep_tree = tree_node("層", None, deep_tree)
    nodes = [
        tree_node(
            "a", "1", tree_node("b", "2", tree_node("c", "3")), tree_node("d", "")
        ),
        tree_node(None, "4", tree_node("hidden", "5")),
        {"shopCategoryKey": "6", "children": None},
        None,
        tree_node("", "7", tree_node("a", "8"), tree_node("", "9")),
        {"displayName": {"zh_TW": "a-b"}, "shopCategoryKey": "10"},
        tree_node('[引號"]', None),
        deep_tree,
    ]
    crawl_categories = [("10", "a-b"), ("old", "a-b-c"), (None, "a"), ("", "a-d")]
    crawl_categories += [("1", None), ("5", "hidden")]
    for body in (
        {"categories": nodes},
        {"categories": []},
        '{"categories": [{"displayName"',
        None,
    ):
        crawl = tables.crawl("marketplace", "Mall")
        for code, label in crawl_categories:
            crawl.category(code, label)
        if body:
            crawl.land("category_tree", "/api/shop_category", body)


def _add_product_pages(tables):
    crawl = tables.crawl("marketplace", "Mall")
    details = [
        "<table><tr><th>內容量</th></tr><tr><td>註</td><td>內容量</td></tr>"
        "<tr><td><b>內容量</b>(淨)</td><td> 1&nbsp;L</td></tr></table>",
        "<table><tr><td>內容量</td></tr><tr><td>內容量</td><td>2L</td></tr></table>",
        "<table></table><table><tr><td>內容量</td><td>3L</td></tr></table>",
        "<table><tr><td>內容量</td><td></td></tr></table>",
        "<p>詳見圖片",
    ]
    for number, detail in enumerate(details):
        crawl.land("product_page", f"/p/{number}", tag("div", detail, id="item-detail"))
    crawl.land("product_page", "/p/error", ERROR_PAGE, status=503)
    crawl.land("product_page", "/p/timeout", None, status=None)


def _add_flyer_crawls(tables):
    download_url = "https://files.example/uc?id={}&export=download"
    viewer_html = '<meta property="og:type" content="x"><meta property="og:title" content="../型錄.pdf">'
    for day, content in enumerate(
        [b"%PDF\x00\xff", b"%PDF\x00\xff", b"", b"%PDF\x00\xff", None]
    ):
        crawl = tables.crawl("flyer", "Flyer")
        time_kwargs = {"minute": day * 1440}
        link = "https://files.example/d/apreview/preview"
        crawl.land("flyer_landing", "/edm", flyer_landing(link), **time_kwargs)
        if day != 1:
            crawl.land(
                "flyer_viewer",
                "https://files.example/d/aview/view",
                viewer_html,
                **time_kwargs,
            )
        crawl.land(
            "flyer_file", download_url.format("aview"), content=content, **time_kwargs
        )
    for body in (
        flyer_landing("noslash"),
        flyer_landing(None),
        flyer_landing("/"),
        ERROR_PAGE,
    ):
        tables.crawl("flyer", "Flyer").land("flyer_landing", "/edm", body)
    tables.crawl("flyer", "Flyer")


def _add_orphan_responses(tables):
    unknown_layout = tables.crawl("catalogue_pdf")
    unknown_layout.category("tea")
    unknown_layout.land("grid_page", "/zh/tea", grid_page(grid_card("茶", "X")))
    unregistered = tables.crawl("marketplace", "Ghost", registered=False)
    unregistered.category("a")
    unregistered.land(
        "market_page", "/category/a", market_page(market_card("g", "鬼茶")), delay=61
    )
    unregistered.land(
        "sitemap", "/sitemap.xml", "<urlset/>\u2028\r\n", minute=59.9999999, delay=60
    )


def _add_rule_files(tables):
    db_config = f'"db": {{"password": "{PASSWORD}"}}, "db_table_name": "goods"'
    brand_rules_key = '"product2brand2manufacturer"'
    contents = [
        None,
        f'{{{db_config}, "product2category": {{"茶": "飲品", "a.b\\"\\\\": "x", "\\u8336": "茶類"}},'
        f' {brand_rules_key}: {{"甲": {{"A": "1", "B": "2", "A": "3"}}, "空": {{}}, "乙": {{"C": ""}}}}}}',
        f'{{{db_config}, "product2category": {{"茶": "飲',
        f'{{{brand_rules_key}: {{"乙": {{"C": "新"}}, "空": {{"D": "d"}}, "甲": {{}}}},'
        ' "product2category": {"": "", "茶": "茶類"}, "product2subcategory": {"茶": "7"}}',
        '{"product2category": 1, "subcategory2category": {"x": 1, "x": "y"},'
        ' "product2category": {"z": "{}"}}',
        "{}",
        '{"product2category": {"茶": 7}}',
        '{"product2category": {"茶": null}}',
        '{"product2category": null}',
        '{"product2category": "{\\"茶\\": \\"x\\"}"}',
        '{"product2category": [{"茶": "x"}]}',
        f'{{{brand_rules_key}: {{"甲": "A"}}}}',
        f'{{{brand_rules_key}: {{"甲": {{"A": "1", "B": 2}}}}}}',
        '{"product2category": {"茶": "x"}} trailing',
        "{'product2category': {}}",
        '[{"product2category": {"茶": "x"}}]',
        "null",
        "",
        '{"product2category": {"末": "尾"}}',
    ]
    for file_id, content in enumerate(contents):
        saved_at = at(file_id // 2)
        tables.add(
            "rule_files",
            file_id=file_id,
            site="Shop",
            saved_at=saved_at,
            content=content,
        )
    tables.add(
        "rule_files", file_id=99, site="Mall", saved_at=at(0), content=contents[1]
    )


def _add_product_cards(tables):
    brands = ["Acme", "null", None, "", "Acme Plus", " ", "山泉"]
    prices = ["$1,299", "４３元", None, "9" * 20, "99.0"]
    urls = ["u1", "u2", None, "", "u1", "stored"]
    titles = [*EDGE_CASE_TITLES, None, "Acme 茶", "it's 100%"]
    for card_id in range(78):
        site = "Shop" if card_id % 4 else "Mall"
        tables.add(
            "product_cards",
            card_id=card_id,
            site=site,
            company=f"{site}量販",
            layout=("grid", "promos", "marketplace")[card_id % 3],
            title=titles[card_id % 13],
            site_brand=brands[card_id % 7],
            price=prices[card_id % 5],
            request_url=urls[card_id // 3 % 6],
            seen_at=at(-(card_id // 9)),
            landed_at=at(0),
        )


def _add_stored_products(tables):
    def add_product(
        day,
        name,
        price,
        spec="600ml",
        site="Shop",
        category="飲品",
        brand="山泉",
        url=None,
    ):
        tables.add(
            "stored_products",
            id=10_000 - next(tables.ids),
            crawler_name=f"{site}.py",
            request_url=url,
            source="爬蟲",
            retailer=f"Online_{site}",
            product_name=name,
            category=category,
            brand=brand,
            manufacturer=brand and f"{brand}食品",
            spec=spec,
            price=price,
            create_date=at(day * 1440),
            create_user_id="loader",
        )

    prices = ["$30", "30.0", "補貨中", "３５元", "3,500", "35", "0", None, "30"]
    for day, price in enumerate(prices):
        add_product(day, "山泉綠茶", price, url="stored")
    add_product(8, "山泉綠茶", "31")
    add_product(3, "山泉 綠茶 600 ML", "$28", spec="600 ml", site="Mall", url="u3")
    add_product(8, "山泉綠茶", "160", spec="0.6L*6入", site="Mall")
    add_product(1, "山泉醬油", "99", spec=None, category="醬料")
    add_product(2, "山泉醬油", "9" * 20, spec="", category=None, brand=None)
    add_product(2, "餅乾", "50", spec="1,000公克x2", category="", brand="")
    add_product(2, "", "10")
    add_product(2, None, "10")


def _add_catalog_entries(tables):
    def add_export(company, day, *products):
        for brand, product, spec in products:
            entry = {"brand": brand, "product": product, "spec": spec, "category": ""}
            tables.add(
                "catalog_entries", company=company, exported_at=at(day * 1440), **entry
            )

    tea = ("山泉", "山泉綠茶", "600ml")
    milk = ("山泉", "低脂鮮奶", None)
    add_export("山泉食品", 0, tea, tea, milk, (None, None, None))
    add_export("山泉食品", 1, tea, ("山泉", "醬油", ""), ("山泉", "茶", ""))
    add_export("山泉食品", 2, tea, milk, ("山泉", "醬油", ""), ("山泉", "茶", ""))
    add_export('引"號,公司', 1, ("", ' 換\n行, "x" \\', "\r"), ("#", "", " "))


def _pages(tables):
    pages = [
        None,
        "",
        "<h1>只有標題",
        "<nav></nav><h1>空</h1>",
        "<!-- <nav><li><a>假</a></nav> --><NAV><ul><li><a HREF='/a?x=1&amp;y=2'> A&lt;</a><a>B</a>"
        "<li>無<li><b><a>C</b>D</span></li><li>尾</ul></NAV><nav><li><a>後</a></nav>",
        "<nav><li><script>'<a>假</a>'</script><a href>E<style>a{}</style><!-- x -->F",
    ]
    for page_id, html in enumerate(pages):
        tables.add("pages", page_id=page_id, html=html)
