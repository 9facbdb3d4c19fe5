"""Expected rows for the rule queries. Each public function is named after its query."""

import json
from collections import Counter, defaultdict
from itertools import pairwise

from tests.brute_force import crawls, labels
from tests.brute_force.tables import group_by, rules, table

BRAND_RULES = "product2brand2manufacturer"
RULESETS = {
    "product2category",
    "product2subcategory",
    "subcategory2category",
    BRAND_RULES,
}


def _is_object_of(value, predicate):
    return isinstance(value, dict) and all(map(predicate, value.values()))


def _is_string_map(value):
    return _is_object_of(value, lambda item: isinstance(item, str))


def _iter_valid_files(data_dir):
    for file in sorted(
        table(data_dir, "rule_files"), key=lambda f: (f.saved_at, f.file_id)
    ):
        try:
            fields = json.loads(file.content).items()
        except (TypeError, ValueError, AttributeError):
            continue
        rulesets = {name: value for name, value in fields if name in RULESETS}
        if all(
            (
                _is_object_of(value, _is_string_map)
                if name == BRAND_RULES
                else _is_string_map(value)
            )
            for name, value in rulesets.items()
        ):
            yield file, rulesets


def _flatten_rules(rulesets):
    for name, entries in rulesets.items():
        for priority, (keyword, value) in enumerate(entries.items(), 1):
            for result in (
                list(value.items())[:1] if name == BRAND_RULES else [(value, None)]
            ):
                yield name, priority, keyword, *result


def load_rules(data_dir):
    return [
        (f.file_id, *rule)
        for f, rulesets in _iter_valid_files(data_dir)
        for rule in _flatten_rules(rulesets)
    ]


def export_keywords(data_dir):
    for file, rulesets in _iter_valid_files(data_dir):
        keywords = [keyword for entries in rulesets.values() for keyword in entries]
        yield from ((file.file_id, *line) for line in enumerate(keywords, 1))


def rule_file_changes(data_dir):
    nulls = None, None
    for versions in group_by(
        _iter_valid_files(data_dir), lambda version: version[0].site
    ).values():
        for (_, previous), (file, current) in pairwise(versions):
            old, new = (
                {(r[0], r[2]): r[3:] for r in _flatten_rules(s)}
                for s in (previous, current)
            )
            for key in old.keys() | new.keys():
                change = (
                    "added"
                    if key not in old
                    else "relabelled" if key in new else "removed"
                )
                if old.get(key) != new.get(key):
                    yield file.file_id, *key, change, *old.get(key, nulls), *new.get(
                        key, nulls
                    )


def _learned(data_dir, cards):
    sorted_cards = sorted(
        {c.card_id: c for c in cards}.values(), key=lambda c: (c.seen_at, c.card_id)
    )
    products = [
        (card.title, "" if card.site_brand == "null" else card.site_brand)
        for card in sorted_cards
        if card.layout == "grid"
        and labels.label(rules(data_dir, "product2category"), card.title)
    ]
    assignments = labels.assign_and_learn_brands(rules(data_dir, BRAND_RULES), products)
    learned_brands = [brand for brand, _, adds_rule in assignments if adds_rule]
    priorities = [
        rule.priority
        for rule in table(data_dir, "keyword_rules")
        if rule.ruleset == BRAND_RULES
    ]
    return [
        (BRAND_RULES, n, b, b, b)
        for n, b in enumerate(learned_brands, max(priorities, default=0) + 1)
    ]


def learn_brand_rules(data_dir):
    by_site = group_by(table(data_dir, "product_cards"), lambda card: card.site)
    return [
        (site, *rule)
        for site, cards in by_site.items()
        for rule in _learned(data_dir, cards)
    ]


def _drop_redundant_proposals(proposals):
    """Drop each (keyword, ...) proposal whose keyword contains an earlier proposal's keyword."""
    keywords = [proposal[0] for proposal in proposals]
    return [
        p for n, p in enumerate(proposals) if not any(k in p[0] for k in keywords[:n])
    ]


def save_rules(data_dir):
    active_rules = [
        tuple(vars(rule).values()) for rule in table(data_dir, "keyword_rules")
    ]
    adopted = _drop_redundant_proposals(
        [rule[3:] for rule in sorted(learn_brand_rules(data_dir))]
    )
    next_priority = (
        max((rule[1] for rule in active_rules if rule[0] == BRAND_RULES), default=0) + 1
    )
    return active_rules + [
        (BRAND_RULES, priority, *rule)
        for priority, rule in enumerate(adopted, next_priority)
    ]


def _get_sorted_crawls(data_dir, layout):
    layout_crawls = (
        crawl for crawl in crawls.replays(data_dir) if crawl.layout == layout
    )
    return sorted(layout_crawls, key=lambda crawl: (crawl.started_at, crawl.crawl_id))


def adopt_learned_rules(data_dir):
    layouts = "grid", "promos", "marketplace"
    grids, promos, marketplaces = (
        _get_sorted_crawls(data_dir, layout) for layout in layouts
    )
    adopted = _drop_redundant_proposals(
        [(row[6], c.crawl_id) for c in grids for row in c.rows if row[-1]]
    )
    numbered_rules = [
        (keyword, rule_no, None) for rule_no, (keyword, _) in enumerate(adopted, 1)
    ]
    merged = rules(data_dir, BRAND_RULES) + numbered_rules
    category_rules = rules(data_dir, "product2category")
    categorized = (
        [p for p in crawl.stated if labels.label(category_rules, p[0])]
        for crawl in grids
    )
    match_counts = (
        Counter(
            match[0]
            for products in categorized
            for match in labels.assign_and_learn_brands(merged, products)
        ),
        Counter(
            labels.label(merged, title) for crawl in promos for title, _ in crawl.stated
        ),
        Counter(
            labels.label(merged, row[7]) for crawl in marketplaces for row in crawl.rows
        ),
    )
    return [
        (n, *rule, *(counts[n] for counts in match_counts))
        for n, rule in enumerate(adopted, 1)
    ]


def _run_site(rulesets, site_crawls):
    """Return the labels of the listed cards and the source crawl of each learned brand.

    Learned brands are added to ``rulesets`` in place.
    """
    by_ruleset = group_by(_flatten_rules(rulesets), lambda rule: rule[0])
    category_rules, brand_rules = (
        [rule[2:] for rule in by_ruleset[name]]
        for name in ("product2category", BRAND_RULES)
    )
    categorized = [
        ((crawl.crawl_id, *position), category, product)
        for crawl in site_crawls
        for position, product in zip(crawl.places, crawl.stated)
        if (category := labels.label(category_rules, product[0]))
    ]
    assignments = labels.assign_and_learn_brands(
        brand_rules, [product for *_, product in categorized]
    )
    card_labels, source_crawl_ids = {}, {}
    for (position, category, _), (brand, manufacturer, adds_rule) in zip(
        categorized, assignments
    ):
        if brand:
            card_labels[position] = category, brand, manufacturer
        if adds_rule:
            rulesets.setdefault(BRAND_RULES, {})[brand] = {brand: brand}
            source_crawl_ids[BRAND_RULES, brand] = position[0]
    return card_labels, source_crawl_ids


def update_settings_files(data_dir):
    grids = group_by(_get_sorted_crawls(data_dir, "grid"), lambda crawl: crawl.site)
    for site, rulesets in {
        file.site: rulesets for file, rulesets in _iter_valid_files(data_dir)
    }.items():
        _, source_crawl_ids = _run_site(rulesets, grids[site])
        yield from (
            (site, *rule, source_crawl_ids.get((rule[0], rule[2])))
            for rule in _flatten_rules(rulesets)
        )


def rerun_edited_settings(data_dir):
    grids = group_by(_get_sorted_crawls(data_dir, "grid"), lambda c: c.site)
    nulls = (None,) * 3
    for site, versions in group_by(
        _iter_valid_files(data_dir), lambda version: version[0].site
    ).items():
        rulesets, latest_rulesets = versions[0][1], versions[-1][1]
        old, new = (
            {(r[0], r[2]): r[3:] for r in _flatten_rules(s)}
            for s in (rulesets, latest_rulesets)
        )
        before, _ = _run_site(rulesets, grids[site])
        for name, keyword in [*old.keys() - new.keys(), *new]:
            if (name, keyword) not in new:
                del rulesets[name][keyword]
            elif old.get((name, keyword)) != new[name, keyword]:
                rulesets.setdefault(name, {})[keyword] = latest_rulesets[name][keyword]
        after, _ = _run_site(rulesets, grids[site])
        yield from (
            (*p, *before.get(p, nulls), *after.get(p, nulls)) for p in before | after
        )


def brand_rules_from_catalogs(data_dir):
    manufacturers = defaultdict(set)
    active_rules = rules(data_dir, BRAND_RULES)
    for entries in group_by(
        table(data_dir, "catalog_entries"), lambda e: e.company
    ).values():
        latest_export = max(entry.exported_at for entry in entries)
        for entry in entries:
            if entry.brand and entry.exported_at == latest_export:
                manufacturers[entry.brand].add(entry.company)
    new_brands = []
    for brand, companies in manufacturers.items():
        if rule := labels.match_first_rule(active_rules, brand):
            yield brand, len(companies), "known", rule[1], None, None
        elif len(companies) > 1:
            yield brand, len(companies), "ambiguous", None, None, None
        else:
            new_brands.append(brand)
    new_brands.sort(key=lambda brand: (-len(brand), brand))
    extended_rules = active_rules + [
        (brand, rule_no, None) for rule_no, brand in enumerate(new_brands, 1)
    ]
    title_index = {"grid_page": 0, "promo_page": 0, "market_page": 1}
    pages = (
        page
        for page in crawls.landed_pages(data_dir).values()
        if page.kind in title_index
    )
    titles = (card[title_index[page.kind]] for page in pages for _, card in page.good)
    match_counts = Counter(labels.label(extended_rules, title) for title in titles)
    yield from (
        (b, 1, "added", *manufacturers[b], n, match_counts[n])
        for n, b in enumerate(new_brands, 1)
    )
