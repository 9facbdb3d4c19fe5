"""Expected rows for the price queries. Each public function is named after its query."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import geometric_mean, median_high, median_low

from tests.brute_force import labels
from tests.brute_force.tables import group_by, rules, table

UNITS = {"g": "g", "公克": "g", "克": "g", "ml": "ml", "毫升": "ml"}
KILO_UNITS = {"kg": "g", "公斤": "g", "l": "ml", "公升": "ml"}
SIZE_PATTERN = re.compile(
    rf"(?P<number>\d[\d,]*(?:\.\d+)?)\s*(?P<unit>{'|'.join(UNITS | KILO_UNITS)})"
    r"(?:\s*[*x×]\s*(?P<times>\d+)入?|\((?P<inside>\d+)入\)|(?![a-z]))",
    re.IGNORECASE,
)
FULLWIDTH_TO_ASCII_DIGITS = str.maketrans("０１２３４５６７８９", "0123456789")


def _parse_quantity(name, spec):
    match = SIZE_PATTERN.search(name) or SIZE_PATTERN.search(spec or "")
    if match:
        unit = match["unit"].lower()
        size = Decimal(match["number"].replace(",", "")) * (
            1000 if unit in KILO_UNITS else 1
        )
        pack_count = int(match["times"] or match["inside"] or 1)
        if size and pack_count:
            return (UNITS | KILO_UNITS)[unit], float(size), pack_count
    return None


def _key(data_dir, name, spec, fallback_brand):
    matching_rules = (
        rule
        for rule in rules(data_dir, "product2brand2manufacturer")
        if rule[0] in name
    )
    keyword, brand, _ = next(
        matching_rules, (fallback_brand or "", fallback_brand, None)
    )
    base_name = "".join(
        SIZE_PATTERN.sub(
            "", name.replace(keyword, "").translate(FULLWIDTH_TO_ASCII_DIGITS)
        ).split()
    )
    return (
        brand or None,
        base_name.replace("()", "").replace("（）", "") or None,
        _parse_quantity(name, spec),
    )


def _group_by_offer(data_dir):
    rows = sorted(
        table(data_dir, "stored_products"), key=lambda row: (row.create_date, row.id)
    )
    named_rows = (row for row in rows if row.product_name)
    return group_by(
        named_rows, lambda row: (row.retailer, row.product_name, row.spec or "")
    )


def _filter_valid_prices(rows):
    amounts = [
        labels.extract_integer((row.price or "").replace(",", "")) or 0 for row in rows
    ]
    return [(row, amount) for row, amount in zip(rows, amounts) if 0 < amount < 10**9]


def _current_prices(data_dir):
    offers = {
        offer: _filter_valid_prices(rows)
        for offer, rows in _group_by_offer(data_dir).items()
    }
    global_mean = (
        int(
            geometric_mean(entry[1] for history in offers.values() for entry in history)
        )
        + 1
    )
    for offer, history in offers.items():
        deduped_amounts, last_seen = [], {}
        for row, amount in history:
            if row.create_date - last_seen.get(amount, datetime.min) > timedelta(
                hours=12
            ):
                deduped_amounts.append(amount)
            last_seen[amount] = row.create_date
        if deduped_amounts:
            medians = median_high(deduped_amounts), median_low(deduped_amounts)
            baseline = min(
                medians,
                key=lambda amount: max(amount / global_mean, global_mean / amount),
            )
            yield offer, *[
                entry for entry in history if baseline < 10 * entry[1] < 100 * baseline
            ][-1]


def unit_prices(data_dir):
    for offer, row, amount in _current_prices(data_dir):
        quantity = _parse_quantity(*offer[1:])
        unit_fields = (
            (*quantity, 100 * amount / (quantity[1] * quantity[2]))
            if quantity
            else [None] * 4
        )
        yield *offer, row.create_date, row.id, row.brand, amount, *unit_fields


def compare_retailers(data_dir):
    by_retailer = group_by(table(data_dir, "stored_products"), lambda row: row.retailer)
    last_load = {
        retailer: max(row.create_date for row in rows)
        for retailer, rows in by_retailer.items()
    }
    sorted_prices = sorted(
        _current_prices(data_dir), key=lambda entry: (entry[1].create_date, entry[1].id)
    )
    latest_prices = {
        (_key(data_dir, name, spec, row.brand), retailer): (
            amount,
            retailer,
            row.create_date,
        )
        for (retailer, name, spec), row, amount in sorted_prices
    }
    for key, offers in group_by(latest_prices.items(), lambda item: item[0][0]).items():
        ranked = sorted(
            offer
            for _, offer in offers
            if last_load[offer[1]] - offer[2] <= timedelta(days=14)
        )
        if None not in key and len(ranked) > 1:
            yield *key[:2], *key[2], len(ranked), ranked[0][0], ranked[-1][0], *ranked[
                0
            ][1:]


def match_offers_to_catalog(data_dir):
    entries = sorted(
        (entry for entry in table(data_dir, "catalog_entries") if entry.product),
        key=lambda e: (e.exported_at, e.company, e.product, e.spec is not None, e.spec),
    )
    latest_by_key = {}
    for entry in entries:
        key = _key(data_dir, entry.product, entry.spec, entry.brand)
        latest_by_key[key] = "name_and_size", entry.company, entry.product, entry.spec
        latest_by_key[key[:2]] = "name", entry.company, entry.product, entry.spec
    for offer, rows in _group_by_offer(data_dir).items():
        key = _key(data_dir, *offer[1:], rows[-1].brand)
        matches = (
            latest_by_key[k]
            for k in (key, key[:2])
            if None not in k and k in latest_by_key
        )
        yield *offer, key[0], *next(matches, ("none", None, None, None))
