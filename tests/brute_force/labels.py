"""Keyword rules, brand learning and title parsing, one value at a time."""

import re

DIGIT = "[0-9０-９]"


def match_first_rule(rules, *texts):
    """Value and manufacturer of the first of the (keyword, value, manufacturer) that matches."""
    matching = (
        rule[1:] for rule in rules if any(text and rule[0] in text for text in texts)
    )
    return next(matching, None)


def label(rules, text):
    return (match_first_rule(rules, text) or ("",))[0]


def brand(rules, text):
    return match_first_rule(rules, text) or ("", "")


def assign_and_learn_brands(rules, sightings):
    """For each (name, stated brand) in order: its brand, manufacturer and whether it teaches."""
    rules = list(rules)
    for name, stated in sightings:
        known = match_first_rule(rules, stated, name)
        teaches = bool(name and stated and not known)
        if teaches:
            rules.append((stated, stated, stated))
        yield (*((name and match_first_rule(rules, stated, name)) or ("", "")), teaches)


def split_name_and_spec(title):
    if "))" in title:
        name, opened, rest = title.partition("(")
        return name, rest[:-1] if opened else None
    name, opened, rest = title.removesuffix("\n").rpartition("(")
    is_split = (
        opened and "\n" not in name and rest.endswith(")") and ")" not in rest[:-1]
    )
    return (name, rest[:-1]) if is_split else (title, None)


def extract_integer(text):
    numbers = [int(run) for run in re.findall(f"{DIGIT}+", text)]
    return numbers[0] if numbers and numbers[0] < 2**63 else None


def extract_pack_size(text):
    sizes = re.findall(rf"{DIGIT}+(?:\.{DIGIT}+)?\s*(?:m?l|k?g)", text.lower())
    return sizes[0] if sizes else None
