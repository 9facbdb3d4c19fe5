import json
import random

from shelfspark.queries import rules
from tests.brute_force import rule_results
from tests.compare import assert_rows_equal
from tests.sites import TablesBuilder, at


def generate_random_settings(rng):
    """Generate settings JSON with duplicate keys and special characters, sometimes malformed on purpose."""

    def random_string():
        chars = "".join(rng.choices('s"\\{}:,$1茶🎁\n', k=rng.randint(0, 2)))
        return json.dumps(chars, ensure_ascii=rng.random() < 0.5)

    def maybe_corrupt(value):
        return (
            value
            if rng.random() < 0.98
            else rng.choice(["null", "7", "[]", '"{}"', "{}"])
        )

    def random_object(make_key, make_value, max_entries):
        keys = [make_key() for _ in range(rng.randint(0, max_entries))]
        return (
            "{"
            + ",".join(f"{key} : {maybe_corrupt(make_value(key))}" for key in keys)
            + "}"
        )

    def random_string_map(_name=None):
        return random_object(random_string, lambda _: random_string(), 3)

    def random_section(name):
        return (
            random_object(random_string, random_string_map, 4)
            if rule_results.BRAND_RULES in name
            else random_string_map()
        )

    section_names = [
        json.dumps(name) for name in (*sorted(rule_results.RULESETS), "db")
    ]
    content = random_object(lambda: rng.choice(section_names), random_section, 5)
    if rng.random() < 0.3:
        position = rng.randrange(len(content))
        return (
            content[:position]
            + rng.choice(["", "}", ",", '"'])
            + content[position + 1 :]
        )
    return content


def test_settings_parsing_matches_standard_library(spark, tmp_path):
    rng, tables = random.Random(11), TablesBuilder()
    for file_id in range(3000):
        fields = {
            "site": f"Shop{file_id % 9}",
            "content": generate_random_settings(rng),
        }
        tables.add(
            "rule_files", file_id=file_id, saved_at=at(rng.randrange(50)), **fields
        )
    data_dir = tables.write(tmp_path)

    assert_rows_equal(
        rules.load_rules(spark, data_dir), rule_results.load_rules(data_dir)
    )
    assert_rows_equal(
        rules.export_keywords(spark, data_dir), rule_results.export_keywords(data_dir)
    )
    assert_rows_equal(
        rules.rule_file_changes(spark, data_dir),
        rule_results.rule_file_changes(data_dir),
    )
