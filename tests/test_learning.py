import random

import pytest

from shelfspark.operators.learning import learn_brand_rules, resolve_and_learn_brands
from tests.brute_force import labels
from tests.brute_force.tables import group_by
from tests.compare import assert_rows_equal

CARD_SCHEMA = "site STRING, seen INT, name STRING, hint STRING"
KNOWN_RULES = [("dd", "Known", "Maker")]


@pytest.fixture
def known(spark):
    schema = "priority BIGINT, keyword STRING, value STRING, manufacturer STRING"
    return spark.createDataFrame([(40, *KNOWN_RULES[0])], schema)


@pytest.mark.parametrize("max_task_rows", [1000, 0], ids=["in a task", "in passes"])
def test_learned_rules_apply_from_their_source_row_onward(spark, known, max_task_rows):
    cases = [
        ("Acme tea", "", ""),
        ("green tea", "Acme", "Acme"),
        ("black tea", "Acme Plus", "Acme"),
        ("Acme style tea", "Bolt", "Acme"),
        ("milk tea", "Bolt", "Bolt"),
        ("Bolt tea", None, "Bolt"),
        ("", "Nameless", ""),
        ("iced tea", "Ac", "Ac"),
        ("Acme tea", "", "Acme"),
    ]
    cards_df = spark.createDataFrame(
        [("a", n, *row[:2]) for n, row in enumerate(cases)], CARD_SCHEMA
    )
    args = (cards_df, "name", "hint", known, [], ["seen"], max_task_rows)

    resolved_df = resolve_and_learn_brands(*args)
    assert_rows_equal(
        resolved_df.select("seen", "brand"),
        [(n, row[2]) for n, row in enumerate(cases)],
    )
    learned_df = learn_brand_rules(*args).select("priority", "keyword")
    assert_rows_equal(learned_df, [(41, "Acme"), (42, "Bolt"), (43, "Ac")])


@pytest.mark.parametrize(
    "max_task_rows", [1000, 60, 0], ids=["in tasks", "mixed", "in passes"]
)
def test_matches_sequential_reference_implementation(spark, known, max_task_rows):
    rng = random.Random(max_task_rows)

    def random_word(*lengths):
        return "".join(rng.choices("abcd茶", k=rng.choice(lengths)))

    sites = ["large"] * 12 + [None, *"uvwxyz"]
    rows = [
        (rng.choice(sites), n, random_word(0, 3, 5, 8), random_word(0, 2, 3, 3, 4))
        for n in range(500)
    ]
    expected = [
        (*row, *result)
        for site_rows in group_by(rows, lambda row: row[0]).values()
        for row, result in zip(
            site_rows,
            labels.assign_and_learn_brands(KNOWN_RULES, [row[2:] for row in site_rows]),
        )
    ]
    cards_df = spark.createDataFrame(rng.sample(rows, len(rows)), CARD_SCHEMA)

    resolved_df = resolve_and_learn_brands(
        cards_df, "name", "hint", known, ["site"], ["seen"], max_task_rows
    )

    assert_rows_equal(resolved_df, expected)


def test_long_dependency_chain_converges_in_few_passes(spark, known):
    rows = [("a", n, f"tea with <{n - 1}>", f"<{n}>") for n in range(600)]
    cards_df = spark.createDataFrame(rows, CARD_SCHEMA)
    learned_df = learn_brand_rules(
        cards_df, "name", "hint", known, [], ["seen"], max_task_rows=301
    )
    assert_rows_equal(
        learned_df.select("keyword"), [(f"<{n}>",) for n in range(0, 600, 2)]
    )
