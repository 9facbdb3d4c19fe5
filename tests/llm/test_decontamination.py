import pytest

from shelfspark.llm.decontamination import find_contamination
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose

PASSAGE = generate_prose(1, 30)
WORDS = PASSAGE.split()
ITEMS = [
    (9, PASSAGE),
    (10, " ".join(WORDS[5:20])),
    (10, "Short ITEM, here"),
    (None, "anonymous question"),
    (4, None),
    (5, " ?! "),
    (6, "x"),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(1)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}], ids=str
)
def test_finds_all_matches_regardless_of_shard_and_block_size(spark, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(2, 40)} {PASSAGE}; {generate_prose(3, 40)} {PASSAGE}",
        "-\n".join(WORDS[:10]).replace("a", "A"),
        " ".join(WORDS[:9]),
        " ".join(WORDS[9:18]),
        "a short item here_anonymous question, but no short item there",
        f"{generate_prose(4, 100_000)} {PASSAGE}",
    ]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, ITEMS), **sizes
    )
    assert collect_sorted(result_df, "n_words", "n_hit", "item_ids") == [
        *plain.contamination(texts, ITEMS)
    ]


def test_overlapping_matches_are_removed_as_one_span(spark):
    docs = documents(spark, ["Où: one two three, fin. two three"])
    row = find_contamination(
        docs, make_benchmark_df(spark, [(1, "one two"), (2, "two three")])
    ).first()
    assert row.spans == [(5, 18), (25, 34)]
    assert row.clean_text == "Où: , fin. "


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, [PASSAGE, None]), make_benchmark_df(spark, [])
    )
    assert collect_sorted(result_df, "n_words", "contaminated") == [
        (30, False),
        (0, False),
    ]
