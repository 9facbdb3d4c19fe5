"""Small synthetic corpora for the tests."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq

_SYLLABLES = "ka lo mi ré tu sa no vi ße da el ür qua fen".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "ÄÖ Üß 中文。😀 İK",
    "a\0b\r\nc\x0b\x0cd\n\n",
    "ab" * 300,
]


def generate_prose(seed, num_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(3)


def documents(spark, texts):
    return table(spark, enumerate(texts))


def collect_sorted(df, *columns):
    """Collect the given columns as tuples, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [tuple(row[1:]) for row in rows]


def read_stored_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


@contextmanager
def setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
