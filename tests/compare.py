"""Assertions that compare results as multisets: row order is ignored, but duplicates count."""

from collections import Counter

import duckdb

from shelfspark.schemas import TABLE_SCHEMAS


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df, expected):
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(tuple, expected))
    assert actual_counts == expected_counts, (
        f"unexpected: {list((actual_counts - expected_counts).items())[:5]}\n"
        f"missing: {list((expected_counts - actual_counts).items())[:5]}"
    )


def assert_matches_sql(df, sql, data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())
