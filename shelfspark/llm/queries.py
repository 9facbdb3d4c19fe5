"""Report queries that run each operator on a full table and replace long outputs with hashes.

The data directory contains the Parquet tables ``documents`` (doc_id, text), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality) and ``pages`` (page_id, url, html). Each ``*_SQL`` constant is
the DuckDB reference query used to test the report that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfspark.functions.evaluation import evaluate_once
from shelfspark.llm.chat_format import (
    BOS_TOKEN,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from shelfspark.llm.compression_quality import fit_compression_model, score_quality
from shelfspark.llm.decontamination import find_contamination
from shelfspark.llm.frames import repartition_small_scan
from shelfspark.llm.lexical_search import build_index, search
from shelfspark.llm.line_dedup import remove_repeated_lines
from shelfspark.llm.minhash import SimilarityConfig
from shelfspark.llm.near_dedup import find_near_duplicates
from shelfspark.llm.packing import split_into_pieces, pack_pieces
from shelfspark.llm.quality_rules import classify_quality
from shelfspark.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from shelfspark.llm.substring_dedup import remove_repeated_substrings
from shelfspark.llm.token_alignment import align_tokens, score_links
from shelfspark.llm.token_counts import count_tokens, line_sections
from shelfspark.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from shelfspark.operators.hot_groups import split_hot_groups
from shelfspark.sources.tables import table_path

# Rules for the ``url_verdicts`` report, as (action, host, path prefix).
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_small_scan(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs = read_documents(spark, data_dir)
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(concat_ws(",", "item_ids")).alias("items_sha256"),
        "contaminated",
        _array_size("spans").alias("n_spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 100-byte substrings and hash the remaining bytes."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        _sha256(col("kept_bytes")).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in a 2,048-token sequence and its token id checksum."""
    docs = read_documents(spark, data_dir)
    pieces = (
        split_into_pieces(docs)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )
    return pack_pieces(pieces, docs.count())


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's character range and how many of the document's tokens belong to it."""
    token_counts = count_tokens(read_documents(spark, data_dir), line_sections())
    return token_counts.select(
        "doc_id",
        col("n_tokens").alias("doc_tokens"),
        posexplode_outer("sections").alias("line", "section"),
    ).select(
        "doc_id",
        "line",
        col("section.start").alias("char_start"),
        col("section.end").alias("char_end"),
        "section.n_tokens",
        "section.n_crossing",
        "doc_tokens",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and all spans, including random tokens."""

    def count_secrets(kind: str) -> Column:
        return _array_size(F.filter("secrets", lambda s: s.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
        )
        return concat_ws(",", spans)

    pattern_matches = F.filter("secrets", lambda s: s.kind != RANDOM_KIND)
    docs = read_documents(spark, data_dir)
    return find_secrets(docs, carry=["doc_id"], whole_matches=True).select(
        "doc_id",
        *(count_secrets(kind) for kind, _, _ in SECRET_PATTERNS),
        _sha256(format_spans(pattern_matches)).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, probability of being good and filter decision."""
    classified, _ = classify_quality(read_documents(spark, data_dir), carry=["doc_id"])
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def chat_digests(conversations: DataFrame, part_records: int = 512) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text in its loss spans.

    Conversations with more than ``part_records`` rows are sorted, formatted and parsed in parts
    across tasks. SHA-256 cannot be parallelised, so both texts are then reassembled in one task.
    """

    def concat_parts(text_col: str) -> Column:
        parts = sort_array(collect_list(struct("part", text_col)))
        return concat_ws("", parts[text_col]).alias(text_col)

    regular, skewed = split_hot_groups(conversations, ["conv_id"], part_records)
    chats = _parse_formatted_chats(format_chats(regular)).drop("part")
    if skewed is not None:
        parts = _parse_formatted_chats(
            format_chats(skewed, part_records=part_records)
        ).groupBy("conv_id")
        sums = (F.sum(name).alias(name) for name in ("n_turns", "turn_chars"))
        chats = chats.unionByName(
            parts.agg(concat_parts("spelled"), concat_parts("trained"), *sums)
        )
    return chats.select(
        "conv_id",
        "n_turns",
        _sha256(col("spelled")).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        _sha256(col("trained")).alias("loss_sha256"),
        (len(BOS_TOKEN) + col("turn_chars")).alias("formatted_chars"),
    )


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, holding out a third of the ids from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_documents(spark, data_dir)
    model = fit_compression_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "saving",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after removing duplicate runs of three or more lines."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        _array_size("removed_runs").alias("n_runs"),
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at 85% similarity on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    clusters = find_near_duplicates(read_documents(spark, data_dir), similarity)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


TOP_DOCUMENTS_SQL = r"""
    WITH words AS (
        SELECT is_item, id, unnest(regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark)
    ), postings AS (
        SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
               sum(count(*)) OVER (PARTITION BY id) AS length
        FROM words WHERE NOT is_item GROUP BY id, term
    ), weighted AS (
        SELECT doc_id, term, tf,
               CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS BIGINT) AS weight,
               25 + 75 * length * n_documents // n_terms AS normaliser
        FROM postings,
             (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings)
    ), scores AS (
        SELECT id AS item_id, doc_id,
               sum(weight * (1000000000 * tf // (1000 * tf + 8 * normaliser)))::BIGINT AS score
        FROM words JOIN weighted USING (term) WHERE is_item GROUP BY id, doc_id
    )
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten documents by BM25 score for each benchmark item."""
    return search(
        build_index(read_documents(spark, data_dir)), read(spark, data_dir, "benchmark")
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's alignment between two tokenizers and its link frequency statistics."""
    aligned = align_tokens(read_documents(spark, data_dir))
    digest = when(col("n_groups") > 0, _sha256(col("groups"))).otherwise("")
    return score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's longest match in ``URL_RULES`` and its direct or alias-derived verdict."""
    verdicts = filter_urls(
        read(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "alias_class", "alias_rule"
    )


def _parse_formatted_chats(chats: DataFrame) -> DataFrame:
    """Extract each chat's role/text transcript (``spelled``) and loss-span text (``trained``)."""
    formatted = col("formatted")
    turn_texts = transform(
        "turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n"))
    )
    loss_text = concat_ws("", extract_loss_texts(formatted, col("loss_spans")))
    return (
        chats.withColumn("turns", evaluate_once(parse_turns(formatted)))
        .withColumn("trained", evaluate_once(loss_text))
        .select(
            "conv_id",
            "part",
            "trained",
            concat_ws("", turn_texts).alias("spelled"),
            _array_size("turns").alias("n_turns"),
            (length(formatted) - len(BOS_TOKEN)).cast("long").alias("turn_chars"),
        )
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
