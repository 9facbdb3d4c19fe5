"""Retailer flyer ingestion: landing page, then file-sharing viewer page, then file download.

An archive is a directory of Parquet manifests plus a content-addressed store under ``_files``,
deduplicated and keyed by SHA-256. The original file name is only kept as a manifest column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from shelfspark.functions.urls import rewrite_share_link
from shelfspark.operators.bloom import mark_members
from shelfspark.plans import layouts
from shelfspark.plans.pages import build_requests, select_crawls, join_page_fields
from shelfspark.sources.files import copy_from_store, store_by_content
from shelfspark.storage import checkpoint

_LINK_COLUMNS = ["crawl_id", "viewer_url", "file_id", "download_url"]


def get_flyer_links(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``viewer_url``, ``file_id`` and ``download_url`` per flyer crawl, null if unknown."""
    requests = build_requests(
        select_crawls(crawls, layouts.FLYER), layouts.FLYER_LANDING
    )
    links = rewrite_share_link(col("share_link"), layouts.DOWNLOAD_URL)
    landing_pages = join_page_fields(requests, pages, layouts.FLYER_LANDING)
    return landing_pages.withColumn("links", links).selectExpr("crawl_id", "links.*")


def collect_flyers(
    crawls: DataFrame, pages: DataFrame, responses: DataFrame, archive: str
) -> DataFrame:
    """Store each flyer crawl's file in ``archive`` and return the manifest for the caller to write.

    The manifest holds the crawl's links, ``file_name``, ``size_bytes`` and ``sha256``. The name and
    file are looked up independently, and missing values are null. Files are written by the tasks
    that read the responses. They are selected with a Bloom filter, so a false positive may store a
    file that no manifest references.
    """
    viewer = layouts.FLYER_VIEWER
    file = layouts.FLYER_FILE
    with_names = join_page_fields(
        build_requests(get_flyer_links(crawls, pages), viewer), pages, viewer
    )
    manifest = checkpoint(
        join_page_fields(build_requests(with_names, file), pages, file, "response_id")
    )
    unique_files = manifest.groupBy("sha256").agg(
        xxhash64(F.min("response_id")).alias("response")
    )
    file_responses = responses.filter(col("kind") == file.name)
    hashed = file_responses.select(xxhash64("response_id").alias("response"), "content")
    files_to_store = mark_members(hashed, unique_files, "response", "is_wanted").filter(
        "is_wanted"
    )
    store_by_content(files_to_store, f"{archive}/_files", col("content"))
    return manifest.select(*_LINK_COLUMNS, "file_name", "size_bytes", "sha256")


def find_incomplete_flyers(manifest: DataFrame) -> DataFrame:
    """Return the crawls with incomplete flyer data, each with its most severe ``reason``."""
    reason = """
        CASE WHEN viewer_url IS NULL THEN 'no_share_link' WHEN file_id IS NULL THEN 'no_file_id'
             WHEN sha256 IS NULL THEN 'no_file' WHEN file_name IS NULL THEN 'no_file_name'
        END AS reason
    """
    return manifest.selectExpr(*_LINK_COLUMNS, reason).filter("reason IS NOT NULL")


def archive_flyers(
    crawls: DataFrame, pages: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``archive`` and the ``incomplete`` table to ``output_dir``; return the manifest.

    Files are written first, so a manifest never references a missing file.
    """
    manifest = collect_flyers(crawls, pages, responses, f"{output_dir}/archive")
    manifest.write.parquet(f"{output_dir}/archive/manifest")
    find_incomplete_flyers(manifest).write.parquet(f"{output_dir}/incomplete")
    return manifest


def unpack_flyers(spark: SparkSession, archive: str, folder: str) -> int:
    """Copy the archived flyers to ``folder`` as ``<crawl_id>.pdf`` and return the file count."""
    manifest = spark.read.parquet(archive, recursiveFileLookup=True)
    file_name = expr("crawl_id || '.pdf'")
    return copy_from_store(
        manifest, f"{archive}/_files", col("sha256"), folder, file_name
    )
