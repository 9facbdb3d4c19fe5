"""Layout drift and content change detection across crawls of the same site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfspark.operators.ordered import ordered_groups
from shelfspark.plans import layouts
from shelfspark.plans.pages import parse_responses
from shelfspark.schemas import REQUEST_KEY, RESPONSE_ORDER
from shelfspark.sources.landing import get_latest_responses

_CARD_LAYOUTS = [layouts.GRID, layouts.PROMOS, layouts.MARKETPLACE]

# Alert if valid cards drop to zero or below half the previous crawl, or over 20% of pages are broken.
_DRIFT_ALERT = (
    "good_cards = 0 OR 2 * good_cards < previous_cards OR 5 * broken_pages > pages"
)


def detect_layout_drift(crawls: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute extraction metrics per retailer crawl, with an ``alert`` if they suggest a redesign.

    After a redesign, selectors silently stop matching. All of a crawl's result pages are counted,
    including unlinked ones. ``previous_cards`` is the valid card count of the previous crawl with
    the same site and layout.
    """
    kinds = [layout.per_category.for_counting() for layout in _CARD_LAYOUTS]
    card_counts_sql = ", ".join(f"array_size({kind.name}.items)" for kind in kinds)
    response_metrics = parse_responses(responses, kinds).selectExpr(
        *REQUEST_KEY,
        *RESPONSE_ORDER,
        "state",
        f"coalesce({card_counts_sql}, 0) AS cards",
        "size(bad_items) AS bad",
    )
    metric_exprs = {
        "pages": "count(*)",
        "broken_pages": "count_if(state = 'broken')",
        "good_cards": "sum(cards - bad)",
        "bad_cards": "sum(bad)",
    }
    crawl_metrics = (
        get_latest_responses(response_metrics)
        .groupBy("crawl_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()))
    )
    crawls_with_metrics = (
        crawls.filter(col("layout").isin([layout.name for layout in _CARD_LAYOUTS]))
        .select("crawl_id", "site", "layout", "started_at")
        .join(crawl_metrics, "crawl_id", "left")
        .fillna(0, list(metric_exprs))
    )
    return (
        ordered_groups(
            crawls_with_metrics, ["site", "layout"], ["started_at", "crawl_id"]
        )
        .with_previous("previous_cards", col("good_cards"))
        .rows()
        .selectExpr("* EXCEPT (started_at)", f"({_DRIFT_ALERT}) IS TRUE AS alert")
    )


def detect_page_changes(responses: DataFrame) -> DataFrame:
    """Mark each successfully fetched page as ``new``, ``same`` or ``changed`` since its last fetch.

    Unchanged pages need no reprocessing. ``version_no`` increments on every change, including a
    revert to earlier content. Pages are compared by SHA-256 to avoid shuffling response bodies.
    """
    digests = responses.selectExpr(
        *REQUEST_KEY,
        *RESPONSE_ORDER,
        "site",
        "http_status",
        "struct(unhex(sha2(body, 256)) AS body, unhex(sha2(content, 256)) AS content) AS digest",
    )
    fetched = (
        get_latest_responses(digests)
        .filter("http_status = 200")
        .drop("crawl_id", "http_status")
    )
    change_type = """
        CASE WHEN previous IS NULL THEN 'new' WHEN digest = previous.digest THEN 'same'
             ELSE 'changed' END AS change
    """
    return (
        ordered_groups(fetched, ["site", "kind", "url", "form"], RESPONSE_ORDER)
        .with_previous("previous", struct("response_id", "digest"))
        .with_running_total(
            "versions", F.expr("int(digest IS DISTINCT FROM previous.digest)")
        )
        .rows()
        .selectExpr(
            "response_id",
            "site",
            "kind",
            "previous.response_id AS previous_id",
            change_type,
            "int(versions) AS version_no",
        )
    )
