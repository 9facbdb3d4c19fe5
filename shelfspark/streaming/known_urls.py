"""Track a product table's URLs in keyed streaming state, bootstrapped from the table itself.

Each micro-batch looks up only its own URLs in the state, so its cost is independent of table size.
URLs written by the stream enter the state as they are processed. All other URLs are backfilled once
through a *feed* of files read alongside the stream's input, and looked up in the table until then.

The folder contains the ``feed`` and two kinds of empty marker folder that record a high-water mark
on the table's row IDs::

    fed/up_to=N                rows up to N are in the feed or were written by the stream
    covered/batch=B/up_to=N    once batch B is committed, the state covers all rows up to N
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, current_timestamp, expr, struct

from shelfspark.operators.keyed import exclude_existing_keys
from shelfspark.operators.shape import union_all
from shelfspark.sources.product_table import ProductTable
from shelfspark.storage import checkpoint, make_folder, list_partition_numbers

# Each backfill includes one sentinel row with a null URL that carries its high-water mark.
_FEED_SCHEMA = "request_url STRING, up_to BIGINT"


@dataclass(frozen=True)
class KnownUrls:
    """Tracks ``table``'s URLs for one stream, with markers in ``folder`` next to its checkpoint."""

    table: ProductTable
    folder: str

    def first_sightings(self, cards: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return an update-mode stream of the first card, by ``order_by``, for each unseen URL.

        Pass its micro-batches to ``store_new``. Cards are reduced per URL before the shuffle.
        """
        spark = cards.sparkSession
        make_folder(spark, f"{self.folder}/feed")
        last_batch_id = max(
            list_partition_numbers(spark, f"{self.folder}/covered", "batch"), default=-1
        )
        self._feed(spark, self._noted(spark, f"covered/batch={last_batch_id}"))

        feed = spark.readStream.schema(_FEED_SCHEMA).parquet(f"{self.folder}/feed")
        card = struct(*order_by, *cards.drop("request_url", *order_by).columns).alias(
            "card"
        )
        # current_timestamp() is the micro-batch timestamp, which is unchanged on replay.
        url_events = union_all([cards.select("request_url", card), feed]).withColumn(
            "batch_time", current_timestamp()
        )
        urls = url_events.groupBy("request_url").agg(
            F.min("card").alias("card"),
            expr(
                "min(batch_time) = max(batch_time) AND every(card IS NOT NULL) AS is_new"
            ),
            F.max("up_to").alias("up_to"),
        )
        return urls.filter("is_new OR up_to IS NOT NULL")

    def store_new(
        self, batch_df: DataFrame, batch_id: int, append: Callable[[DataFrame], None]
    ) -> None:
        """Call ``append`` to write one row per card in the batch whose URL is not in the table.

        Only table rows not yet covered by the state are read: those written since by another load
        or by an earlier attempt at this batch. A table without IDs needs a full scan every time.
        """
        spark = batch_df.sparkSession
        urls = checkpoint(batch_df)
        max_feed_id, new_count = urls.agg(F.max("up_to"), count_if("is_new")).first()
        high_water_mark = _max_non_null(
            self._noted(spark, f"covered/batch={batch_id - 1}"), max_feed_id
        )
        new_cards = urls.filter("is_new").select("request_url", "card.*")
        if new_count and (
            high_water_mark is None or self.table.last_id(spark) > high_water_mark
        ):
            new_cards = checkpoint(
                exclude_existing_keys(
                    new_cards, self.table.read(spark, high_water_mark), ["request_url"]
                )
            )
            new_count = new_cards.count()
        if new_count:
            append(new_cards)

        if high_water_mark is not None:
            if self.table.last_id(spark) == high_water_mark + new_count:
                high_water_mark += new_count
            make_folder(
                spark, f"{self.folder}/covered/batch={batch_id}/up_to={high_water_mark}"
            )
            self._feed(spark, high_water_mark)

    def _feed(self, spark: SparkSession, high_water_mark: int | None) -> None:
        """Backfill URLs of rows above ``high_water_mark`` not yet in the feed. Safe to retry."""
        after_id = _max_non_null(high_water_mark, self._noted(spark, "fed"))
        last_id = self.table.last_id(spark)
        if last_id is None or (after_id is not None and after_id >= last_id):
            return
        urls = self.table.read(spark, after_id).select("request_url").dropna()
        backfill_df = union_all([urls, spark.sql(f"SELECT {last_id:d}L AS up_to")])
        backfill_df.write.parquet(f"{self.folder}/feed", mode="append")
        make_folder(spark, f"{self.folder}/fed/up_to={last_id}")

    def _noted(self, spark: SparkSession, marker_dir: str) -> int | None:
        return _max_non_null(
            *list_partition_numbers(spark, f"{self.folder}/{marker_dir}", "up_to")
        )


def _max_non_null(*ids: int | None) -> int | None:
    return max((row_id for row_id in ids if row_id is not None), default=None)
