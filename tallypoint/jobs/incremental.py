"""Tables that are updated incrementally, without reprocessing earlier input."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit

from tallypoint.errors import validate_integer
from tallypoint.functions.dates import month_start, quarter_start, week_start
from tallypoint.operators.popularity import get_distinct_buyer_pairs, count_buyers
from tallypoint.operators.sketches import (
    buyer_sketches,
    merge_sketches,
    popularity_estimate,
)
from tallypoint.operators.traversal import farthest_first
from tallypoint.runtime.workspace import CountedFrame, create_local_table, materialize
from tallypoint.sources.store import TableStore
from tallypoint.sources.text import LINE_SCHEMA
from tallypoint.sources.transactions import get_bad_transactions, parse_transactions


class PopularityTables:
    """Maintains the ``pairs`` and ``popularity`` tables, always updated together, and ``quarantine``.

    A fourth table, ``sources``, tracks each pair's source files; historical pairs have a null ``file_name``.
    Updates scan the stored tables but do not shuffle them as long as the change set is small.
    """

    PAIR = ["product_id", "customer_id"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root, keys={"popularity": ["product_id"]})

    def build(self, history: DataFrame) -> None:
        """Rebuild all tables from typed historical transactions."""
        pairs = materialize(get_distinct_buyer_pairs(history))
        self.store.replace(
            pairs=pairs,
            popularity=count_buyers(pairs),
            sources=pairs.select(
                lit(None).cast("string").alias("file_name"), *self.PAIR
            ),
            quarantine=create_local_table(self.store.spark, [], LINE_SCHEMA),
        )

    def merge(self, lines: DataFrame) -> None:
        """Insert new product-customer pairs from log lines and upsert the affected products' popularity.

        The merge is idempotent, so a file can be redelivered, even with lines appended.
        """
        parsed = parse_transactions(lines)
        if not self.store.has("pairs"):
            self.build(parsed.limit(0))
        incoming = CountedFrame.stored(
            get_distinct_buyer_pairs(parsed, by=["file_name"])
        )
        new_pairs = materialize(
            self._unseen(
                "pairs",
                replace(incoming, frame=incoming.frame.select(*self.PAIR).distinct()),
            )
        )
        bad_lines = CountedFrame.stored(get_bad_transactions(parsed))
        self.store.update(
            pairs=new_pairs,
            popularity=self._popularity_after(new_pairs, +1),
            sources=self._unseen("sources", incoming),
            quarantine=self._unseen("quarantine", bad_lines, ["file_name", "line"]),
        )

    def withdraw(self, file_predicate: Column) -> None:
        """Roll back merged files whose ``file_name`` matches the predicate, without rereading them.

        A pair is deleted unless it also occurs in the history or another file. A product with no buyers
        left is kept with popularity 0. A corrected file can then be merged under the same name.
        """
        is_withdrawn = col("file_name").isNotNull() & coalesce(
            file_predicate, lit(False)
        )
        sources = self.store.read("sources")
        withdrawn_pairs = CountedFrame.stored(
            sources.filter(is_withdrawn).select(*self.PAIR).distinct()
        )
        orphaned_pairs = materialize(
            _anti_join_large_table(
                withdrawn_pairs, sources.filter(~is_withdrawn), self.PAIR
            )
        )
        delete_keys = {
            table_name: self.store.read(table_name)
            .filter(is_withdrawn)
            .select("file_name")
            .distinct()
            for table_name in ("sources", "quarantine")
        }
        self.store.update(
            removed=delete_keys | {"pairs": orphaned_pairs},
            popularity=self._popularity_after(orphaned_pairs, -1),
        )

    def _unseen(
        self, table_name: str, rows: CountedFrame, join_keys: list[str] | None = None
    ) -> DataFrame:
        return _anti_join_large_table(
            rows, self.store.read(table_name), join_keys or rows.frame.columns
        )

    def _popularity_after(self, pairs: DataFrame, sign: int) -> DataFrame:
        """Return the affected products' popularity after adding (+1) or removing (-1) ``pairs``."""
        current = self.store.read("popularity").withColumnRenamed(
            "popularity", "before"
        )
        affected = count_buyers(pairs).join(current, "product_id", "left")
        return affected.selectExpr(
            "product_id", f"coalesce(before, 0) + {sign} * popularity as popularity"
        )


class MonthlySketches:
    """Stores one bounded-size buyer sketch per product and month of sale."""

    KEYS = ["product_id", "month_start"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root, keys={"sketches": self.KEYS})

    def add(self, transactions: DataFrame) -> None:
        """Idempotently merge transactions, including late-arriving ones, into their monthly sketches."""
        with_month = transactions.filter("sold_at is not null").withColumn(
            "month_start", month_start("sold_at")
        )
        sketches = buyer_sketches(with_month, by=["month_start"])
        if self.store.has("sketches"):
            sketches = materialize(sketches)
            existing = self.store.read("sketches").join(
                sketches.select(*self.KEYS), self.KEYS, "left_semi"
            )
            sketches = (
                sketches.unionByName(existing).groupBy(*self.KEYS).agg(merge_sketches())
            )
        self.store.update(sketches=sketches)

    def by_quarter(self) -> DataFrame:
        """Roll up the stored sketches to ``product_id, quarter_start, active_months, popularity_estimate``."""
        return (
            self.store.read("sketches")
            .groupBy("product_id", quarter_start("month_start").alias("quarter_start"))
            .agg(count("*").cast("int").alias("active_months"), merge_sketches())
            .select(
                "product_id", "quarter_start", "active_months", popularity_estimate()
            )
        )


class WeeklyCoresets:
    """Stores one farthest-first coreset per ``loaded_at`` week and merges them into an all-time coreset."""

    def __init__(self, spark: SparkSession, root: str, size: int) -> None:
        self.store = TableStore(spark, root, keys={"coresets": ["week_start"]})
        self.size = validate_integer("size", size, 1)

    def build_missing(
        self, points: DataFrame, weeks_per_commit: int = 64
    ) -> list[datetime.date]:
        """Backfill coresets for the missing weeks, oldest first, and return those weeks."""
        weeks = points.select(week_start("loaded_at").alias("week_start")).distinct()
        if self.store.has("coresets"):
            weeks = weeks.join(self.store.read("coresets"), "week_start", "left_anti")
        # Safe to collect: there is one row per week, regardless of the number of points.
        missing_weeks = sorted(week for (week,) in weeks.collect())
        for offset in range(0, len(missing_weeks), weeks_per_commit):
            self._store_weeks(points, missing_weeks[offset : offset + weeks_per_commit])
        if not self.store.has("coresets"):
            self._store_weeks(points, [])
        return missing_weeks

    def replace_week(self, points: DataFrame, day: datetime.date) -> None:
        """Rebuild the week containing ``day`` from ``points``, leaving other weeks' files untouched."""
        self._store_weeks(points, [day - datetime.timedelta(days=day.weekday())])

    def merged(self) -> DataFrame:
        """Merge the stored coresets into one for the full history: ``pick, point_id, features, weight``."""
        coreset = farthest_first(
            self.store.read("coresets").select(inline("picks")), [], self.size
        )
        return coreset.select("pick", "point_id", "features", "weight")

    def _store_weeks(self, points: DataFrame, week_starts: list[datetime.date]) -> None:
        if week_starts:
            # A range filter on the raw timestamp allows predicate pushdown; a filter on the derived week does not.
            end = max(week_starts) + datetime.timedelta(days=7)
            points = points.filter(
                f"loaded_at >= timestamp_ntz '{min(week_starts)}' and loaded_at < timestamp_ntz '{end}'"
            )
        weekly_points = points.select(
            week_start("loaded_at").alias("week_start"), "point_id", "features"
        )
        coresets = (
            farthest_first(
                weekly_points.filter(col("week_start").isin(week_starts)),
                ["week_start"],
                self.size,
            )
            .groupBy("week_start")
            .agg(
                expr(
                    "sort_array(collect_list((pick, point_id, features, weight))) as picks"
                )
            )
        )
        # Write a row even for a week with no points left, so that its stale coreset is overwritten.
        weeks = create_local_table(
            self.store.spark, [(week,) for week in week_starts], "week_start date"
        )
        self.store.update(coresets=weeks.join(coresets, "week_start", "left"))


def _anti_join_large_table(
    rows: CountedFrame, large_table: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Anti-join ``rows`` against a much larger table, first reducing it to the matching keys with a semi-join."""
    matched_keys = (
        large_table.join(rows.for_join(), join_keys, "left_semi")
        .select(*join_keys)
        .distinct()
    )
    return rows.frame.join(
        replace(rows, frame=matched_keys).for_join(), join_keys, "left_anti"
    ).select(*rows.frame.columns)
