"""Cluster tables by key so that selective reads can skip most of the data.

Parquet stores min/max statistics for every row group and page. In a clustered table those ranges
barely overlap, so a scan with a pushed-down predicate decodes only the matching pages.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigatlas.sources.staging import stage

# A page is the smallest unit a reader can skip. Parquet's default is 20,000 rows per page.
ROWS_PER_PAGE = 1000
MAX_RANGES = 256
# Even with several rows per ID, a smaller gap is unlikely to span a whole page.
_MIN_GAP = ROWS_PER_PAGE // 10
# IDs that share this many leading bits form one bucket, giving under 500,000 buckets in total.
_LEADING_BITS = 14


def page_options(rows_per_page: int = ROWS_PER_PAGE) -> dict[str, int]:
    """Return Parquet writer options that keep pages small enough for effective data skipping."""
    return {"parquet.page.row.count.limit": rows_per_page}


def cluster(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by `keys`, so rows are ordered within and across output files."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def merge_ranges(
    lows: np.ndarray, highs: np.ndarray, max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most `max_ranges`, preserving the widest gaps."""
    gaps = lows[1:] - highs[:-1]
    widest_idx = np.argsort(-gaps)[: max_ranges - 1]
    split_idx = np.sort(widest_idx[gaps[widest_idx] >= _MIN_GAP])
    starts = np.append(lows[:1], lows[split_idx + 1])
    ends = np.append(highs[split_idx], highs[-1:])
    return list(zip(starts.tolist(), ends.tolist()))


def _overlaps(first: str, last: str, ranges: Iterable[tuple[int, int]]) -> Column:
    predicates = (f"{last} >= {low}L AND {first} <= {high}L" for low, high in ranges)
    return F.expr(" OR ".join(predicates) or "false")


def within(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a range predicate that Parquet can use to skip pages, unlike a long `IN` list."""
    return _overlaps(column, column, ranges)


class IdSet:
    """An arbitrarily large set of positive IDs for filtering tables clustered by ID."""

    def __init__(self, ids: DataFrame, max_ranges: int = MAX_RANGES):
        self._ids = stage(ids.toDF("id"))
        shift = f"greatest(int(log2(id)) + 1 - {_LEADING_BITS}, 0)"
        buckets = (
            self._ids.groupBy(F.expr(f"shiftleft(shiftright(id, {shift}), {shift})"))
            .agg(
                F.min("id").alias("low"),
                F.max("id").alias("high"),
                F.count("*").alias("size"),
            )
            .toArrow()
            .sort_by("low")
        )
        # The count includes duplicate IDs.
        self.size = int(buckets["size"].to_numpy().sum())
        self.ranges = merge_ranges(
            buckets["low"].to_numpy(), buckets["high"].to_numpy(), max_ranges
        )

    def overlap(self, first: str, last: str) -> Column:
        """Check whether the range between columns `first` and `last` may contain any of the IDs."""
        return _overlaps(first, last, self.ranges)

    def near(self, rows: DataFrame, column: str) -> DataFrame:
        """Prune the scan to the ranges covering the IDs. The result may include other IDs."""
        return rows.filter(within(column, self.ranges))

    def only(self, rows: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows matching the IDs, using a semi join."""
        return rows.join(self._ids.toDF(column), column, "left_semi")
