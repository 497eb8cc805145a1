"""What changed in the registry between two extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navbook.sources.files import Registry

TRACKED = ("investors", "accounts", "unit_applications", "unit_stock", "transactions")


def table_changes(name: str, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of one table that were added, removed or changed, told apart by their first column."""
    key, *columns = earlier.columns

    def rows(table: DataFrame, side: str) -> DataFrame:
        # Dealt by id first, so removing copies and joining need no further shuffle.
        return table.repartition(F.col(key)).distinct().select(key, F.struct(*columns).alias(side))

    old, new = F.col("old"), F.col("new")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*(F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns)))
    return (
        rows(earlier, "old").join(rows(later, "new"), key, "full")
        .where(~old.eqNullSafe(new))
        .select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), change.alias("change"),
            F.when(old.isNotNull() & new.isNotNull(), differing).alias("changed_columns"),
        )
    )


def registry_change_log(earlier: Registry, later: Registry) -> DataFrame:
    """One row per id that differs between two extracts, over the growing tables.

    ``changed_columns`` lists the differing columns in table order, for changed rows only.
    NULL equals NULL, copies of a row count once, and case and blanks count.
    """
    before, after = earlier.as_dict(), later.as_dict()
    return reduce(DataFrame.unionByName, (table_changes(name, before[name], after[name]) for name in TRACKED))
