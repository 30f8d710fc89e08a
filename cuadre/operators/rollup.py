"""Order roll-up, product cost and the long-format transaction ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.config import LedgerParams
from cuadre.functions.money import amount, is_not, sum_or_zero
from cuadre.functions.text import ordered_list, spelled_out, strip_chars
from cuadre.operators.reconcile import CART
from cuadre.schemas import LEDGER_MEASURES, RECONCILED_AMOUNTS, ROLLUP_KEYS, SALES_LEDGER, STORED_LISTS, TRANSACTION_LEDGER

ROLLUP_ORDER = tuple(f.name for f in SALES_LEDGER.fields if f.name != "product_cost")


#: Columns that list the members of an order line.
LISTED = tuple(STORED_LISTS)


def copies(rows: DataFrame):
    """How many times each row counts: its ``copies``, or once in rows without such a column."""
    return F.col("copies") if "copies" in rows.columns else F.lit(1)


def spell_lists(orders: DataFrame) -> DataFrame:
    """Order lines with their member lists as text, which repeats a member as often as it counts."""
    return orders.withColumns({c: spelled_out(F.col(c)) for c in LISTED})


def stored_lists(orders: DataFrame) -> DataFrame:
    """Order lines as a table stores them: a member list as text or, where a member counts more than once, as it is.

    Such lists have a column of their own. As text they grow with the number of sales times the number of
    shipping charges, where both lack a reference; ``read_lists`` gives the text.
    """
    repeats = {c: F.exists(F.col(c), lambda x: x["n"] > 1) for c in LISTED}
    return orders.withColumns({STORED_LISTS[c]: F.when(repeats[c], F.col(c)) for c in LISTED}
                              | {c: F.when(~repeats[c], spelled_out(F.col(c))) for c in LISTED})


def read_lists(stored: DataFrame) -> DataFrame:
    """Order lines with their member lists as text, from rows of ``stored_lists``."""
    return stored.withColumns({c: F.coalesce(F.col(c), spelled_out(F.col(STORED_LISTS[c]))) for c in LISTED}).drop(*STORED_LISTS.values())


def rollup_orders(rows: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per order line: the 11 roll-up keys, null being a value of its own.

    Dates, time of day and export date are maximised independently; amounts
    are summed (0 when all are null); quantity is averaged, since every
    payment of an order repeats its units; payment types and operation
    numbers are listed with ',' in export, purchase and line order, repeats
    kept and nulls skipped. All aggregates are partial, so Spark combines
    them map-side before the shuffle on the keys. A row with ``copies`` counts
    as that many rows; ``spell_lists`` turns the lists into text, which is
    best done last, since a text repeats what the list only counts. Rows that
    still have the columns ``CART`` are grouped where their cart has gathered them.
    """
    times = copies(rows)
    order = [F.col("file_date"), F.col("date_created"), F.col("file_name"), F.col("line_no")]
    aggs = [
        F.max("date_created").alias("date_created"),
        F.max("time_created").alias("time_created"),
        F.max("file_date").alias("file_date"),
        *[amount(sum_or_zero(F.col(c) * times)).alias(c) for c in RECONCILED_AMOUNTS],
        (F.sum(F.col("quantity") * times) / F.sum(F.when(F.col("quantity").isNotNull(), times))).alias("quantity"),
        *[ordered_list(order, F.col(c), times).alias(c) for c in LISTED],
    ]
    cart = [c for c in CART if c in rows.columns]
    return rows.groupBy(*ROLLUP_KEYS, *by, *cart).agg(*aggs).select(*ROLLUP_ORDER, *by)


def add_product_cost(orders: DataFrame, costs: DataFrame, params: LedgerParams = LedgerParams(),
                     by: tuple = ()) -> DataFrame:
    """Strip the listing prefix characters and cost each order line.

    ``item_id`` loses the characters M, C and O from both ends, then pairs
    with every cost line of that exact listing number (k lines give k rows).
    product_cost = quantity x unit cost, rounded to 6 decimals, from the cost
    cutoff on; null before it or without a cost. The cost sheet is a catalog
    (one line per listing), so it is broadcast when its checked size allows.
    """
    stripped = orders.withColumn("item_id", strip_chars(F.col("item_id"), params.strip_chars))
    sheet = costs.select(F.col("listing_number").alias("_listing"), F.col("total_cost").alias("_unit_cost"))
    j = stripped.join(sheet, stripped["item_id"] == sheet["_listing"], "left")
    cost = F.when(F.col("date_created") >= F.lit(params.cost_cutoff),
                  F.round(F.col("quantity") * F.col("_unit_cost").cast("double"), 6))
    return j.withColumn("product_cost", amount(cost)).select(*SALES_LEDGER.fieldNames(), *by)


def unpivot_measures(ledger: DataFrame) -> DataFrame:
    """One row per ledger row and money measure that is not exactly 0.

    Null measures are kept (a sale before the cost cutoff gives a null
    product cost row); Spark's ``unpivot`` is a single Expand, no union of
    ten copies.
    """
    ids = [c for c in ledger.columns if c not in LEDGER_MEASURES]
    extra = [c for c in ids if c not in TRANSACTION_LEDGER.fieldNames()]
    long = ledger.unpivot(ids, list(LEDGER_MEASURES), "transaction_type", "amount")
    return long.where(is_not(F.col("amount"), 0)).select(*TRANSACTION_LEDGER.fieldNames(), *extra)
