"""Typing and renaming of payment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import purchase_timestamp, time_of_day

NEGATED_DEDUCTIONS = ("marketplace_fee", "shipping_cost", "coupon_fee")

_PASS_THROUGH = ("item_id", "reason", "external_reference")
_PASS_THROUGH_2 = ("operation_id", "status", "status_detail", "operation_type", "transaction_amount")
_PASS_THROUGH_3 = ("net_received_amount", "payment_type", "amount_refunded", "order_id", "shipment_status")


def normalize_activities(lines: DataFrame, by: tuple = ()) -> DataFrame:
    """Split the purchase timestamp, rename the SKU, make deductions positive.

    ``lines`` are activities lines of usable files, stamped with ``file_date``.
    Lines without a purchase date are dropped; repeated lines are kept.
    """
    ts = purchase_timestamp(F.col("date_created"))
    return lines.where(F.col("date_created").isNotNull()).select(
        F.to_date(ts).alias("date_created"),
        time_of_day(ts).alias("time_created"),
        *_PASS_THROUGH,
        F.col("seller_custom_field").alias("SKU"),
        *_PASS_THROUGH_2,
        *[(-F.col(c)).alias(c) for c in NEGATED_DEDUCTIONS],
        *_PASS_THROUGH_3,
        "file_date", "file_name", "line_no", *by,
    )
