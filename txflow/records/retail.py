"""Retail purchases: CSV lines of customer, date and amount, usually preceded by a header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when
from pyspark.sql.types import DateType

from txflow.functions.fields import (
    split_fields,
    to_number,
    to_plain_decimal,
    to_retail_date,
    trimmed,
)
from txflow.functions.numbers import is_finite
from txflow.operators.projection import with_columns_evaluated_once

HEADER = "customer_id,trans_date,tran_amount"
_BYTE_ORDER_MARK = "\ufeff"


def parse_verbatim(lines: DataFrame) -> DataFrame:
    """Parse lines without cleaning them, skipping each file's first line as the header.

    `customer_id` and `trans_date` remain unvalidated, untrimmed strings; `tran_amount` may be any
    number. Extra fields are ignored.
    """
    df = lines.filter(col("line_no") != 1)
    df = with_columns_evaluated_once(df, _fields=split_fields(col("line_text")))
    df = with_columns_evaluated_once(df, tran_amount=to_number(get("_fields", 2)))
    too_few_fields = size("_fields") < 3
    reason = when(too_few_fields, "field_count").when(
        col("tran_amount").isNull(), "bad_amount"
    )
    fields = {"customer_id": get("_fields", 0), "trans_date": get("_fields", 1)}
    return df.withColumns({**fields, "reason": reason}).drop("_fields")


def parse_clean(lines: DataFrame) -> DataFrame:
    """Trim and validate the fields: a non-empty customer ID, valid date and plain decimal amount.

    Header lines are detected by content at any position and get the reason ``header``.
    """
    df = with_columns_evaluated_once(lines, _fields=split_fields(col("line_text")))
    customer_id, date_text, amount_text = (
        trimmed(get("_fields", index)) for index in range(3)
    )
    df = with_columns_evaluated_once(
        df, customer_id=customer_id, _date=date_text, _amount=amount_text
    )
    df = with_columns_evaluated_once(
        df,
        trans_date=to_retail_date(col("_date")),
        tran_amount=to_plain_decimal(col("_amount")),
    )
    reason = (
        when(col("line_text").isin(HEADER, _BYTE_ORDER_MARK + HEADER), "header")
        .when(size("_fields") < 3, "field_count")
        .when(col("customer_id") == "", "no_customer")
        .when(col("trans_date").isNull(), "bad_date")
        .when(col("tran_amount").isNull(), "bad_amount")
    )
    return df.withColumn("reason", reason).drop("_fields", "_date", "_amount")


def purchase_day(purchases: DataFrame) -> Column:
    """Return `trans_date` as a date, parsing it unless the clean load has already done so."""
    trans_date = col("trans_date")
    return trans_date if has_typed_dates(purchases) else to_retail_date(trans_date)


def has_typed_dates(purchases: DataFrame) -> bool:
    """Return whether `trans_date` is a date column rather than a string column."""
    return isinstance(purchases.schema["trans_date"].dataType, DateType)


def filter_priced_purchases(purchases: DataFrame) -> DataFrame:
    """Return the stored purchases with a finite amount, adding a nullable `day` column."""
    return with_columns_evaluated_once(
        purchases.filter(is_finite("tran_amount")), day=purchase_day(purchases)
    )


def filter_dated_purchases(purchases: DataFrame) -> DataFrame:
    """Return the stored purchases with a finite amount and a valid `day`."""
    return filter_priced_purchases(purchases).filter(col("day").isNotNull())
