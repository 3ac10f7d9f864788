"""Transaction browser reports: paginated warehouse transactions (newest first) and filter options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc

from tallyhouse.domain import ROLES
from tallyhouse.operators.ranking import numbered, page, with_page_numbers
from tallyhouse.plans.layers import Layer
from tallyhouse.reports.datasets import transactions_view, with_user_name

PAGE_SIZE = 50


def get_page(
    warehouse: Layer, page_no: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page with ``place`` and ``total_matches``. User names are joined only to that page's rows."""
    page_df = page(warehouse["transactions"], _newest_first_order(), page_no, page_size)
    enriched_df = transactions_view(
        warehouse.replacing(transactions=page_df), "place", "total_matches"
    )
    return enriched_df.selectExpr("place", "* EXCEPT (place)")


def get_all_pages(warehouse: Layer, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return all transactions with a ``page_no`` column."""
    paginated_df = with_page_numbers(
        warehouse["transactions"], _newest_first_order(), page_size
    )
    return transactions_view(warehouse.replacing(transactions=paginated_df), "page_no")


def filter_options(warehouse: Layer) -> DataFrame:
    """Return the distinct values for each filter, numbered in sort order within the filter."""
    transactions = warehouse["transactions"]
    unpivot_expr = "explode(map('date', string(transaction_date), 'status', status, 'currency', currency))"
    options = (
        transactions.select("transaction_date", "status", "currency")
        .distinct()
        .selectExpr(unpivot_expr)
    )
    for role in ROLES:
        user_names = with_user_name(
            transactions.select(f"{role}_id").distinct(), warehouse, role
        )
        options = options.union(user_names.selectExpr(f"'{role}'", role))
    key_columns = ["filter_name", "option_value"]
    ranked_df = numbered(options.toDF(*key_columns).distinct(), key_columns)
    offsets = ranked_df.groupBy("filter_name").agg(F.min("place").alias("start"))
    return ranked_df.join(broadcast(offsets), "filter_name").selectExpr(
        *key_columns, "place - start + 1 AS place"
    )


def _newest_first_order() -> list[Column]:
    return [desc("transaction_datetime"), asc("transaction_id")]
