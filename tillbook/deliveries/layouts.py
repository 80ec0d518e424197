"""Required columns for each delivered file. Extra columns are ignored."""

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column

from tillbook.functions.csv_fields import to_day, to_moment, to_money, to_text, to_whole


class FieldSpec(NamedTuple):
    header: str
    name: str
    convert: Callable[[Column], Column]


class FileLayout(NamedTuple):
    """A file's required columns. In an `ordered` file, a later record overrides an earlier one."""

    file_name: str
    fields: tuple[FieldSpec, ...]
    ordered: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


# Source file names and headers, mapped to target column names and types.
LAYOUTS = {
    "customers": FileLayout(
        "customers.csv",
        (
            FieldSpec("CustomerID", "customer_id", to_whole),
            FieldSpec("customer_type", "customer_type", to_text),
        ),
        ordered=True,
    ),
    "products": FileLayout(
        "products.csv",
        (
            FieldSpec("product_id", "product_id", to_whole),
            FieldSpec("item", "item", to_text),
            FieldSpec("category", "category", to_text),
            FieldSpec("price", "price", to_money),
        ),
        ordered=True,
    ),
    "purchases": FileLayout(
        "purchases.csv",
        (
            FieldSpec("InvoiceID", "invoice_id", to_whole),
            FieldSpec("date", "invoice_date", to_day),
            FieldSpec("CustomerID", "customer_id", to_whole),
            FieldSpec("product_id", "product_id", to_whole),
            FieldSpec("quantity", "quantity", to_whole),
        ),
    ),
    "invoices": FileLayout(
        "invoice_items.csv",
        (
            FieldSpec("InvoiceID", "invoice_id", to_whole),
            FieldSpec("product_id", "product_id", to_whole),
            FieldSpec("quantity", "quantity", to_whole),
            FieldSpec("line_total", "line_total", to_money),
        ),
    ),
}


@cache
def layouts_for(date_format: str) -> dict[str, FileLayout]:
    """Return `LAYOUTS` configured to parse dates with the given Spark datetime pattern."""
    return LAYOUTS | {
        "purchases": _build_purchases_layout("invoice_date", to_day, date_format)
    }


@cache
def timed_purchases(date_format: str) -> FileLayout:
    """Return the purchases layout with an `invoice_at` timestamp in place of `invoice_date`."""
    return _build_purchases_layout("invoice_at", to_moment, date_format)


def _build_purchases_layout(
    date_col: str, converter: Callable, date_format: str
) -> FileLayout:
    layout = LAYOUTS["purchases"]
    date_field = FieldSpec(
        "date", date_col, partial(converter, date_format=date_format)
    )
    return layout._replace(
        fields=tuple(date_field if f.header == "date" else f for f in layout.fields)
    )
