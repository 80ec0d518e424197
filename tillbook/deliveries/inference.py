"""Schema inference for CSV files without a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
)

from tillbook.deliveries.extract import ExtractError
from tillbook.deliveries.layouts import FieldSpec, FileLayout
from tillbook.deliveries.parsing import header_column_count, is_record, parse_records
from tillbook.functions import csv_fields
from tillbook.sources.csv_files import read_records

# Ordered from narrowest to widest: a column gets the first type that fits all of its values.
_CONVERTERS = {
    "bigint": csv_fields.to_integer,
    "double": csv_fields.to_double,
    "string": csv_fields.to_text,
}


def infer_types(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Infer each column's type and count its nulls, scanning all records rather than a sample.

    Records with more fields than the header are skipped and counted in `skipped_records`.
    All-null columns default to string.
    """
    fits_header = size("fields") <= header_column_count()
    text = col("text")
    type_index = (
        when(text.isNull(), None)
        .when(csv_fields.to_integer(text).isNotNull(), 0)
        .when(csv_fields.is_number(text), 1)
        .otherwise(2)
    )
    widest_type = get(lit(list(_CONVERTERS)), F.max(type_index))
    return (
        records.withColumn("fields", csv_fields.split_fields(col("record_text")))
        .withColumns({"counts": is_record() & fits_header, "skipped": ~fits_header})
        .select(
            "*", posexplode(split("header_text", ",")).alias("place", "column_name")
        )
        .withColumn(
            "text", when(col("counts"), csv_fields.unquote(get("fields", "place")))
        )
        .withColumn("text", csv_fields.normalize_nulls(text))
        .groupBy(*per, "column_name")
        .agg(
            (F.min("place") + 1).alias("column_no"),
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            count_if(col("counts") & text.isNull()).alias("null_count"),
            count_if("skipped").alias("skipped_records"),
        )
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, inferring each column as bigint, double or string."""
    records = read_records(spark, path)
    columns = sorted(
        infer_types(records).collect(), key=lambda column: column.column_no
    )
    if any(column.skipped_records for column in columns):
        raise ExtractError(f"{path}: some records have more fields than the header")
    layout = FileLayout(
        path,
        tuple(
            FieldSpec(
                column.column_name, f"column_{index}", _CONVERTERS[column.inferred_type]
            )
            for index, column in enumerate(columns)
        ),
    )
    typed_df = parse_records(records, layout).filter("is_record").select(layout.columns)
    return typed_df.toDF(*(column.column_name for column in columns))
