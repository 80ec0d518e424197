"""Builders for small test datasets. All values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}

MAX_ID = 2**63 - 1
CUSTOMER_IDS = [*range(-2, 22), MAX_ID, -MAX_ID - 1]
PRODUCT_IDS = [*range(-1, 16), MAX_ID]
CUSTOMER_TYPES = (
    ["private"] * 4 + ["wholesaler"] * 4 + ["Private", " wholesaler", "", "NA"]
)
CATEGORIES = (
    ["Bakery & Snacks"] * 4 + ["Décor"] * 3 + ["bakery & snacks", "", "c" * 101]
)
ITEMS = [
    "Rye bread",
    " rye\t BREAD\r\n",
    'Mug, 12" wide',
    "two\nlines",
    "back\\slash\\",
    "ДЗИҐА",
    "дзиґа",
    "NA",
    "",
    " ",
    "🥐" * 200,
    "🥐" * 201,
]
LIST_PRICES = ["0.70", "0.70", "2.00", "5.00", "100.00", "0", "-1.00", "0.0001"]
QUANTITIES = [1, 1, 2, 2, 3, 3, 4, 8, 0, -1, -2, -3]
AMOUNTS = [
    "2.10",
    "-2.10",
    "0",
    "0.005",
    "0.015",
    "-0.045",
    "4.00",
    "6.00",
    "12.50",
    "20000",
]
OVERFLOW_QUANTITIES = [2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 3 * 10**12]
OVERFLOW_AMOUNTS = [
    "99999999.995",
    "99999999.9949",
    "-99999999.995",
    "99999999999.9999",
]
DAYS = [
    *(date(2014, 12, 1) + timedelta(days) for days in (-1, 0, 6, 7, 27, 28, 30, 31)),
    *(date(2015, 12, 1) + timedelta(days) for days in (-62, -61, -1, 0, 1, 30, 31)),
    date(2013, 6, 15),
    date(2014, 1, 31),
]
LOAD_TIMES = [
    datetime(2016, 1, 1, 2, 0, 0, 1),
    datetime(2016, 1, 4, 2, 0, 0, 1),
    datetime(2016, 1, 4, 2, 0, 0, 2),
    datetime(2016, 1, 9),
    datetime(2016, 2, 1, 23, 59, 59, 999999),
    datetime(2016, 2, 2),
    datetime(2016, 3, 13, 2, 30),
]
RERUN_TIME = datetime(2016, 1, 9, 5)
LOAD_DAYS = [
    date(2015, 12, 24) + timedelta(days) for days in (0, 1, 8, 11, 16, 38, 39, 70)
]


def write_tables(output_dir, **rows_by_table):
    """Write every source table as Parquet; tables with no rows provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def load_time_filter(start, stop):
    """Build a filter for edge-case loads in the range `[LOAD_TIMES[start], LOAD_TIMES[stop])`."""
    start_ts, end_ts = ([*LOAD_TIMES, datetime.max][index] for index in (start, stop))
    return (col("load_at") >= timestamp_ntz_literal(start_ts)) & (
        col("load_at") < timestamp_ntz_literal(end_ts)
    )


def add_row_numbers(rows):
    """Prepend to each row a non-consecutive `row_no` that exceeds the 32-bit range."""
    return [(2**40 + 3 * index, *row) for index, row in enumerate(rows)]


def generate_edge_case_tables(seed=7):
    """Sample low-cardinality keys and boundary values to get many ties, nulls and duplicates."""
    rng = random.Random(seed)

    def sample(values, rare_values=()):
        draw = rng.random()
        return (
            None
            if draw < 0.05
            else rng.choice(rare_values if rare_values and draw > 0.985 else values)
        )

    def sample_decimal(values, rare_values=()):
        return (text := sample(values, rare_values)) and Decimal(text)

    def make_customer():
        return sample(CUSTOMER_IDS[3:]), sample(CUSTOMER_TYPES)

    def make_product():
        return (
            sample(PRODUCT_IDS[2:]),
            sample(ITEMS),
            sample(CATEGORIES),
            sample_decimal(LIST_PRICES),
        )

    def sample_invoice_id():
        return sample(range(-3, 60), [MAX_ID])

    def make_purchase(dates):
        quantity = sample(QUANTITIES, OVERFLOW_QUANTITIES)
        return (
            sample_invoice_id(),
            sample(dates),
            sample(CUSTOMER_IDS),
            sample(PRODUCT_IDS),
            quantity,
        )

    def make_invoice_item():
        quantity = sample(QUANTITIES, OVERFLOW_QUANTITIES)
        return (
            sample_invoice_id(),
            sample(PRODUCT_IDS),
            quantity,
            sample_decimal(AMOUNTS, OVERFLOW_AMOUNTS),
        )

    def make_rows(row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def make_loads(row_factory, count):
        rows_by_load_time = {ts: make_rows(row_factory, count) for ts in LOAD_TIMES}
        rows_by_load_time[RERUN_TIME] = rows_by_load_time[LOAD_TIMES[3]]
        return [(ts, row) for ts, rows in rows_by_load_time.items() for row in rows]

    # Customers with id >= 10 start purchasing later, so there is more than one cohort.
    purchases = [
        row
        for row in make_rows(lambda: make_purchase(DAYS), 700)
        if not (row[1] and row[2] and row[2] >= 10 and row[1] < date(2014, 12, 1))
    ]
    tables = {
        "raw_customers": add_row_numbers(make_rows(make_customer, 50)),
        "raw_products": add_row_numbers(make_rows(make_product, 40)),
        "raw_purchases": purchases,
        # Product 3 is never sold in the outlet after 2014.
        "outlet_purchases": [r for r in purchases if r[3] != 3 or str(r[1]) < "2015"],
        "raw_invoice_items": make_rows(make_invoice_item, 900),
        "customer_loads": add_row_numbers(
            (ts, *row) for ts, row in make_loads(make_customer, 8)
        ),
        "product_loads": add_row_numbers(
            (ts, *row) for ts, row in make_loads(make_product, 8)
        ),
        "purchase_loads": [
            (*row, ts) for ts, row in make_loads(lambda: make_purchase(LOAD_DAYS), 120)
        ],
        "invoice_item_loads": [
            (*row, ts) for ts, row in make_loads(make_invoice_item, 120)
        ],
        "csv_records": add_row_numbers(generate_edge_case_deliveries()),
    }
    tables["invoice_item_loads"].append(
        (None, None, 1, Decimal(1), datetime(2016, 2, 20))
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


# Synthetic CSV data: deliberately unusual but valid files, followed by corrupt records.
VALID_FILES = {
    "customers.csv": [
        "note,customer_type,CustomerID",
        'x,"private",1',
        '"a,""b""",wholesaler, 2.0 ',
        "",
        None,
        ",NA,3e0",
        ', wholesaler,"+1"',
        "x,private,null",
        "x",
        "x,гурт,9223372036854775807",
        "x,private,-9223372036854775808.000",
    ],
    "products.csv": [
        "product_id,item,category,price",
        "10,Rye bread,Bakery & Snacks,2.00005",
        '11,"Crackers, ""salted""",Bakery & Snacks,4',
        '12,"two\nlines\r\n\nand ""more""\n",back\\,.7',
        '11,"Crackers, ""salted""",Bakery & Snacks,5.',
        '13,"",#N/A N/A',
        ",nameless,,1e-9",
    ],
    "purchases.csv": [
        "InvoiceID,date,CustomerID,product_id,quantity",
        "100,2014-12-05,1,10,2",
        "100,2014-12-05,1,10,2",
        '100,"2014-12-04",77,10,9',
        "101,2016-02-29,2,11,-1",
        "102,2015-01-10,3,12",
        "103,NaN,1,99,1",
    ],
    "invoice_items.csv": [
        "InvoiceID,till,product_id,quantity,line_total",
        '100,"web, app",10,2,4.00010',
        "100,12 pcs,10,2,4.00025",
        "101,,11,-1,-5.00005",
        "102,T1,12,3,2.1",
        "104,T1,13,0,0",
        "1.05e2,T1,13,NA,None",
        ",T1,99,1,1",
    ],
}
CORRUPT_RECORDS = {
    "customers.csv": [
        "x,private,1.5",
        "x,private,9223372036854775808",
        "x,private,1,",
        ",, ",
    ],
    "products.csv": [
        "14,Mug,Kitchen,99999999999999.99995",
        "x,Mug,Kitchen,y",
        '15,,,"1,5"',
    ],
    "purchases.csv": [
        ",2015-02-29,1,10,1",
        "1,2015-2-3,1,10,1",
        "1, 2015-02-03,1,10,1",
        " ",
    ],
    "invoice_items.csv": [
        "1,T1,10,1,inf",
        "1,T1,10,0x10,1",
        "1,T1,10,1,1d",
        "1,T1,1e-1,1,1",
    ],
}


def generate_edge_case_deliveries():
    """Generate eight daily deliveries: corrupt, valid, incomplete, changed, orphaned or empty."""

    def append_records(extra_records):
        return {
            name: lines + extra_records.get(name, [])
            for name, lines in VALID_FILES.items()
        }

    incomplete = {
        "customers.csv": ["customerid,customer_type", "x,private"],
        "purchases.csv": ["InvoiceID,day,quantity", "1,soon,many"],
        "notes.csv": ["a,b,c,d", "1,1.0,x", "9223372036854775808,2,3,", "x,x,x,x,x"],
    }
    changed = append_records(
        {"products.csv": ["10,Rye bread,Bakery & Snacks,1.5", "14,Mug,Kitchen,"]}
    )
    deliveries = [
        append_records(CORRUPT_RECORDS),
        VALID_FILES,
        incomplete,
        changed,
        append_records(
            {
                "purchases.csv": ["105,2015-01-01,8,98,1"],
                "invoice_items.csv": ["1,,97,1,1"],
            }
        ),
        {name: [lines[0], ""] for name, lines in VALID_FILES.items()},
        VALID_FILES,
        {"notes.csv": ["a", None]},
    ]
    return [
        (date(2016, 1, day), name, lines[0], record)
        for day, delivery in enumerate(deliveries, start=1)
        for name, lines in delivery.items()
        for record in lines[1:]
    ]
