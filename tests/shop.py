"""Synthetic retail CSV data, small enough to calculate expected results by hand."""

FILES = {
    # Customer 2 is duplicated, 4 has a null type, and 5 has no purchases.
    "customers.csv": """CustomerID,customer_type
1,private
2,private
3,wholesaler
2,wholesaler
4,
5,private
""",
    # Product 11 is duplicated with an updated price, and 13 has a null price.
    "products.csv": """product_id,item,category,price
10,Rye bread,Bakery & Snacks,2.00
11,"Crackers, salted",Bakery & Snacks,4.00
12,Mug,Kitchen,10.00
11,"Crackers, salted",Bakery & Snacks,5.00
13,Spoon,Kitchen,
""",
    # Invoice 100 has a split line item, 105 has two rows out of date order, and 107 has no customer.
    "purchases.csv": """InvoiceID,date,CustomerID,product_id,quantity
100,2014-12-05,1,10,2
100,2014-12-05,1,10,4
101,2014-12-20,2,11,10
102,2015-01-10,1,12,1
103,2015-12-01,2,10,20
104,2015-12-31,3,11,8
104,2015-12-31,3,13,2
105,2015-12-15,3,12,3
105,2015-11-15,1,12,9
106,2015-02-02,4,12,0
107,2015-03-03,,10,5
108,2015-01-20,1,10,3
""",
    # Unit price edge cases: invoice 102 exceeds list price, 106 is 0 / 0, and 108 rounds to 1.67.
    "invoice_items.csv": """InvoiceID,product_id,quantity,line_total
100,10,2,4.00
100,10,4,8.00
101,11,10,45.00
102,12,1,12.00
103,10,20,30.00
104,11,8,40.00
104,13,2,2.00
105,12,3,30.00
106,12,0,0.00
107,10,5,10.00
108,10,3,5.00
""",
}


def deliver(output_dir, added=None, without=()):
    """Write the CSV files, appending the records in `added` and skipping the files in `without`."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for filename, content in FILES.items():
        if filename not in without:
            (output_dir / filename).write_text(
                content + (added or {}).get(filename, ""), encoding="utf-8"
            )
    return str(output_dir)
