"""Revenue, customer and product analytics.

The functions expect cleaned inputs: `sales` as returned by `cleaning.sales.match_sales`, `purchases`
with one row per line item, and dimensions with one row per ID. Facts are aggregated to one row per
customer or product before joining a dimension, so a high-volume wholesaler or product does not skew
the join. Plain window functions are used only on calendar-bounded data, such as monthly or daily rows.
"""
