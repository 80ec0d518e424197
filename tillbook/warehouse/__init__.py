"""An incrementally loaded warehouse: raw layer, dimension history, merged facts and marts.

A *load* is the set of rows from one source with the same `load_at`. Every job commits once, at the
end, and handles replayed or late-arriving loads without double counting.
"""
