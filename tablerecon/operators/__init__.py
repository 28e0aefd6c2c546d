"""DataFrame-to-DataFrame operators of a reconciliation.

Each operator takes a :class:`~tablerecon.operators.align.PreparedPair` (two
canonical tables with normalized column names) or a view built from one, and
returns a lazy DataFrame. No table rows are collected to the driver.
"""
