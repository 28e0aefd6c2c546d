"""tablerecon: reconcile two tables with Spark.

Columns of the two sides pair by normalized name, every cell is compared as
canonical text, and each kind of difference (row counts, schemas, one-sided
rows, changed rows by key, value-frequency drift) is a lazy Spark DataFrame.
"""

from tablerecon.plans.comparison import Comparison, compare, sampled_compare

__all__ = ["Comparison", "compare", "sampled_compare"]
