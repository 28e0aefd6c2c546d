"""Ways to obtain a comparison side: stored tables, delimited extracts,
relational databases, BigQuery, and ordered samples of any of them."""
