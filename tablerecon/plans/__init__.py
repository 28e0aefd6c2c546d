"""Whole reconciliations built from the operators, and the jobs that run them."""
