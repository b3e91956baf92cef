"""Generic DataFrame operators: deduplication, key assignment, merges and checks."""
