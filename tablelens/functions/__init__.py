"""Column-level helpers shared by every operator: names, missing values, text parsing, statistics."""
