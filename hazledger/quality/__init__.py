"""Data quality checks that show where dirty source data causes dropped rows, duplicates or nulls in the reports."""
