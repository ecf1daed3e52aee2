"""Reports over mirrored tables, exported as timestamped CSV files."""
