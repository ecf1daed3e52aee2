"""Writers for CSV exports and stored tables. All are safe to retry."""
