"""Pre-load inspection of export files: contents, record counts, column types and changes."""
