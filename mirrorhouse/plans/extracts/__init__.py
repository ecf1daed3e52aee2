"""Select extracts to download and land them in export folders."""
