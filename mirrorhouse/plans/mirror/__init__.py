"""Build and refresh a mirror, which stores one typed table per exported data set."""
