"""Readers that turn folders, ZIP archives and CSV lines into DataFrames."""
