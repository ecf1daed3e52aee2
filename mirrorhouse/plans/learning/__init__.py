"""Grades, activity, discussions and predictions from the mirrored course tables."""
