"""Test data builders and simple, unoptimized single-node reference implementations of the jobs."""
