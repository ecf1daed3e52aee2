"""Locate the sample data directories."""

import os

import pytest


def require_sample_folder(name: str) -> str:
    """Return a folder path under ``TEST_DATA_DIR``, or skip the test if the variable is unset."""
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, name)
