"""Generic, dataset-agnostic DataFrame operators."""
