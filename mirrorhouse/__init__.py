"""Mirror, query and reconcile the bulk exports of a learning platform on Apache Spark."""

__version__ = "0.1.0"
