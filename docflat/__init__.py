"""docflat: flatten self-describing JSON exports into relational tables with Spark.

An export document keeps its dataset metadata and an ordered column header in
``meta.view`` and its rows, as positional arrays, in ``data``.  docflat parses
such documents with a fixed schema, splits them into a metadata table, an
approvals child table and a records table named by each document's own header,
and answers registry questions over them with built-in DataFrame operations.
"""

__version__ = "0.1.0"
