"""Table schemas, readers and writers."""

from tillscope.sources.schemas import SCHEMAS
from tillscope.sources.tables import read_table, read_tables, table_counts, table_path, table_stamp
from tillscope.sources.sinks import latest_version, publish_csv, new_version, write_csv, write_table

__all__ = ["SCHEMAS", "read_table", "read_tables", "table_counts", "table_path", "table_stamp", "write_csv", "write_table", "latest_version", "publish_csv", "new_version"]
