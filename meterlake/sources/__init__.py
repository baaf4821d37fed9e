"""Table schemas, readers and sinks."""
from meterlake.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
