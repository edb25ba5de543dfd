"""Sources and sinks: stored tables, staged writes, CSV export, workbook decoding."""

from tierline.sources.tables import FACT_COLUMNS, INCOMING_COLUMNS, Tables, read_table, table_path

__all__ = ["FACT_COLUMNS", "INCOMING_COLUMNS", "Tables", "read_table", "table_path"]
