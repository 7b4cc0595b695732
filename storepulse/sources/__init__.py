"""Sources and sinks: declared-schema readers for the ERP extracts and writers for results."""

from storepulse.sources.extracts import Extracts, bound_query, read_extract, read_jdbc_table

__all__ = ["Extracts", "bound_query", "read_extract", "read_jdbc_table"]
