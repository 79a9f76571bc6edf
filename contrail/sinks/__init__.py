"""Writers for reports and cleaned tables."""

from contrail.sinks.csv import (
    append_csv,
    compact_folder,
    write_by_key,
    write_csv,
    write_single_csv,
    write_split_by_name,
)
from contrail.sinks.partitioned import read_file_partitioned, replace_file_partitions

__all__ = [
    "append_csv",
    "compact_folder",
    "read_file_partitioned",
    "replace_file_partitions",
    "write_by_key",
    "write_csv",
    "write_single_csv",
    "write_split_by_name",
]
