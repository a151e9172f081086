"""Writers: snapshot tables, clustered layout, JSON Lines and reject sets."""

from hierloom.sinks.writers import (
    latest_version, read_table, write_clustered, write_jsonl, write_rejects, write_table)

__all__ = ["latest_version", "read_table", "write_clustered", "write_jsonl", "write_rejects",
           "write_table"]
