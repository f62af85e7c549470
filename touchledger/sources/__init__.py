"""Sources and sinks: declared-schema scans, shard stacking and table replacement."""

from touchledger.sources.schemas import SCHEMAS
from touchledger.sources.sinks import dataset_tag, ensure_checkpoint_dir, replace_table, shared_root
from touchledger.sources.tables import Sources, scan_shards, scan_table

__all__ = [
    "SCHEMAS",
    "Sources",
    "dataset_tag",
    "ensure_checkpoint_dir",
    "replace_table",
    "scan_shards",
    "scan_table",
    "shared_root",
]
