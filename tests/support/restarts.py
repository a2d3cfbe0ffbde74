"""Helpers for simulating lakehouse state after a shutdown or crash."""

import uuid
from pathlib import Path
from urllib.parse import urlparse

from formlake import Lakehouse


def get_local_root(lake):
    return Path(urlparse(lake.root.path).path)


def reopen_lake(lake, **settings):
    """Reopen the lakehouse as a new session would, with none of its tables in the catalog."""
    prefix = f"again_{uuid.uuid4().hex[:8]}_"
    settings = {"table_format": lake.table_format, **settings}
    return Lakehouse(lake.spark, lake.root.path, prefix=prefix, **settings)


def delete_last_checkpoint_commits(lake):
    """Simulate every stream stopping after writing its last batch but before the checkpoint commit."""
    for commits_dir in get_local_root(lake).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
