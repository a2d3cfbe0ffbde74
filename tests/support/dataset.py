"""Dataset folders that tests can create, append to and read without Spark."""

import os
import time
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from formlake.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}
_file_mtime_counter = count(int(time.time()))


class Record(dict):
    """A row whose columns can also be read as attributes."""

    __getattr__ = dict.__getitem__

    def pick(self, *columns):
        return tuple(self[column] for column in columns)


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_rows(columns, *rows, **common_values):
    """Build row dicts from space-separated column names, per-row values and common values."""
    return [
        dict(zip(columns.split(), row, strict=True)) | common_values for row in rows
    ]


def records(table):
    return [Record(row) for row in table.to_pylist(maps_as_pydicts="strict")]


class DataFolder:
    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def create(cls, path, **tables):
        """Create all tables. Omitted tables are empty; tables passed as None get no data file."""
        dataset = cls(path)
        for name in TABLE_SCHEMAS:
            dataset.add(name, tables.get(name, []))
        return dataset

    def add(self, name, rows, days_old=0):
        """Append one file to a table. Streams read files with equal ``days_old`` in insertion order."""
        table_dir = Path(self.path, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        if rows is None:
            return
        fields = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        mtime = next(_file_mtime_counter)
        temp_path = table_dir / f".part-{mtime}"
        pq.write_table(
            pa.Table.from_pylist([dict(row) for row in rows], schema), temp_path
        )
        os.utime(temp_path, (mtime, mtime - days_old * 86_400))
        temp_path.rename(table_dir / f"part-{mtime}.parquet")

    def __getitem__(self, name):
        return records(pq.read_table(Path(self.path, f"{name}.parquet")))

    def sql(self, statement):
        """Run a DuckDB query with each table registered as a view of the same name."""
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                path = Path(self.path, f"{name}.parquet")
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
            return connection.sql(statement).arrow().read_all()
