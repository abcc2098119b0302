"""Slow, pure-Python reference implementations of the queries. They share no code with the library.

Each function named after a query takes a data directory and returns that query's expected rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq


@cache
def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def deduplicate_by(rows: Iterable, key: str) -> list:
    return list({getattr(row, key): row for row in rows}.values())
