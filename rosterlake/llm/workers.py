"""Helpers for code that runs in Spark's Python workers."""

from __future__ import annotations

import gc
import sys
import types
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse, pairwise
from typing import Any

import pyarrow as pa


def worker_state(key: str, make: Callable[[], Any]) -> Any:
    """The object under ``key`` in this worker process, made on first use.

    Spark reuses its Python workers, but unpickles a task's code and globals
    anew each time; what should outlive a task (a loaded vocabulary, a memo)
    therefore lives in a module of its own.
    """
    kept = _states()
    if key not in kept:
        kept[key] = make()
    return kept[key]


def _states() -> dict[str, Any]:
    module = sys.modules.setdefault("_rosterlake_worker_state", types.ModuleType("_rosterlake_worker_state"))
    return module.__dict__.setdefault("states", {})


def free_states() -> None:
    """Free what earlier tasks left in this worker process, before a task that needs much memory itself.

    A vocabulary with its memo takes up to 200 MB. A later task that needs it makes it anew.
    """
    if states := _states():
        states.clear()
        gc.collect()  # memos refer to the objects that hold them


class Memo(dict):
    """A bounded memo: ``memo[text]`` computes a missing value once.

    When ``limit`` entries are reached they become the old generation, from
    which entries still in use are taken over; memory stays below two
    generations however many different keys the input has. Keys learned
    together share a generation, even if they alone are more than ``limit``.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest, self.old = compute, limit, longest, {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            self._keep(key, value)
        return value

    def _keep(self, key: str, value: bytes) -> None:
        if len(self) >= self.limit:
            self._age()
        self[key] = value

    def _age(self) -> None:
        self.old = dict(self)
        self.clear()

    def known(self, key: str) -> bytes | None:
        """The value of a key, or None if it would have to be computed."""
        return self.get(key) or self.old.get(key)

    def learn(self, keys: Iterable[str], compute: Callable[[list[str]], Iterable[bytes]]) -> None:
        """Compute the missing values of short keys together, where that costs less than one at a time."""
        new = [key for key in filterfalse(self.__contains__, set(keys)) if key not in self.old and len(key) <= self.longest]
        if new:
            values = compute(new)
            if len(self) + len(new) > self.limit:
                self._age()
            self.update(zip(new, values))


def short_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so that what is computed from a part stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _values(column: pa.Array) -> list:
    """The values of a column; lists of numbers as arrays."""
    if pa.types.is_list(column.type):
        numbers = column.values.to_numpy(zero_copy_only=False)
        return [numbers[first:last] for first, last in pairwise(column.offsets.to_pylist())]
    return column.to_pylist()


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of a sorted partition, one group at a time: the first ``keys`` columns' values, then the other columns' rows."""
    here, rows = None, []
    for batch in batches:
        for row in zip(*map(_values, batch.columns)):
            if row[:keys] != here:
                if rows:
                    yield here, rows
                here, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield here, rows


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    taken = {column.lower() for column in taken}
    while name.lower() in taken:
        name = "_" + name
    return name
