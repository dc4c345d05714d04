"""Turning functions into subcommands.

A command is a function of the session and its options. Its docstring is its help, and each of its
parameters is described once, in :data:`OPTIONS`; those without a default are required.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from typing import NamedTuple

from cdcflow.schema import Key


def _key(text: str) -> Key:
    columns, _, tiebreak = text.partition(":")
    return Key(tuple(columns.split(",")), tuple(filter(None, tiebreak.split(","))))


def _parse_trigger(text: str) -> float | None:
    return None if text == "once" else float(text)


OPTIONS = {
    "landing": {"help": "folder that CSV files land in"},
    "inbox": {"help": "folder that Parquet files of feed rows are delivered to"},
    "table": {"help": "path of the table, or table:<name>"},
    "feed": {
        "help": "path of the change feed; to read, also a publication or plain Parquet"
    },
    "share": {"help": "path of the publication"},
    "source": {
        "help": "the current snapshot: a publication, stored table or plain Parquet"
    },
    "replica": {"help": "path of the incremental replica, or table:<name>"},
    "copy": {"help": "path of the full copy, or table:<name>"},
    "staging": {"help": "path of the staged changes, or table:<name>"},
    "quarantine": {"help": "path of the table for malformed lines"},
    "rejects": {"help": "path of the table for ambiguous changes"},
    "checkpoint": {"help": "folder for the stream's progress, on shared storage"},
    "snapshots": {"help": "exports of the table, told apart by snapshot_version"},
    "commits": {"help": "table of commit_version and commit_timestamp"},
    "grants": {"help": "table of recipient_name and share_name"},
    "catalog": {
        "help": "table of table_id, share_name, schema_name, table_name and with_feed"
    },
    "destination": {"help": "path to write to"},
    "data": {"help": "folder with the traffic dataset's Parquet files"},
    "name": {"help": "name of the recipient, load or query"},
    "schema": {"help": "the table's columns (default: 'origin string, amount bigint')"},
    "key": {"type": _key, "help": "key columns, then tiebreak columns: a,b:c"},
    "version": {"type": int, "help": "commit version"},
    "instant": {
        "type": datetime.fromisoformat,
        "help": "UTC time, as 2024-01-16T00:00",
    },
    "visible": {"help": "SQL condition on the rows that may be seen"},
    "sql": {"help": "query over the table, which it knows as t"},
    "files_per_batch": {
        "type": int,
        "help": "files in each batch (default: %(default)s)",
    },
    "commits_per_step": {
        "type": int,
        "help": "commits in each step (default: %(default)s)",
    },
    "trigger": {
        "type": _parse_trigger,
        "help": "seconds between batches, or 'once' to stop when done (default: %(default)s)",
    },
    "mode": {"help": "how changes are applied (default: %(default)s)"},
    "clauses": {"help": "which changes act (default: %(default)s)"},
}


class Command(NamedTuple):
    """A function, and the values that some of its options are limited to."""

    run: Callable
    choices: Mapping[str, Collection[str]]


COMMANDS: dict[str, Command] = {}


def command(name: str, **choices: Collection[str]) -> Callable[[Callable], Callable]:
    """Register the decorated function as a subcommand."""
    return lambda function: COMMANDS.setdefault(name, Command(function, choices)).run


def add_options(parser: argparse.ArgumentParser, of: Command) -> None:
    """Give a subcommand's parser an option for each parameter of its function."""
    _, *options = inspect.signature(of.run).parameters.values()
    for option in options:
        required = option.default is option.empty
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            required=required,
            default=None if required else option.default,
            choices=of.choices.get(option.name),
            **OPTIONS[option.name],
        )
