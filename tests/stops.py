"""Stopping a job around its commits, and restarting it until it gets through."""

import re
from collections.abc import Callable
from pathlib import PurePosixPath
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillbook.sources.folders import Folder


class Stopped(Exception):
    """Stands for the loss of the whole application."""


def inject_crash(when: Callable[[str], bool], after_commit: bool = False):
    """Stop where `when` is true of a version file's path: with the rows written, or committed."""
    commit = Folder.create_text

    def commit_or_stop(folder: Folder, name: str, text: str) -> None:
        stops = when(folder / name)
        if after_commit or not stops:
            commit(folder, name, text)
        if stops:
            raise Stopped(folder / name)

    return mock.patch.object(Folder, "create_text", commit_or_stop)


def run_with_crashes(
    job: Callable[[], DataFrame], versions: set[int], after_commit: bool = False
) -> DataFrame:
    """The job's result after one stop at each of the given versions of every table it writes."""
    stopped_at = set()

    def is_new_stop(path: str) -> bool:
        # Every attempt at an edition has a draft folder of its own, but is the same commit.
        commit = re.sub(r"/[^/]+(?=/_edition/)", "", path)
        if int(PurePosixPath(commit).stem) not in versions or commit in stopped_at:
            return False
        stopped_at.add(commit)
        return True

    with inject_crash(is_new_stop, after_commit):
        while True:
            try:
                result = job()
            except Stopped:
                continue
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise
                continue
            assert stopped_at
            return result
