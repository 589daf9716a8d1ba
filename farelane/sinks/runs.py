"""Output versioned by run as `<folder>/run=<n>`, where the highest run number is current."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from farelane.files import Folder


@contextmanager
def draft_in(folder: Folder) -> Iterator[Folder]:
    """Yield a staging folder hidden from readers, and delete anything left in it on exit."""
    staging_folder = folder / f"_draft-{uuid.uuid4().hex}"
    try:
        yield staging_folder
    finally:
        staging_folder.remove()


def _latest_run_number(folder: Folder) -> int:
    return max(map(int, folder.children("run=")), default=0)


def current_run(folder: Folder) -> Folder:
    run_number = _latest_run_number(folder)
    if not run_number:
        raise FileNotFoundError(f"Nothing has been written to {folder.path} yet.")
    return folder / f"run={run_number}"


def open_run(folder: Folder, force_new: bool = False) -> Folder:
    """Return a streaming job's current run folder, or a new one if `force_new` or none exists."""
    run_number = _latest_run_number(folder)
    run_folder = (
        folder / f"run={run_number + 1 if force_new or not run_number else run_number}"
    )
    run_folder.create()
    return run_folder


@contextmanager
def new_run(folder: Folder) -> Iterator[Folder]:
    """Yield a staging folder and, on success, atomically commit all its tables as the next run."""
    with draft_in(folder) as staging_folder:
        staging_folder.create()
        yield staging_folder
        staging_folder.move_to(folder / f"run={_latest_run_number(folder) + 1}")
