"""Listing and crash-safe replacement of the data files in a table folder.

No step relies on renaming a folder, which object stores do file by file. New files are staged, and the replacement
is committed by one small record that lists the old and new files. The new files are then moved in before the old
ones are moved out, so a reader that ignores commit records may see duplicate rows, but never misses a row.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from footfall.files import Location

# Run ID that prefixes the files and folders created by this run. The run deletes only those with this prefix.
RUN = uuid.uuid4().hex[:12]

_FILE_PREFIX_PATTERN = re.compile(r"[0-9a-f]{12}-(?P<label>\w+)-[0-9a-f]{12}")


class ConcurrentModificationError(RuntimeError):
    """Another job has replaced some of the same files. Nothing was changed, and the operation can be retried."""


class DataFile(NamedTuple):
    """A data file identified by its partition folder ("." in an unpartitioned table) and its name."""

    folder: str
    name: str

    def __str__(self) -> str:
        return f"{self.folder}/{self.name}"

    def write(self) -> str:
        """Return the prefix shared by all files from the same write, or the full name if there is none."""
        return (
            match[0] if (match := _FILE_PREFIX_PATTERN.match(self.name)) else self.name
        )

    def label(self) -> str | None:
        """Return the type of write that produced this file, if known."""
        return (
            match["label"] if (match := _FILE_PREFIX_PATTERN.match(self.name)) else None
        )

    def is_of(self, load_id: str) -> bool:
        return self.write().endswith(_digest(load_id))


class _FileReplacement(NamedTuple):
    name: str
    old: list[DataFile]
    new: list[DataFile]


def make_file_prefix(label: str, load_id: str | None = None) -> str:
    """Return the file name prefix for a new write."""
    return f"{RUN}-{label}-{_digest(load_id or uuid.uuid4().hex)}"


class DataFiles:
    """The files that make up a table.

    A replaced file is deleted if this run wrote it, unless ``keep_replaced`` is set. All other replaced files are
    archived in ``_replaced/`` and can be restored until the table's owner clears that folder.
    """

    def __init__(self, root: Location, keep_replaced: bool = False):
        self._root = root
        self._changes = root / "_changes"
        self._replaced = root / "_replaced"
        self._keep_replaced = keep_replaced

    def folders(self) -> set[str]:
        return {
            *_filter_visible_names(self._root.names()),
            *(file.folder for commit in self._unfinished() for file in commit.new),
        }

    def are_in_place(self) -> bool:
        """Return whether all commits have been applied, so that a plain folder listing is accurate."""
        return not self._unfinished()

    def current(self, folders: Collection[str]) -> dict[DataFile, str]:
        """Map each file in ``folders``, as of the latest commit, to its current path."""
        files = {
            file: f"{self._root}/{file}"
            for file in _list_data_files(self._root, folders)
        }
        for commit in self._unfinished():
            for file in commit.old:
                files.pop(file, None)
            staging_dir = self._changes / commit.name
            files |= {
                file: f"{staging_dir}/{file}"
                for file in _list_data_files(staging_dir, folders)
            }
        return files

    def exchange(
        self,
        old_files: Collection[DataFile],
        label: str,
        write_fn: Callable[[str, str], None],
    ) -> None:
        """Replace ``old_files`` with the output of ``write_fn(path, prefix)``, preserving concurrently added files.

        If the job stops before the commit, nothing has changed. If it stops later, :meth:`current` already reflects
        the commit, and :meth:`finish` applies it.
        """
        prefix = make_file_prefix(label)
        staging_dir = self._changes / prefix
        try:
            write_fn(str(staging_dir), prefix)
            self.finish()
            if not self.current({file.folder for file in old_files}).keys() >= set(
                old_files
            ):
                raise ConcurrentModificationError(
                    f"another job has rewritten files of {self._root}"
                )
        except Exception:
            staging_dir.delete()
            raise
        commit = _FileReplacement(
            prefix,
            sorted(old_files),
            _list_data_files(staging_dir, [".", *_list_partition_folders(staging_dir)]),
        )
        # Renaming a single file publishes its contents atomically on any store.
        (staging_dir / "_record").write_text(json.dumps([commit.old, commit.new]))
        (staging_dir / "_record").move_to(self._changes / f"{prefix}.json")
        self._carry_out(commit)

    def finish(self) -> None:
        """Apply any commits left pending by an interrupted job."""
        for commit in self._unfinished():
            self._carry_out(commit)

    def _unfinished(self) -> list[_FileReplacement]:
        commits = []
        for record_name in (
            name for name in self._changes.names() if name.endswith(".json")
        ):
            old_files, new_files = (
                [DataFile(*file) for file in files]
                for files in json.loads((self._changes / record_name).read_text())
            )
            commits.append(
                _FileReplacement(
                    record_name.removesuffix(".json"), old_files, new_files
                )
            )
        return commits

    def _carry_out(self, commit: _FileReplacement) -> None:
        staging_dir = self._changes / commit.name
        for file in _list_data_files(staging_dir, {file.folder for file in commit.new}):
            (staging_dir / str(file)).move_over(
                (self._root / file.folder).make_folder() / file.name
            )
        for file in commit.old:
            self._retire(
                self._root / file.folder,
                file.name,
                file.folder,
                keep=self._keep_replaced,
            )
        for name in (f"{commit.name}.json", commit.name):
            self._retire(self._changes, name, "_changes", keep=False)

    def _retire(
        self, folder: Location, name: str, archive_folder: str, keep: bool
    ) -> None:
        if name.startswith(RUN) and not keep:
            (folder / name).delete()
        elif (folder / name).exists():
            (folder / name).move_over(
                (self._replaced / archive_folder).make_folder() / name
            )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _filter_visible_names(names: Iterable[str]) -> list[str]:
    return [name for name in names if not name.startswith(("_", "."))]


def _list_partition_folders(table: Location) -> list[str]:
    return [name for name in _filter_visible_names(table.names()) if "=" in name]


def _list_data_files(table: Location, folders: Iterable[str]) -> list[DataFile]:
    return [
        DataFile(folder, name)
        for folder in folders
        for name in _filter_visible_names((table / folder).names())
        if "=" not in name
    ]
