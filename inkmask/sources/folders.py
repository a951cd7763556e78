"""File access from inside tasks: a folder that every machine mounts, or one in an object store or HDFS."""

from __future__ import annotations

import os
import posixpath
import re
import shutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

from pyarrow import fs

from inkmask.sources.paging import PageLister, gcs_page_lister, s3_page_lister

_COPY_BUFFER_BYTES = 8 << 20
_PAGE_LISTERS = {"s3": s3_page_lister, "gcs": gcs_page_lister}


class MountedFolder:
    """A folder of the operating system's file tree, on a file system with POSIX semantics."""

    # How many files a task reads or writes at once, to hide the time that it waits for each.
    concurrent_files = 2
    # Whether several tasks can fill one file, and whether a listing can start at any name.
    writes_at_offsets, lists_in_order = True, False

    def __init__(self, root: str):
        self.root = root

    def entries(
        self, folder: str, *, follow_links: bool = False
    ) -> Iterator[tuple[str, bool]]:
        """The name of each entry of a subfolder, and whether it is a folder itself. They are read as they are used."""
        with os.scandir(_resolve_under_root(self.root, folder)) as listing:
            for entry in listing:
                # A name that is not UTF-8 is passed on in a printable form, and so reported as unreadable.
                yield entry.name.encode(
                    errors="backslashreplace"
                ).decode(), entry.is_dir(follow_symlinks=follow_links)

    def is_folder(self, path: str) -> bool:
        return os.path.isdir(_resolve_under_root(self.root, path))

    def size(self, path: str) -> int | None:
        """The bytes of a regular file, or None if there is none at ``path``."""
        file = Path(_resolve_under_root(self.root, path))
        return file.stat().st_size if file.is_file() else None

    def read(self, path: str, start: int = 0, n_bytes: int | None = None) -> bytes:
        """A regular file, or a part of it. Pipes and devices are refused, since reading them may never end."""
        file = Path(_resolve_under_root(self.root, path))
        if not file.is_file():
            raise FileNotFoundError(f"Not a regular file: {file}")
        with file.open("rb") as stream:
            stream.seek(start)
            return stream.read(n_bytes)

    def write(self, path: str, content: bytes) -> None:
        """Create or replace a file in one step, so that no reader ever sees part of it.

        The draft is named after the file, so a retry takes over what a lost task left. It is not emptied
        first, so two attempts that write it at the same time cannot spoil it for each other.
        """
        target = self._prepared(path)
        draft = target.with_name(
            f".{sha256(target.name.encode() + b'/' + content).hexdigest()}.partial"
        )
        with open(os.open(draft, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as stream:
            stream.write(content)
        try:
            draft.replace(target)
        except FileNotFoundError:
            if target.read_bytes() != content:
                raise

    def splice(self, parts: Sequence[str], target: str, offset: int) -> None:
        """Copy files one after the other into ``target`` from ``offset`` on, leaving the rest of it as it is."""
        with open(
            os.open(self._prepared(target), os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as stream:
            stream.seek(offset)
            for part in parts:
                with open(_resolve_under_root(self.root, part), "rb") as source:
                    shutil.copyfileobj(source, stream, _COPY_BUFFER_BYTES)

    def move(self, source: str, target: str) -> None:
        """Move a file, replacing one at ``target``."""
        os.replace(_resolve_under_root(self.root, source), self._prepared(target))

    def duplicate(self, source: str, target: str) -> None:
        """Give a file a second name, or else a copy, which appears whole or not at all. An existing one stays."""
        original = _resolve_under_root(self.root, source)
        copy = self._prepared(target)
        try:
            os.link(original, copy)
        except FileExistsError:
            pass
        except OSError:
            os.replace(shutil.copy(original, _make_temp_path(str(copy))), copy)

    def remove(self, path: str) -> None:
        """Remove a file that this run made."""
        os.remove(_resolve_under_root(self.root, path))

    def create(self, folder: str) -> None:
        """Make a subfolder if it is missing."""
        os.makedirs(_resolve_under_root(self.root, folder), exist_ok=True)

    def _prepared(self, path: str) -> Path:
        file = Path(_resolve_under_root(self.root, path))
        file.parent.mkdir(parents=True, exist_ok=True)
        return file


class RemoteFolder:
    """A folder of any file system that Arrow can reach, with the methods of :class:`MountedFolder`.

    Arrow can only list a folder whole. With ``list_page`` it is listed page by page instead, from any name on.
    Object stores sort a subfolder as if its name ended with a slash; ``sorts_with_slash`` is false for other stores.
    """

    concurrent_files = 16
    writes_at_offsets = False

    def __init__(
        self,
        file_system: fs.FileSystem,
        root: str,
        list_page: PageLister | None = None,
        sorts_with_slash: bool = True,
    ):
        self.file_system = file_system
        self.root = root
        self.lists_in_order = list_page is not None
        self._list_page = list_page
        self._sorts_with_slash = sorts_with_slash
        self._known_folders: set[str] = set()

    def entries(
        self, folder: str, *, follow_links: bool = False, after: str = ""
    ) -> Iterator[tuple[str, bool]]:
        if self._list_page is None:
            listing = self.file_system.get_file_info(
                fs.FileSelector(_resolve_under_root(self.root, folder))
            )
            yield from (
                (info.base_name, info.type == fs.FileType.Directory) for info in listing
            )
            return
        while page := self._list_page(_resolve_under_root(self.root, folder), after):
            yield from (
                entries := [
                    (name.removesuffix("/"), name.endswith("/")) for name in page
                ]
            )
            after = self.sort_key(*entries[-1])

    def sort_key(self, name: str, is_folder: bool) -> str:
        """The place of an entry in a paged listing."""
        return f"{name}/" if is_folder and self._sorts_with_slash else name

    def is_folder(self, path: str) -> bool:
        return (
            self.file_system.get_file_info(_resolve_under_root(self.root, path)).type
            == fs.FileType.Directory
        )

    def size(self, path: str) -> int | None:
        info = self.file_system.get_file_info(_resolve_under_root(self.root, path))
        return info.size if info.is_file else None

    def read(self, path: str, start: int = 0, n_bytes: int | None = None) -> bytes:
        with self.file_system.open_input_file(
            _resolve_under_root(self.root, path)
        ) as stream:
            stream.seek(min(start, stream.size()))
            return stream.read(n_bytes)

    def write(self, path: str, content: bytes) -> None:
        with self._drafted(path) as draft, self.file_system.open_output_stream(
            draft, compression=None
        ) as stream:
            stream.write(content)

    def splice(self, parts: Sequence[str], target: str, offset: int) -> None:
        if offset:
            raise ValueError("A remote file can only be written from its start.")
        with self._drafted(target) as draft, self.file_system.open_output_stream(
            draft, compression=None
        ) as stream:
            for part in parts:
                with self.file_system.open_input_file(
                    _resolve_under_root(self.root, part)
                ) as source:
                    shutil.copyfileobj(source, stream, _COPY_BUFFER_BYTES)

    def move(self, source: str, target: str) -> None:
        self.file_system.move(
            _resolve_under_root(self.root, source), self._prepared(target)
        )

    def duplicate(self, source: str, target: str) -> None:
        if self.size(target) is None:
            with self._drafted(target) as draft:
                self.file_system.copy_file(
                    _resolve_under_root(self.root, source), draft
                )

    def remove(self, path: str) -> None:
        self.file_system.delete_file(_resolve_under_root(self.root, path))

    def create(self, folder: str) -> None:
        if folder not in self._known_folders:
            self.file_system.create_dir(_resolve_under_root(self.root, folder))
            self._known_folders.add(folder)

    def _prepared(self, path: str) -> str:
        self.create(posixpath.dirname(confined(path)))
        return _resolve_under_root(self.root, path)

    @contextmanager
    def _drafted(self, path: str) -> Iterator[str]:
        """A hidden file to write, which takes the place of ``path`` only if the block ends well.

        A stream that is closed after an error still keeps what it has received, even in an object store. Opening a
        file empties it, so every attempt has a draft of its own.
        """
        target = self._prepared(path)
        draft = _make_temp_path(target)
        try:
            yield draft
            self.file_system.move(draft, target)
        except BaseException:
            with suppress(OSError):
                self.file_system.delete_file(draft)
            raise


Folder = MountedFolder | RemoteFolder

# Tasks get this along with the code that reads it.
STORES: dict[str, Callable[[str], Folder]] = {}


def register_store(scheme: str, open_location: Callable[[str], Folder]) -> None:
    """Let ``open_location`` open the folders of a scheme such as ``gs``, to supply credentials or a paged listing."""
    STORES[scheme] = open_location


def open_folder(location: str) -> Folder:
    """The folder at a location that carries its scheme, such as ``file:/mnt/mail`` or ``s3a://bucket/mail``."""
    scheme, _, path = location.partition(":")
    if scheme in STORES:
        return STORES[scheme](location)
    return MountedFolder(path) if scheme == "file" else open_remote(location)


def open_remote(location: str, list_page: PageLister | None = None) -> RemoteFolder:
    """A folder that Arrow can reach. S3 and Cloud Storage are listed in pages anyway, and others with ``list_page``."""
    file_system, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))
    if list_page is None and file_system.type_name in _PAGE_LISTERS:
        list_page = _PAGE_LISTERS[file_system.type_name]()
    return RemoteFolder(
        file_system, root, list_page, sorts_with_slash=file_system.type_name != "hdfs"
    )


def confined(path: str) -> str:
    """``path`` as a relative path that cannot climb out of the folder that it is joined to."""
    return posixpath.normpath(f"/{path}").lstrip("/")


def _resolve_under_root(root: str, path: str) -> str:
    return posixpath.join(root, confined(path))


def _make_temp_path(target: str) -> str:
    return posixpath.join(posixpath.dirname(target), f".{uuid4().hex}.partial")
