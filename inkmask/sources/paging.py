"""Paginated folder listing for object stores and HDFS, and splitting of the remaining key space into ranges."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from itertools import pairwise
from os.path import commonprefix
from typing import IO, Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

logger = logging.getLogger(__name__)

# Maps (folder, start_after) to the next page of names in code point order. An empty page ends the listing.
# Subfolder names end with a slash.
PageLister = Callable[[str, str], Sequence[str]]

_SPLITS_PER_POSITION = 16
_ERRORS_BY_STATUS = {403: PermissionError, 404: FileNotFoundError}


def s3_page_lister(client: Any = None) -> PageLister | None:
    """Return a page lister for ``bucket/prefix`` paths, or None if no client is given and boto3 is not installed.

    Uses the environment's default boto3 client. Pass a client with a custom endpoint for any S3-compatible store.
    """
    if client is None:
        try:
            import boto3
        except ImportError:
            logger.warning(
                "Without boto3, each folder of S3 is listed whole by one task."
            )
            return None
        client = boto3.client("s3")

    def list_page(folder: str, start_after: str) -> list[str]:
        bucket, _, prefix = f"{folder.rstrip('/')}/".partition("/")
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "StartAfter": prefix + start_after,
        }
        while True:
            page = client.list_objects_v2(**request)
            keys = [file["Key"] for file in page.get("Contents", ())]
            keys += [
                subfolder["Prefix"] for subfolder in page.get("CommonPrefixes", ())
            ]
            if (names := _names_after(keys, prefix, start_after)) or not page.get(
                "IsTruncated"
            ):
                return names
            request["ContinuationToken"] = page["NextContinuationToken"]

    return list_page


def gcs_page_lister(client: Any = None) -> PageLister | None:
    """Like :func:`s3_page_lister`, but using a google-cloud-storage client."""
    if client is None:
        try:
            from google.cloud import storage
        except ImportError:
            logger.warning(
                "Without google-cloud-storage, each folder of Cloud Storage is listed whole by one task."
            )
            return None
        client = storage.Client()

    def list_page(folder: str, start_after: str) -> list[str]:
        bucket, _, prefix = f"{folder.rstrip('/')}/".partition("/")
        for page in client.list_blobs(
            bucket, prefix=prefix, delimiter="/", start_offset=prefix + start_after
        ).pages:
            if names := _names_after(
                [*(blob.name for blob in page), *page.prefixes], prefix, start_after
            ):
                return names
        return []

    return list_page


def hdfs_page_lister(
    name_node: str, open_url: Callable[[str], IO[bytes]] = urlopen
) -> PageLister:
    """Return a page lister for the WebHDFS endpoint at ``name_node``. Override ``open_url`` to add credentials.

    HDFS sorts subfolders by name without the trailing slash.
    """

    def list_page(folder: str, start_after: str) -> list[str]:
        query = urlencode(
            {"op": "LISTSTATUS_BATCH"}
            | ({"startAfter": start_after} if start_after else {})
        )
        try:
            with open_url(
                f"{name_node.rstrip('/')}/webhdfs/v1{quote(folder)}?{query}"
            ) as response:
                entries = json.load(response)["DirectoryListing"]["partialListing"][
                    "FileStatuses"
                ]["FileStatus"]
        except HTTPError as error:
            raise _ERRORS_BY_STATUS.get(error.code, OSError)(
                f"Cannot list {folder}: {error}"
            ) from error
        # Listing a file returns a single entry with an empty pathSuffix.
        return [
            entry["pathSuffix"] + "/" * (entry["type"] == "DIRECTORY")
            for entry in entries
            if entry["pathSuffix"]
        ]

    return list_page


def split_remaining_range(
    listed_names: Sequence[str], end: str | None
) -> list[tuple[str, str | None]]:
    """Split the key space after ``listed_names``, up to and including ``end``, into disjoint (start, end] ranges.

    Stores do not expose their key distribution, so the listed names serve as a sample. Each boundary increments the
    last name at one position, using the characters that vary in the sample. The first ranges are therefore about the
    size of the sample, and later ones grow exponentially. Ranges that turn out too large are split again later.
    """
    last = listed_names[-1]
    prefix_length = len(commonprefix([listed_names[0], listed_names[-1]]))
    alphabet = sorted(
        {char for name in listed_names for char in name[prefix_length:]} - {"/"}
    )
    alphabet = alphabet[:: len(alphabet) // (_SPLITS_PER_POSITION + 1) + 1]
    boundaries = {
        last[:position] + char
        for position in range(prefix_length + 1)
        for char in alphabet
    }
    return list(
        pairwise(
            [
                last,
                *sorted(
                    key
                    for key in boundaries
                    if last < key and (end is None or key < end)
                ),
                end,
            ]
        )
    )


def _names_after(keys: Sequence[str], prefix: str, start_after: str) -> list[str]:
    """Return the sorted names after ``start_after``. A non-final page may be empty or just repeat that subfolder."""
    return sorted(name for key in keys if (name := key[len(prefix) :]) > start_after)
