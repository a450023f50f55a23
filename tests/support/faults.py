"""Fault injection that fails a job after a table's rows are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from pumpledger.sources.folder import Folder


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Inject a commit failure for the table with this folder name and assert that the wrapped job raises it."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if folder.location.endswith(f"/{table}"):
            raise RuntimeError("stopped for the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
