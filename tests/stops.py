"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from airstrata.storage import files


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_commit(
    table_name: str, expected_exception: type[Exception] = Stopped
) -> Iterator[None]:
    """Fail the enclosed block after it writes the table's files but before it commits them."""
    original_claim_folder = files.claim_folder

    def claim_or_raise(spark, folder, *args):
        if f"/{table_name}/" in folder:
            raise Stopped(table_name)
        return original_claim_folder(spark, folder, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected_exception, match=table_name
    ):
        patch.setattr(files, "claim_folder", claim_or_raise)
        yield
