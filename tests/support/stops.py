"""Inject job failures around the release commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from rollcall.sinks.releases import DraftRelease


@contextmanager
def stopped(after_publishing=False):
    """Inject and expect a job failure once all data is written, just before or after the commit."""
    original_commit = DraftRelease.commit

    def inject_failure(draft):
        if after_publishing:
            original_commit(draft)
        raise RuntimeError("stopped by the test")

    with patch.object(DraftRelease, "commit", inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
