"""The folder holding the test tables, from the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
