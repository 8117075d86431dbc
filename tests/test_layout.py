"""The library and its tests stand alone."""

from __future__ import annotations

import os
import re

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _python_files(folder: str):
    for base, _, files in os.walk(os.path.join(ROOT, folder)):
        for name in files:
            if name.endswith(".py"):
                yield os.path.join(base, name)


def test_library_and_tests_import_nothing_from_outside():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    offenders = [p for folder in ("vaultline", "tests") for p in _python_files(folder) if pattern.search(open(p).read())]
    assert offenders == []
