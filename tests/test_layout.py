"""The library and its tests stand alone."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def python_files(*folders):
    for folder in folders:
        yield from (ROOT / folder).rglob("*.py")


def imported_modules(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_library_names_no_data_folder():
    for path in python_files("tidemark"):
        assert "/root/" not in path.read_text(), path
