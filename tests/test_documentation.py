"""Check that the documentation stays in sync with the available queries and commands."""

import re
from pathlib import Path

from txflow.catalog import all_queries
from txflow.cli import build_parser

ROOT = Path(__file__).parent.parent


def test_documented_queries_match_catalog():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(all_queries())


def test_readme_lists_every_command():
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    documented = re.findall(r"(?:`|txflow )([a-z-]+)", (ROOT / "README.md").read_text())
    assert commands and set(commands) <= set(documented)
