"""Tests that every query and CLI command is documented and that the README example runs."""

import re
from pathlib import Path

from linkledger.cli import COMMANDS
from linkledger.queries.catalogue import QUERIES

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_every_query_and_command_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|",
        (ROOT / "docs" / "queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert sorted(documented_queries) == sorted(QUERIES)
    assert [
        command
        for command in COMMANDS
        if f"`{command.__name__.replace('_', '-')}`" not in README
    ] == []


def test_readme_python_example_runs(awkward, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example.replace("/data/campaigns", awkward.folder), {})
    assert "conversion_rate" in capsys.readouterr().out
