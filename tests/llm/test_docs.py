"""Tests that the example in the linkledger.llm README runs."""

import os
import re
from importlib import resources


def test_readme_example_runs(spark, samples, capsys):
    readme = (
        resources.files("linkledger.llm")
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    example = example.replace("/data/corpus", str(samples / "sf0.001"))
    exec(
        example.replace("/data/tokenizers", os.environ["TOKENIZER_DIR"]).replace(
            "build_session()", "spark"
        ),
        locals(),
    )
    assert "n_tokens" in capsys.readouterr().out
