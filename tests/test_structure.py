"""Tests that package layering and the list of queries match the documentation."""

import re
from pathlib import Path

import tripmart
from tripmart.queries import discover_queries

LAYERS = [
    ["schemas", "periods", "statements"],
    ["runtime"],
    ["functions"],
    ["operators"],
    ["sources"],
    ["sinks"],
    ["reports", "quality", "fleet", "network", "estimates", "models"],
    ["plans", "streaming"],
    ["llm"],
]
LAYER_INDEX = {name: index for index, layer in enumerate(LAYERS) for name in layer}


def test_package_imports_only_itself_and_lower_layers():
    for module in Path(tripmart.__file__).parent.glob("*/*.py"):
        package = module.parent.name
        for imported in re.findall(
            r"^from tripmart\.(\w+)", module.read_text("utf-8"), re.M
        ):
            assert (
                imported == package or LAYER_INDEX[imported] < LAYER_INDEX[package]
            ), module


def test_docs_list_all_queries():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| \[(\w+)\]", text, re.M)) == sorted(
        discover_queries()
    )
