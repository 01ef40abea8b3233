"""Some of the plans once more as DuckDB SQL over the input tables, to test them against.

Each file is named like its plan and may use the relations that ``_relations.sql`` defines.
"""

from importlib.resources import files


def plan_sql() -> dict[str, str]:
    """A complete statement for each plan that has one."""
    texts = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    relations = texts.pop("_relations")
    return {
        name: f"{relations}SELECT * FROM (\n{texts[name]})" for name in sorted(texts)
    }
