"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

Each statement reads the input tables as views under their names. ``{{name}}`` stands for another file's statement.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """The complete statement of that name."""
    statement = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda mention: f"(\n{load_sql(mention[1])})", statement
    )
