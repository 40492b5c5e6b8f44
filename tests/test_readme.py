"""Test that the README example runs as written."""

from __future__ import annotations

import re
from pathlib import Path

from tailrace import Feed

README = Path(__file__).parents[1] / "README.md"


def test_readme_example_runs(spark, folder):
    history_df = spark.range(3_200).selectExpr(
        "id AS device_id", "1.5D AS amount", "'old' AS note"
    )
    source = Feed(folder / "source", history_df.schema)
    source.write(history_df.filter("device_id < 10"), 0)
    namespace = {
        "spark": spark,
        "root": folder,
        "history": history_df,
        "arrivals": source.read_stream(),
    }

    exec(
        re.search(
            r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
        )[1],
        namespace,
    )

    assert namespace["table"].read().filter("note IS NULL").count() == 10
    assert namespace["billed"].read().count() == 3_210 - 100
    assert namespace["per_key"].isStreaming
