"""Jobs over the landed tables.

Each public function takes ``(spark, tables_dir, **params)`` where
``tables_dir`` holds one ``<name>.parquet`` per table, and returns a
DataFrame.  Jobs that also write (the candle table, archives, topics) take an
``out_dir`` or create a fresh folder under the session's shared checkpoint
folder.  Reference SQL that states a job's result lives next to it as a
``.sql`` file over views named like the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


# Shared SQL fragments, spliced into a file wherever ``{name}`` appears.
FRAGMENTS = ("trade_messages", "frame_trades", "page_trades", "csv_candles", "current_candles_any",
             "current_candles", "filled_series",)


def reference_sql(name: str) -> str:
    """The reference SQL text of ``name`` (a ``.sql`` file in this folder), fragments spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for fragment in FRAGMENTS:
        marker = "{" + fragment + "}"
        if marker in text:
            text = text.replace(marker, reference_sql(fragment))
    return text
