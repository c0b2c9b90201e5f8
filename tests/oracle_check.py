"""Compare a Spark result with reference SQL inside DuckDB (full outer join on the key)."""

from __future__ import annotations

import tempfile

import duckdb


def mismatches(spark_df, con: duckdb.DuckDBPyConnection, sql: str, key: list[str],
               rel: float = 1e-9, abs_: float = 1e-9) -> tuple[int, list]:
    """Rows that differ between ``spark_df`` and ``sql`` (missing on a side, or a value apart)."""
    path = tempfile.mkdtemp(prefix="oracle-")
    spark_df.write.mode("overwrite").parquet(path)
    got_cols = spark_df.columns
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    types = {r[0]: r[1] for r in con.execute("DESCRIBE want").fetchall()}
    on = " AND ".join(f'a."{k}" IS NOT DISTINCT FROM b."{k}"' for k in key)
    preds = [f'(a."{key[0]}" IS NULL AND a."{key[1] if len(key) > 1 else key[0]}" IS NULL)' ,
             f'(b."{key[0]}" IS NULL AND b."{key[1] if len(key) > 1 else key[0]}" IS NULL)']
    for c in got_cols:
        if c in key:
            continue
        if types[c] in ("DOUBLE", "FLOAT") or types[c].startswith("DECIMAL"):
            preds.append(f'((a."{c}" IS NULL) <> (b."{c}" IS NULL) OR '
                         f'abs(a."{c}" - b."{c}") > {abs_} + {rel} * abs(b."{c}"))')
        else:
            preds.append(f'a."{c}" IS DISTINCT FROM b."{c}"')
    q = f"SELECT * FROM got a FULL OUTER JOIN want b ON {on} WHERE " + " OR ".join(preds)
    n = con.execute(f"SELECT count(*) FROM ({q})").fetchone()[0]
    sample = con.execute(f"{q} LIMIT 5").fetchall() if n else []
    dups = con.execute(f"SELECT count(*) - count(DISTINCT ({', '.join(chr(34)+k+chr(34) for k in key)})) FROM got").fetchone()[0]
    return n + dups, sample
