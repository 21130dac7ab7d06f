"""Runs SQL over a folder of tables and brings its rows, and those of DataFrames, into one comparable form."""

from pathlib import Path

import duckdb

PROJECT_TABLES = ["webrequest", "redirect", "sitelinks", "page_props", "entity_docs", "packed_histories",
                  "session_corpus", "item_vectors", "page_links", "article_texts", "events", "embeddings"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def canon(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def rows_of(df, columns=None):
    pdf = df.toPandas()
    cols = columns or list(pdf.columns)
    return sorted((tuple(canon(x) for x in r) for r in pdf[cols].itertuples(index=False)), key=repr)


def sql_rows(con, sql, columns):
    pdf = con.execute(sql).df()
    return sorted((tuple(canon(x) for x in r) for r in pdf[columns].itertuples(index=False)), key=repr)
