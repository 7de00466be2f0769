"""The filter audit against its SQL, on stored and on made-up texts."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import spark_rows, sql_rows
from tidepool.llm import filters

LABELS = "doc_id long, quality int, toxic int, part string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_its_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    assert spark_rows(filters.document_filter_audit(spark, base)) == sql_rows(con, filters.FILTER_AUDIT_SQL)


def test_small_blocks_and_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filters, "BLOCK_MB", 0)
    various = " ".join(f"wort{i}" for i in range(150))
    texts = [various, various, various + " #", "A" * 50, None, "", " \t\n", "é ß 漢字 é", "same " * 300_000, various.upper()]
    rows = [(i if i != 2 else None, text, "xx" if i % 3 else None, i, "clash") for i, text in enumerate(texts)]
    rows += [rows[0], rows[1], (1, "another text", "xx", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, block int, word string")
    labels = spark.createDataFrame([(0, 1, 0, "a"), (0, None, 1, "b"), (1, 1, 1, "c"), (None, 1, 1, "d")], LABELS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tmp_path}/{table}.parquet/*.parquet'")
    got = spark_rows(filters.audit(docs, labels))
    assert len(got) == 2 * 120 * 5
    assert got == sql_rows(con, filters.FILTER_AUDIT_SQL)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filters.audit(docs, spark.createDataFrame([], LABELS)).collect() == []
