import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck
from tapekit.functions import schema as sc
from tapekit.operators import mirror as mr
from tapekit.sources.dataset import read_table
from tapekit.sources.source import range_predicates


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (mr.source_table_scan_job, mr.SOURCE_TABLE_SCAN_SQL),
    (mr.source_query_scan_job, mr.SOURCE_QUERY_SCAN_SQL),
    (mr.source_partitioned_scan_job, mr.SOURCE_PARTITIONED_SCAN_SQL),
    (mr.not_in_filter_job, mr.NOT_IN_FILTER_SQL),
    (mr.lowercase_columns_job, mr.LOWERCASE_COLUMNS_SQL),
    (mr.cast_by_spec_job, mr.CAST_BY_SPEC_SQL),
    (mr.best_fit_numerics_job, mr.BEST_FIT_NUMERICS_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_types_follow_rules(spark, small):
    narrowed = dict(mr.best_fit_numerics_job(spark, small).dtypes)
    assert narrowed["CONTRACTVERSION"] == "smallint" and narrowed["FEESPDDAYS"] == "int"
    assert narrowed["COLLSOLDAMT"] == "decimal(38,10)" and narrowed["INTRATE"] == "double"
    cast = dict(mr.cast_by_spec_job(spark, small).dtypes)
    assert cast["SOLDAMT"] == "double" and cast["INVAMT"] == "decimal(12,2)"


def test_schema_errors(spark):
    df = spark.createDataFrame([(1, 2)], "Ab int, aB int")
    with pytest.raises(ValueError):
        sc.lowercase_columns(df)
    one = spark.createDataFrame([(1, 2)], "Ab int, c int")
    with pytest.raises(ValueError):
        sc.cast_by_spec(one, "MISSING:float64")
    assert sc.cast_by_spec(one, "ab:float64").dtypes == [("Ab", "double"), ("c", "int")]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_range_predicates_cover_each_row_once(spark, request, folder):
    root = request.getfixturevalue(folder)
    source = read_table(spark, root, "contract_source")
    clauses = range_predicates("CREATIONDATE", dt.datetime(2005, 1, 1), dt.datetime(2026, 1, 1), 50)
    assert len(clauses) == 50
    tagged = source.select("ORDERID", *[F.expr(c).alias(f"r{i}") for i, c in enumerate(clauses)])
    hits = tagged.select("ORDERID", sum(F.coalesce(F.col(f"r{i}"), F.lit(False)).cast("int")
                                        for i in range(50)).alias("hits"))
    assert hits.where(F.col("hits") != 1).count() == 0


def test_numeric_range_predicates():
    assert range_predicates("id", 0, 100, 2) == ["(id < 50 OR id IS NULL)", "id >= 50"]


def test_source_query_leaves_session_views_alone(spark, small):
    from tapekit.sources.source import ParquetSource
    spark.range(1).createOrReplaceTempView("contract_source")
    rows = ParquetSource(spark, small).query("SELECT COUNT(*) AS n FROM {contract_source}").first().n
    assert rows == read_table(spark, small, "contract_source").count()
    assert spark.table("contract_source").count() == 1
    spark.catalog.dropTempView("contract_source")
