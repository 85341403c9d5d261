import pytest

from carlake.functions import money, title_case
from carlake.jobs import loads, operators
from tests.oracle import assert_matches

CASES = {
    "source_scan": operators.SOURCE_SCAN_SQL,
    "extract_full": operators.EXTRACT_FULL_SQL,
    "delete_by_key": operators.DELETE_BY_KEY_SQL,
    "append_rows": loads.LOAD_VENDAS_INCREMENTAL_SQL,
    "load_incremental": loads.LOAD_VENDAS_INCREMENTAL_SQL,
    "merge_upsert": operators.MERGE_UPSERT_SQL,
    "materialize_view": operators.MATERIALIZE_VIEW_SQL,
    "materialize_table": operators.MATERIALIZE_TABLE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_reference_sql(spark, odd, name):
    assert_matches(getattr(operators, name)(spark, odd), CASES[name], odd)


@pytest.mark.parametrize("text, expected", [
    ("rui d'ávila", "Rui D'ávila"),
    ("embu-guaçu", "Embu-Guaçu"),
    ("EMBU-GUAÇU", "Embu-Guaçu"),
    ("j.p. motors", "J.P. Motors"),
    ("  two  spaces ", "  Two  Spaces "),
    ("a&b (x/y)", "A&B (X/Y)"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(title_case("s")).first()[0] == expected


@pytest.mark.parametrize("value, expected", [("2.345", "2.35"), ("-2.345", "-2.35"), ("100000.005", "100000.01"),
                                             ("80000", "80000.00")])
def test_money_rounds_half_away_from_zero(spark, value, expected):
    df = spark.createDataFrame([(value,)], "s string").selectExpr("CAST(s AS DECIMAL(12,3)) AS v")
    assert str(df.select(money("v")).first()[0]) == expected


def test_money_overflow_raises(spark):
    df = spark.createDataFrame([("99999999.995",)], "s string").selectExpr("CAST(s AS DECIMAL(12,3)) AS v")
    with pytest.raises(Exception):
        df.select(money("v")).collect()


def test_jdbc_source_names_the_table_it_could_not_read(spark):
    from carlake.sources.tables import JdbcSource, MissingSourceTable

    # A URL no JDBC driver accepts: nothing is contacted, the read fails at once.
    source = JdbcSource(spark, "jdbc:carlake-none://nowhere/db")
    with pytest.raises(MissingSourceTable, match="'vendas'"):
        source.read("vendas")


def test_jdbc_source_with_key_boundaries_names_the_table(spark):
    from carlake.sources.tables import JdbcSource, MissingSourceTable

    # Same unusable URL: the boundary-split read must fail the same way, naming the table.
    source = JdbcSource(spark, "jdbc:carlake-none://nowhere/db", boundaries={"vendas": [1, 1000, 5000000]})
    with pytest.raises(MissingSourceTable, match="'vendas'"):
        source.read("vendas")
