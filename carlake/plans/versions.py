"""What dimensions were like earlier: every version of each row, and sales with the names of their day.

Dimensions are rebuilt in full and show today's values only. Here each load's
dimension is compared with the stored history: a row that changed ends its
latest version and begins the next one, a row that is gone ends its latest, and
a row that comes back begins another. Audit columns are no change, nor is
anything that the dimension's clean-up evens out, such as the case of a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.operators.joins import join_on_counted_side
from carlake.plans import dimensions, facts
from carlake.plans.detailed import NAMED_ROW_LIMIT
from carlake.plans.dimensions import DIMENSIONS
from carlake.sources.tables import LOADED_COPIES

AUDIT = ("data_inclusao", "data_atualizacao")
PERIOD = ("versao", "valido_de", "valido_ate", "colunas_alteradas")


def attributes(dimension: DataFrame, key: str) -> list[str]:
    """The columns whose changes make a version."""
    return [c for c in dimension.columns if c not in (key, *AUDIT, *PERIOD)]


def _version(number: Column, start: Column, end: Column, changed: Column, values: list[Column]) -> Column:
    return F.struct(number.cast("int").alias("versao"), start.alias("valido_de"), end.cast("timestamp_ntz").alias("valido_ate"),
                    changed.cast("array<string>").alias("colunas_alteradas"), *values)


def first_versions(dimension: DataFrame, key: str) -> DataFrame:
    """The history that begins with a dimension: every row is valid since it was created."""
    first = _version(F.lit(1), F.col("data_inclusao"), F.lit(None), F.array(), [F.col(c) for c in attributes(dimension, key)])
    return dimension.select(key, first.alias("v")).select(key, "v.*")


def next_versions(history: DataFrame, dimension: DataFrame, key: str, since: str, until: str) -> DataFrame:
    """The history after one more load, which found ``dimension`` at ``until``; the load before it was at ``since``.

    A change counts from the row's change stamp if that lies between the two
    loads, else from ``until``, since when it happened is then unknown.
    """
    names = attributes(dimension, key)
    latest = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("versao"))) == 1
    stored = history.select(key, F.struct(*PERIOD, *names).alias("stored"), latest.alias("latest"))
    now = dimension.select(F.col(key).alias("now_key"), F.struct(*AUDIT, *names).alias("now"))
    known, present, valid = F.col("stored").isNotNull(), F.col("now").isNotNull(), F.col("stored.valido_ate").isNull()

    changed = F.array_compact(F.array(*[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in sorted(names)]))
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (since, until))
    stamp = F.col("now.data_atualizacao")
    start = F.when((stamp >= first) & (stamp < last), stamp).otherwise(last)
    renewed = known & F.col("latest") & present & (~valid | (F.size(changed) > 0))

    end = F.when(F.col("latest") & valid, F.when(~present, last).when(renewed, start)).otherwise(F.col("stored.valido_ate"))
    kept = F.when(known, _version(F.col("stored.versao"), F.col("stored.valido_de"), end, F.col("stored.colunas_alteradas"),
                                  [F.col(f"stored.{c}").alias(c) for c in names]))
    values = [F.col(f"now.{c}").alias(c) for c in names]
    added = F.when(~known, _version(F.lit(1), F.col("now.data_inclusao"), F.lit(None), F.array(), values)).when(
        renewed, _version(F.col("stored.versao") + 1, start, F.lit(None), changed, values))
    joined = stored.join(now, F.col(key) == F.col("now_key"), "full")
    return joined.select(F.coalesce(key, "now_key").alias(key), F.inline(F.array_compact(F.array(kept, added))))


def history_report(histories: dict[str, DataFrame]) -> DataFrame:
    """(dimensao, id, versao, period, changed columns) over the histories of all dimensions."""
    report = None
    for name, history in histories.items():
        part = history.select(F.lit(name).alias("dimensao"), F.col(history.columns[0]).alias("id"), *PERIOD)
        report = part if report is None else report.unionByName(part)
    return report


def version_at(versions: Column, time: Column) -> Column:
    """The latest version that had begun: the first if none had, the last if the time is null."""
    return F.element_at(F.filter(versions, lambda v: (v["versao"] == 1) | time.isNull() | (v["valido_de"] <= time)), -1)


def with_version(sales: DataFrame, history: DataFrame, column: str, name: str, time: str = "data_venda") -> DataFrame:
    """The sales with ``name``, the version at ``time`` of the row that ``column`` names; null if it names none.

    A row's few versions travel together in one array, so sales are joined by
    key alone and none is repeated. Tables of a counted size are sent to every executor.
    """
    key = history.columns[0]
    versions = history.groupBy(F.col(key).alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("versao", "valido_de", *attributes(history, key)))).alias("_versions"))
    joined = join_on_counted_side(sales, versions, F.col(column) == F.col("_key"), "left", history.count(), NAMED_ROW_LIMIT)
    return joined.withColumn(name, version_at(F.col("_versions"), F.col(time))).drop("_key", "_versions")


def sales_as_of_sale_date(fact: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with the names, places and list price of its day; unknown keys leave them null.

    A dealership's version names the city and the city's version the state, so
    a dealership that moved keeps its earlier sales where they were made.
    """
    path = [("veiculo_id", "dim_veiculos", "_veiculo"), ("concessionaria_id", "dim_concessionarias", "_concessionaria"),
            ("_concessionaria.cidade_id", "dim_cidades", "_cidade"), ("_cidade.estado_id", "dim_estados", "_estado"),
            ("vendedor_id", "dim_vendedores", "_vendedor"), ("_vendedor.concessionaria_id", "dim_concessionarias", "_do_vendedor"),
            ("cliente_id", "dim_clientes", "_cliente")]
    out = fact
    for column, dimension, name in path:
        out = with_version(out, histories[dimension], column, name)
    return out.select(
        "venda_id", "data_venda", "valor_venda", "_veiculo.nome_veiculo", "_veiculo.tipo", "_veiculo.valor_sugerido", "_concessionaria.concessionaria",
        "_cidade.nome_cidade", "_estado.nome_estado", "_estado.sigla", "_vendedor.nome_vendedor",
        F.col("_do_vendedor.concessionaria").alias("concessionaria_vendedor"), "_cliente.nome_cliente")


# Reference SQL (DuckDB): the history after one load over the raw copies of the load before.
_COMPARED = {
    "dim_estados": ("estado_id", ["nome_estado", "sigla"]),
    "dim_cidades": ("cidade_id", ["estado_id", "nome_cidade"]),
    "dim_concessionarias": ("concessionaria_id", ["cidade_id", "concessionaria"]),
    "dim_vendedores": ("vendedor_id", ["concessionaria_id", "nome_vendedor"]),
    "dim_clientes": ("cliente_id", ["concessionaria_id", "endereco", "nome_cliente"]),
    "dim_veiculos": ("veiculo_id", ["nome_veiculo", "tipo", "valor_sugerido"]),
}


def _versions_sql(name: str, since: str, until: str) -> str:
    """Both versions of each row of one dimension, with its attributes."""
    key, columns = _COMPARED[name]
    table = name[len("dim_"):]
    new = getattr(dimensions, f"{name.upper()}_SQL")
    old = new.replace(f"FROM {table}", f"FROM {LOADED_COPIES[table]}")
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in columns)
    changed = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in columns)
    start = (f"CASE WHEN n.data_atualizacao >= TIMESTAMP '{since}' AND n.data_atualizacao < TIMESTAMP '{until}' "
             f"THEN n.data_atualizacao ELSE TIMESTAMP '{until}' END")
    both = f"({old}) o JOIN ({new}) n ON o.{key} = n.{key} WHERE {differs}"
    return f"""
SELECT o.{key} AS id, 1 AS versao, o.data_inclusao AS valido_de,
       CASE WHEN n.{key} IS NULL THEN TIMESTAMP '{until}' WHEN {differs} THEN {start} END AS valido_ate,
       CAST([] AS VARCHAR[]) AS colunas_alteradas, {", ".join(f"o.{c}" for c in columns)}
FROM ({old}) o LEFT JOIN ({new}) n ON o.{key} = n.{key}
UNION ALL
SELECT n.{key}, 1, n.data_inclusao, NULL, [], {", ".join(f"n.{c}" for c in columns)}
FROM ({new}) n WHERE n.{key} NOT IN (SELECT {key} FROM ({old}))
UNION ALL
SELECT n.{key}, 2, {start}, NULL, list_filter([{changed}], lambda x: x IS NOT NULL), {", ".join(f"n.{c}" for c in columns)} FROM {both}"""


def dimension_history_sql(since: str, until: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dimensao, id, versao, valido_de, valido_ate, colunas_alteradas FROM ({_versions_sql(name, since, until)})" for name in DIMENSIONS)


def sales_as_of_sale_date_sql(since: str, until: str) -> str:
    def at(alias: str, name: str, key: str) -> str:
        versions = _versions_sql(name, since, until)
        return (f"LEFT JOIN ({versions}) {alias} ON {alias}.id = {key} AND {alias}.versao = (SELECT max(versao) FROM ({versions}) x "
                f"WHERE x.id = {key} AND (x.versao = 1 OR f.data_venda IS NULL OR x.valido_de <= f.data_venda))")

    return f"""
SELECT f.venda_id, f.data_venda, f.valor_venda, v.nome_veiculo, v.tipo, v.valor_sugerido, c.concessionaria, m.nome_cidade, e.nome_estado, e.sigla,
       s.nome_vendedor, l.concessionaria AS concessionaria_vendedor, k.nome_cliente
FROM ({facts.FCT_VENDAS_SQL}) f
{at("v", "dim_veiculos", "f.veiculo_id")}
{at("c", "dim_concessionarias", "f.concessionaria_id")}
{at("m", "dim_cidades", "c.cidade_id")}
{at("e", "dim_estados", "m.estado_id")}
{at("s", "dim_vendedores", "f.vendedor_id")}
{at("l", "dim_concessionarias", "s.concessionaria_id")}
{at("k", "dim_clientes", "f.cliente_id")}"""
