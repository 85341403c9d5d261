"""Diagnostics over the raw tables: orphans, repeats, profiles and load drift.

These read the operational tables and the warehouse copy directly, before any
cleanup, to show what the load and the models will meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.functions import changed_at
from carlake.operators.joins import join_on_counted_side
from carlake.session import shared_folder

# Sale column -> (table it points at, that table's key).
SALE_REFERENCES: dict[str, tuple[str, str]] = {
    "id_veiculos": ("veiculos", "id_veiculos"),
    "id_concessionarias": ("concessionarias", "id_concessionarias"),
    "id_vendedores": ("vendedores", "id_vendedores"),
    "id_clientes": ("clientes", "id_clientes"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _sale_references(vendas: DataFrame) -> DataFrame:
    """(id_vendas, coluna, valor) for the four references of every sale row."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(c).cast("bigint").alias("valor")) for c in SALE_REFERENCES
    ])).alias("r")
    return vendas.select("id_vendas", pairs).select("id_vendas", "r.coluna", "r.valor")


def orphan_sales(vendas: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per sale and reference that is NULL ('nulo') or names no row ('sem_pai').

    The referenced values are reduced to their distinct set first (combined
    map-side, so hot dealerships or vehicles cost nothing) and only that set
    meets the parent keys; the few orphan values found are counted and then
    broadcast back over the sales, which are never shuffled for the join.
    """
    refs = _sale_references(vendas)
    keys = _union([
        parents[table].select(F.lit(column).alias("coluna"), F.col(key).cast("bigint").alias("valor"))
        for column, (table, key) in SALE_REFERENCES.items()
    ]).where(F.col("valor").isNotNull())
    values = refs.where(F.col("valor").isNotNull()).select("coluna", "valor").distinct()
    shared_folder(vendas.sparkSession)
    orphan_values = values.join(keys, ["coluna", "valor"], "left_anti").checkpoint()
    missing = join_on_counted_side(refs, orphan_values, ["coluna", "valor"], "left_semi", orphan_values.count())
    nulls = refs.where(F.col("valor").isNull()).select("id_vendas", "coluna", F.lit("nulo").alias("problema"))
    return nulls.unionByName(
        missing.select("id_vendas", "coluna", F.lit("sem_pai").alias("problema"))
    ).distinct()


def duplicate_sale_keys(tables: dict[str, DataFrame], key: str = "id_vendas") -> DataFrame:
    """Keys present more than once, with their row count and distinct-row count, per table.

    Keys alone are counted first; whole rows are compared only where a key repeats.
    """
    frames = []
    for name, df in tables.items():
        others = [c for c in df.columns if c != key]
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("copias")).where(F.col("copias") > 1).select(F.col(key).alias("_repeated"))
        frames.append(
            join_on_counted_side(df, repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi", repeated.count())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("copias"), F.count_distinct(F.struct(*others)).alias("versoes"))
            .select(F.lit(name).alias("tabela"), key, "copias", "versoes")
        )
    return _union(frames)


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of every table.

    Each table becomes narrow (column, value) rows that are grouped once, so
    repeated values are combined before anything is shuffled.
    """
    frames = []
    for name, df in tables.items():

        def as_text(column: str, kind: str) -> Column:
            # Adding zero makes -0.0 the same value as 0.0.
            return (F.col(column) + F.lit(0.0) if kind in ("float", "double") else F.col(column)).cast("string")

        values = df.select(F.posexplode(F.array(*[as_text(c, kind) for c, kind in df.dtypes])).alias("_column", "_value"))
        per_column = values.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n")).groupBy("_column").agg(
            F.sum("_n").alias("linhas"), F.sum(F.when(F.col("_value").isNull(), F.col("_n")).otherwise(0)).alias("nulos"),
            F.count("_value").alias("distintos"))
        names = F.explode(F.array(*[F.struct(F.lit(i).alias("_column"), F.lit(c).alias("coluna")) for i, c in enumerate(df.columns)]))
        columns = df.sparkSession.range(1).select(names.alias("c")).select("c.*")
        frames.append(columns.join(per_column, "_column", "left").select(
            F.lit(name).alias("tabela"), "coluna", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("linhas", "nulos", "distintos")]))
    return _union(frames)


def unsold_entities(vendas: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Keys of dealerships, sellers, vehicles and customers that no sale names."""
    frames = []
    for column, (table, key) in SALE_REFERENCES.items():
        sold = vendas.select(F.col(column).cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
        frames.append(
            parents[table].select(F.col(key).cast("bigint").alias("id"))
            .join(sold, "id", "left_anti")
            .select(F.lit(table).alias("entidade"), "id")
        )
    return _union(frames)


def source_deletes_not_propagated(vendas: DataFrame, copy: DataFrame, key: str = "id_vendas") -> DataFrame:
    """Keys kept in the warehouse copy that the source no longer has."""
    return (
        copy.groupBy(key).agg(F.count(F.lit(1)).alias("linhas_na_copia"))
        .join(vendas.select(key).distinct(), key, "left_anti")
    )


def missed_updates(vendas: DataFrame, copy: DataFrame, max_id: int, max_ts, key: str = "id_vendas") -> DataFrame:
    """Sales that differ between source and copy but fall under the next load's watermark.

    ``colunas`` names the differing columns (NULLs equal to NULLs), sorted.
    Copies are removed while grouping by key, so each side is shuffled once.
    """
    columns = sorted(c for c in vendas.columns if c != key and c in copy.columns)
    if max_ts is None:
        return vendas.where(F.lit(False)).select(key, F.array().cast("array<string>").alias("colunas"))
    below = (F.col(key) <= F.lit(max_id)) & (changed_at() < F.lit(max_ts.isoformat(sep=" ")).cast("timestamp_ntz"))

    def versions(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(F.collect_set(F.struct(*columns)).alias(side))

    both = versions(vendas.where(below), "s").join(versions(copy, "t"), key)
    pairs = both.select(key, F.explode("s").alias("s"), "t").select(key, "s", F.explode("t").alias("t"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in columns
    ]))
    return pairs.select(key, differing.alias("colunas")).where(F.size("colunas") > 0)


def suspicious_change_stamps(tables: dict[str, DataFrame], read_at: str) -> DataFrame:
    """Rows whose change stamps cannot be right, per table (key = first column).

    'atualizacao_antes_inclusao': updated before it was created.
    'carimbo_futuro': created or updated after ``read_at``, the time the source
    was read. Such a stamp becomes the load watermark and hides every genuine
    update stamped before it, so these rows explain updates a load misses.
    """
    limit = F.lit(read_at).cast("timestamp_ntz")
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        problems = F.array_compact(F.array(
            F.when(F.col("data_atualizacao") < F.col("data_inclusao"), F.lit("atualizacao_antes_inclusao")),
            F.when((F.col("data_inclusao") > limit) | (F.col("data_atualizacao") > limit), F.lit("carimbo_futuro")),
        ))
        frames.append(
            df.select(F.lit(name).alias("tabela"), F.col(key).cast("bigint").alias("chave"), "data_inclusao",
                      "data_atualizacao", F.explode(problems).alias("problema"))
        )
    return _union(frames).distinct()


def load_reconciliation(vendas: DataFrame, copy: DataFrame, max_id: int, max_ts, key: str = "id_vendas") -> DataFrame:
    """Source against warehouse copy, by key: how many keys are only in the source
    ('so_origem'), only in the copy ('so_copia'), in both with different rows
    ('diferente', NULLs equal) or identical ('igual'), and how many of each the
    next incremental load would extract (``extraidas``).

    Both sides are reduced to one row per key first; the comparison is a
    single full outer join on the key.
    """
    columns = sorted(c for c in vendas.columns if c != key and c in copy.columns)

    def one_row_per_key(df: DataFrame, tag: str) -> DataFrame:
        row = F.struct(*columns)
        return df.groupBy(key).agg(F.min(row).alias(f"_{tag}"), (~F.min(row).eqNullSafe(F.max(row))).alias(f"_{tag}_varies"))

    s = one_row_per_key(vendas, "s")
    t = one_row_per_key(copy, "t")
    both = s.join(t, key, "full_outer")
    stamp = F.coalesce(F.col("_s.data_atualizacao"), F.col("_s.data_inclusao"))
    if max_ts is None:
        taken = F.col("_s").isNotNull()
    else:
        ts = F.lit(max_ts.isoformat(sep=" ")).cast("timestamp_ntz")
        taken = F.col("_s").isNotNull() & ((F.col(key) > F.lit(max_id)) | (stamp >= ts))
    category = (
        F.when(F.col("_t").isNull(), "so_origem")
        .when(F.col("_s").isNull(), "so_copia")
        .when(F.col("_s_varies") | F.col("_t_varies") | ~F.col("_s").eqNullSafe(F.col("_t")), "diferente")
        .otherwise("igual")
    )
    return both.groupBy(category.alias("categoria")).agg(
        F.count(F.lit(1)).alias("chaves"), F.count_if(taken).alias("extraidas")
    )


# Reference SQL (DuckDB) for the diagnostics.

# Columns of the operational tables, in ordinal order, as the source defines them.
RAW_COLUMNS: dict[str, list[str]] = {
    "estados": ["id_estados", "estado", "sigla", "data_inclusao", "data_atualizacao"],
    "cidades": ["id_cidades", "cidade", "id_estados", "data_inclusao", "data_atualizacao"],
    "concessionarias": ["id_concessionarias", "concessionaria", "id_cidades", "data_inclusao", "data_atualizacao"],
    "vendedores": ["id_vendedores", "nome", "id_concessionarias", "data_inclusao", "data_atualizacao"],
    "clientes": ["id_clientes", "cliente", "endereco", "id_concessionarias", "data_inclusao", "data_atualizacao"],
    "veiculos": ["id_veiculos", "nome", "tipo", "valor", "data_inclusao", "data_atualizacao"],
    "vendas": ["id_vendas", "id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes", "valor_pago",
               "data_venda", "data_inclusao", "data_atualizacao", "observacao"],
    "vendas_carregadas": ["id_vendas", "data_inclusao", "data_atualizacao", "id_veiculos", "id_concessionarias",
                          "id_vendedores", "id_clientes", "valor_pago", "data_venda", "observacao"],
}

ORPHAN_SALES_SQL = "\nUNION\n".join(
    f"SELECT id_vendas, '{column}' AS coluna, CASE WHEN {column} IS NULL THEN 'nulo' ELSE 'sem_pai' END AS problema "
    f"FROM vendas WHERE {column} IS NULL OR {column} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"
    for column, (table, key) in SALE_REFERENCES.items()
)

DUPLICATE_SALE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, id_vendas, count(*) AS copias, "
    f"count(DISTINCT ({', '.join(c for c in RAW_COLUMNS[t] if c != 'id_vendas')})) AS versoes "
    f"FROM {t} GROUP BY id_vendas HAVING count(*) > 1"
    for t in ("vendas", "vendas_carregadas")
)

RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
    f"count(DISTINCT {c}) AS distintos FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c in cols
)

UNSOLD_ENTITIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS entidade, {key} AS id FROM {table} "
    f"WHERE {key} NOT IN (SELECT {column} FROM vendas WHERE {column} IS NOT NULL)"
    for column, (table, key) in SALE_REFERENCES.items()
)

SOURCE_DELETES_NOT_PROPAGATED_SQL = """
SELECT id_vendas, count(*) AS linhas_na_copia FROM vendas_carregadas
WHERE id_vendas NOT IN (SELECT id_vendas FROM vendas) GROUP BY 1
"""

_SALE_COLUMNS = sorted(c for c in RAW_COLUMNS["vendas"] if c != "id_vendas")

MISSED_UPDATES_SQL = f"""
WITH w AS (SELECT max(id_vendas) AS max_id, max(coalesce(data_atualizacao, data_inclusao)) AS max_ts FROM vendas_carregadas),
s AS (SELECT DISTINCT v.* FROM vendas v, w WHERE v.id_vendas <= w.max_id
      AND coalesce(v.data_atualizacao, v.data_inclusao) < w.max_ts),
t AS (SELECT DISTINCT * FROM vendas_carregadas),
d AS (SELECT s.id_vendas, list_filter([{', '.join(
    f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in _SALE_COLUMNS)}], lambda x: x IS NOT NULL) AS colunas
      FROM s JOIN t ON s.id_vendas = t.id_vendas)
SELECT id_vendas, colunas FROM d WHERE len(colunas) > 0
"""

SUSPICIOUS_CHANGE_STAMPS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS tabela, CAST({cols[0]} AS BIGINT) AS chave, data_inclusao, data_atualizacao, "
    f"'atualizacao_antes_inclusao' AS problema FROM {t} WHERE data_atualizacao < data_inclusao "
    f"UNION SELECT '{t}', CAST({cols[0]} AS BIGINT), data_inclusao, data_atualizacao, 'carimbo_futuro' FROM {t} "
    f"WHERE data_inclusao > TIMESTAMP '2025-01-01' OR data_atualizacao > TIMESTAMP '2025-01-01'"
    for t, cols in RAW_COLUMNS.items()
)

LOAD_RECONCILIATION_SQL = f"""
WITH w AS (SELECT max(id_vendas) AS max_id, max(coalesce(data_atualizacao, data_inclusao)) AS max_ts FROM vendas_carregadas),
s AS (SELECT DISTINCT * FROM vendas), t AS (SELECT DISTINCT {', '.join(RAW_COLUMNS['vendas'])} FROM vendas_carregadas),
sk AS (SELECT id_vendas, count(*) AS n FROM s GROUP BY 1), tk AS (SELECT id_vendas, count(*) AS n FROM t GROUP BY 1),
k AS (SELECT coalesce(sk.id_vendas, tk.id_vendas) AS id_vendas, sk.n AS sn, tk.n AS tn FROM sk FULL JOIN tk ON sk.id_vendas = tk.id_vendas),
c AS (
  SELECT k.id_vendas,
    CASE WHEN k.tn IS NULL THEN 'so_origem' WHEN k.sn IS NULL THEN 'so_copia'
         WHEN k.sn > 1 OR k.tn > 1 OR EXISTS (SELECT 1 FROM s JOIN t ON s.id_vendas = t.id_vendas
              WHERE s.id_vendas = k.id_vendas AND ({', '.join('s.' + c for c in _SALE_COLUMNS)}) IS DISTINCT FROM
              ({', '.join('t.' + c for c in _SALE_COLUMNS)})) THEN 'diferente' ELSE 'igual' END AS categoria,
    k.sn IS NOT NULL AND EXISTS (SELECT 1 FROM s, w WHERE s.id_vendas = k.id_vendas AND (s.id_vendas > w.max_id
      OR coalesce(s.data_atualizacao, s.data_inclusao) >= w.max_ts)) AS taken
  FROM k)
SELECT categoria, count(*) AS chaves, count(*) FILTER (WHERE taken) AS extraidas FROM c GROUP BY 1
"""
