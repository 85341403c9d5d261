"""The model graph: raw tables -> staging -> dimensions -> fact -> marts.

``Models`` builds each model at most once, on demand, from a source of raw
tables. Staging models stay lazy views. With a ``Warehouse`` and
``stored=True`` the dimensions, the fact and the marts are written as tables
and later models scan the stored files, which is how the full refresh runs;
without it everything is one lazy plan that Catalyst optimises as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carlake.plans import dimensions, facts, marts, staging
from carlake.sources.store import Warehouse

MART_NAMES = [
    "analise_vendas_concessionaria",
    "analise_vendas_vendedor",
    "analise_vendas_veiculo",
    "analise_vendas_temporal",
    "analise_vendas_regional",
]


class Models:
    def __init__(self, source, store: Warehouse | None = None, stored: bool = False, raw_overrides=None):
        """``source`` has ``read(table)``; ``raw_overrides`` replaces some raw tables by DataFrames."""
        self.source = source
        self.store = store
        self.stored = stored and store is not None
        self._raw: dict[str, DataFrame] = dict(raw_overrides or {})
        self._built: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = self.source.read(table)
        return self._raw[table]

    def _keep(self, name: str, df: DataFrame, store: bool) -> DataFrame:
        if store and self.stored:
            df = self.store.write(df, name)
        self._built[name] = df
        return df

    def stg(self, name: str) -> DataFrame:
        if name not in self._built:
            table, build = staging.STAGING[name]
            self._built[name] = build(self.raw(table))
        return self._built[name]

    def dim(self, name: str) -> DataFrame:
        if name not in self._built:
            stg_name, build, _ = dimensions.DIMENSIONS[name]
            self._keep(name, build(self.stg(stg_name)), store=True)
        return self._built[name]

    def use_dimensions(self, other: Models, names=None) -> None:
        """Take dimensions already built by another graph (for example a stored set)."""
        for name in names or dimensions.DIMENSIONS:
            self._built[name] = other.dim(name)

    def full_fact(self) -> DataFrame:
        """The fact built in full from the staged sales (never stored by itself).

        Built once per graph: the duplicate-key check behind it is an action.
        """
        if "_full_fact" not in self._built:
            self._built["_full_fact"] = facts.fct_vendas(
                self.stg("stg_vendas"),
                self.dim("dim_veiculos"),
                self.dim("dim_concessionarias"),
                self.dim("dim_vendedores"),
                self.dim("dim_clientes"),
            )
        return self._built["_full_fact"]

    def fact(self) -> DataFrame:
        if "fct_vendas" not in self._built:
            self._keep("fct_vendas", self.full_fact(), store=True)
        return self._built["fct_vendas"]

    def use_fact(self, fact: DataFrame) -> None:
        """Use an already built fact (for example an incrementally merged one)."""
        self._built["fct_vendas"] = fact

    def mart(self, name: str) -> DataFrame:
        if name not in self._built:
            self._keep(name, self._build_mart(name), store=True)
        return self._built[name]

    def _build_mart(self, name: str) -> DataFrame:
        f = self.fact()
        if name == "analise_vendas_concessionaria":
            return marts.analise_vendas_concessionaria(
                f, self.dim("dim_concessionarias"), self.dim("dim_cidades"), self.dim("dim_estados")
            )
        if name == "analise_vendas_vendedor":
            return marts.analise_vendas_vendedor(f, self.dim("dim_vendedores"), self.dim("dim_concessionarias"))
        if name == "analise_vendas_veiculo":
            return marts.analise_vendas_veiculo(f, self.dim("dim_veiculos"))
        if name == "analise_vendas_temporal":
            return marts.analise_vendas_temporal(f)
        if name == "analise_vendas_regional":
            return marts.analise_vendas_regional(
                f, self.dim("dim_concessionarias"), self.dim("dim_cidades"), self.dim("dim_estados")
            )
        raise KeyError(name)

    def model(self, name: str) -> DataFrame:
        if name in staging.STAGING:
            return self.stg(name)
        if name in dimensions.DIMENSIONS:
            return self.dim(name)
        if name == "fct_vendas":
            return self.fact()
        return self.mart(name)
