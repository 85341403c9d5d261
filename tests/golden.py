"""A tiny made-up warehouse for golden tests: two states, three dealerships, five sales.

All names, addresses and amounts below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

D = dt.datetime
CREATED = D(2024, 1, 1)

SCHEMAS = {
    "estados": "id_estados bigint, estado string, sigla string, data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz",
    "cidades": "id_cidades bigint, cidade string, id_estados bigint, data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz",
    "concessionarias": "id_concessionarias bigint, concessionaria string, id_cidades bigint, data_inclusao timestamp_ntz, "
                       "data_atualizacao timestamp_ntz",
    "vendedores": "id_vendedores bigint, nome string, id_concessionarias bigint, data_inclusao timestamp_ntz, "
                  "data_atualizacao timestamp_ntz",
    "clientes": "id_clientes bigint, cliente string, endereco string, id_concessionarias bigint, "
                "data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz",
    "veiculos": "id_veiculos bigint, nome string, tipo string, valor decimal(12,3), data_inclusao timestamp_ntz, "
                "data_atualizacao timestamp_ntz",
    "vendas": "id_vendas bigint, id_veiculos bigint, id_concessionarias bigint, id_vendedores bigint, id_clientes bigint, "
              "valor_pago decimal(12,3), data_venda timestamp_ntz, data_inclusao timestamp_ntz, "
              "data_atualizacao timestamp_ntz, observacao string",
}
SCHEMAS["vendas_carregadas"] = SCHEMAS["vendas"]

DIMENSION_ROWS = {
    "estados": [(1, "são paulo", "sp", CREATED, None), (2, "Paraná", "pr", CREATED, None)],
    "cidades": [(1, "EMBU-GUAÇU", 1, CREATED, None), (2, "curitiba", 2, CREATED, None)],
    "concessionarias": [(1, "auto SUL", 1, CREATED, None), (2, "j.p. motors", 2, CREATED, None),
                        (3, "sem vendas", 2, CREATED, None)],
    "vendedores": [(1, "ANA souza", 1, CREATED, None), (2, "rui d'ávila", 2, CREATED, None)],
    "clientes": [(1, "LIA costa", "  Rua A, 10 ", 1, CREATED, None), (2, "téo lima", "\tRua B ", 2, CREATED, None)],
    "veiculos": [(1, "aero GT", "suv", Decimal("100000.005"), CREATED, None),
                 (2, "Brisa", "Sedan", Decimal("80000"), CREATED, None)],
}


def sale(i, veh, dealer, seller, cust, amount, sold, created, updated=None):
    return (i, veh, dealer, seller, cust, None if amount is None else Decimal(amount), sold, created, updated, None)


DAY1_SALES = [
    sale(1, 1, 1, 1, 1, "100.005", D(2024, 1, 31, 23, 59, 59), D(2024, 2, 1)),
    sale(2, 2, 1, 2, 2, "200.000", D(2024, 2, 1), D(2024, 2, 1)),
    sale(3, 1, 2, 2, 1, None, D(2024, 2, 10), D(2024, 2, 10)),
    sale(4, 99, 2, 2, 2, "50.000", D(2024, 2, 15), D(2024, 2, 15), D(2024, 2, 20)),
    sale(5, 2, 1, 1, 1, "10.000", D(2024, 2, 16), D(2024, 2, 16)),
]

# Day 2 in the source: sale 1 updated, sale 2 changed with an old stamp (missed),
# sale 4 unchanged, sale 5 deleted, sale 6 new but stamped in the past, sale 7 new.
DAY2_SALES = [
    sale(1, 1, 1, 1, 1, "150.000", D(2024, 1, 31, 23, 59, 59), D(2024, 2, 1), D(2024, 3, 1)),
    sale(2, 2, 1, 2, 2, "999.000", D(2024, 2, 1), D(2024, 2, 1), D(2024, 2, 5)),
    DAY1_SALES[2],
    DAY1_SALES[3],
    sale(6, 2, 2, 2, 2, "70.000", D(2024, 1, 10), D(2024, 1, 10)),
    sale(7, 1, 1, 1, 1, "30.000", D(2024, 3, 2), D(2024, 3, 2)),
]


def write_tables(spark: SparkSession, sales, loaded=None, overrides=None) -> str:
    """Write the golden tables as Parquet into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="carlake-golden-")
    rows = dict(DIMENSION_ROWS)
    rows["vendas"] = sales
    rows["vendas_carregadas"] = loaded if loaded is not None else []
    rows.update(overrides or {})
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
