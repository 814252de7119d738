"""Helpers for small test tables. All values are synthetic, and any corruption is intentional."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstbill.sources import schemas

TABLE_NAMES = [*schemas.DECLARED_SCHEMAS, schemas.ANALYSIS_TABLE]

# Unique keys per table, and columns that are never null in the source systems.
UNIQUE_KEYS = {
    "t_pessoafisica": ["idpessoafisica"],
    "t_titular": ["idtitular"],
    "t_clientecobranca": ["idclientecobranca"],
    "t_lancamento": ["idlancamento"],
    "t_dominio": ["dominio", "id"],
    "api_respostas": ["idresposta"],
    "base_captacao": ["id"],
    "base_tratada": ["linha"],
}
NON_NULL_COLUMNS = {
    *(
        "origem",
        "idrequisicao",
        "janela",
        "recebido_em",
        "servico",
        "tentativa",
        "flg_naopagou",
    ),
    *("loja_id", "dt_carga", "qnd_cpf_consultados", "create_date", "update_date"),
}
HOT_KEYS = {
    "t_limitecredito": "idtitular",
    "t_clientecobranca": "idtitular",
    "t_lancamento": "idclientecobranca",
    "t_pagamento": "idtitular",
    "api_respostas": "idrequisicao",
    "propostas": "cpftitular",
}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "\t",
        " padded ",
        "NA",
        "MISSING",
        "a=b",
        'quote " and ; semicolon',
        "back\\slash\\",
        "#",
    ),
    *(
        "line\nbreak",
        "windows\r\nbreak",
        "return\r",
        "Ç",
        "\uffee",
        "\U0001f600",
        "12\n",
        "-0",
        "1e3",
        "٣",
    ),
    *(
        "04/11/2018 00:30:00.000",
        "05/11/2018 24:00:00.000",
        "05/11/2018 10:00:00.000\n",
        "01/01/0000",
    ),
    *(
        "05/11/2030 10:00:00.000",
        "01/01/0001 10:00:00.000",
        "10/10/1582",
        "29/02/00",
        "29/02/1900",
    ),
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.int32(): [-1, 0, 2, 40, 50, 2**31 - 1, -(2**31)],
    pa.int64(): [-1, 0, 7, 10**12],
    pa.float64(): [float("nan"), float("inf"), float("-inf"), 0.0, -3.25, 500.0],
    pa.decimal128(18, 2): [Decimal("0.00"), Decimal("-0.01"), Decimal("999999.99")],
    pa.date32(): [
        date(2018, 8, 25),
        date(2018, 8, 26),
        date(2017, 1, 1),
        date(1500, 1, 1),
        date(2999, 1, 1),
    ],
    pa.timestamp("us"): [
        datetime(2018, 11, 4, 0, 30),
        datetime(2018, 11, 24, 14, 20, 0, 1),
    ],
}


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a declared table name or a DDL string. Omitted columns are null."""
    spark_schema = StructType.fromDDL(schemas.DECLARED_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schemas.DECLARED_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), spark_schema)


def read(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_tables(data_dir: Path, **tables: pa.Table | Iterable[Mapping]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def damaged(name: str, table: pa.Table, fraction: float, seed: int) -> pa.Table:
    """Inject nulls, edge-case values, a hot key on a third of the rows, and duplicate rows, where applicable."""
    rng, rows = random.Random(f"{name} {seed}"), table.to_pylist()
    for field in table.schema:
        if field.name not in UNIQUE_KEYS.get(name, []):
            edge_cases = EDGE_CASE_VALUES[field.type]
            choices = (
                edge_cases
                if field.name in NON_NULL_COLUMNS
                else edge_cases + [None] * (len(edge_cases) // 2)
            )
            for row in rng.sample(rows, int(fraction * len(rows))):
                row[field.name] = rng.choice(choices)
    if name in HOT_KEYS:
        hot_key = rng.choice(
            [row[HOT_KEYS[name]] for row in rows if row[HOT_KEYS[name]]]
        )
        for row in rng.sample(rows, len(rows) // 3):
            row[HOT_KEYS[name]] = hot_key
    if name not in UNIQUE_KEYS:
        rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)
