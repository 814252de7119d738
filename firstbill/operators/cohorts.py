"""Who defaulted on the first payment and who is in good standing, from the card database.

A single holder or case can own a large share of the payments, ledger entries or limits. Each of those tables
is therefore reduced to its join key before it meets another, so a hot key is spent in map-side aggregation.
Callers mark the code lists for broadcast, after checking their size.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    replace,
    struct,
    trunc,
    when,
    xxhash64,
)

from firstbill.functions.dates import days_overdue
from firstbill.functions.text import tax_id_key
from firstbill.sources.schemas import LABEL
from firstbill.sources.workspace import Materializer, materialize

HOLDER_ID = "idtitular"
CASE_ID = "idclientecobranca"
DEBT_TYPE = "decimal(28,2)"

# Education, marital status, profession, housing and occupation.
PERSON_CODES = ("escolaridade", "estadocivil", "profissao", "moradia", "ocupacao")

CUSTOMER_COLUMNS = (
    "cpf",
    "nome",
    "sexo",
    "tempoempregado",
    "tempomoradiaanos",
    "estadonatal",
    "cidadenatal",
    *PERSON_CODES,
    "dataadmissaoprofissao",
    "num_dependentes",
    "num_filhos",
    "possuiveiculo",
)
ACCOUNT_COLUMNS = (
    "vlr_entrada",
    "datacadastro",
    "datainicioatraso",
    "limite",
    "dias_atraso",
)

# The order of delivered rows, by columns that decoding leaves as they are.
_REGISTRATION_ORDER = ("datacadastro", "cpf", "nome", "limite")


@dataclass(frozen=True)
class CardDatabase:
    """The seven card tables. A holder's id is that of their person."""

    persons: DataFrame
    holders: DataFrame
    limits: DataFrame
    cases: DataFrame
    entries: DataFrame
    payments: DataFrame
    code_lists: DataFrame


def get_code_list(code_lists: DataFrame, name: str, code: str, text: str) -> DataFrame:
    """One code list, with its id and description under the given column names."""
    return code_lists.filter(col("dominio") == name).select(
        col("id").alias(code), col("descricao").alias(text)
    )


def _get_stores(db: CardDatabase) -> DataFrame:
    return get_code_list(db.code_lists, "LOJA", "idlojacadastro", "nomefantasia")


def _decode_person_codes(customers: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Describe the five person codes. A customer with an unknown code is left out."""
    for name in PERSON_CODES:
        customers = customers.join(
            get_code_list(code_lists, name.upper(), f"id{name}", name), f"id{name}"
        )
    return customers.fillna(0, ["num_dependentes", "num_filhos"])


def _get_customers(db: CardDatabase, registered_since: date) -> DataFrame:
    """Holders who were signed up by a known store on or after the cutoff."""
    persons = db.persons.filter(col("datacadastro") >= registered_since)
    holders = db.holders.join(_get_stores(db), "idlojacadastro")
    return persons.withColumnRenamed("idpessoafisica", HOLDER_ID).join(
        holders, HOLDER_ID
    )


def _is_open() -> Column:
    """Any case status but inactive. A case without a status is not open either."""
    return col("status") != "I"


def _filter_overdue(cases: DataFrame, as_of: date, min_days: int) -> DataFrame:
    return cases.filter(col("datainicioatraso") < as_of - timedelta(days=min_days))


def _get_payers(payments: DataFrame) -> DataFrame:
    """Holders with a normal bank slip, or a normal payment through any channel but C."""
    origin = col("origem")
    counts = (origin == "BOLETO") | (
        (origin == "PAGAMENTO") & (col("meiotransacao") != "C")
    )
    return payments.filter((col("status") == "N") & counts).select(HOLDER_ID).distinct()


def _ledger(entries: DataFrame) -> DataFrame:
    return entries.groupBy(CASE_ID).agg(
        F.sum("valor").alias("amount"), count("*").alias("entries")
    )


def _get_unpaid_debts(db: CardDatabase, cases: DataFrame, as_of: date) -> DataFrame:
    """The open debt of holders who never paid, per start of arrears and credit limit.

    The debt counts once for each limit row, so a limit recorded twice doubles it.
    """
    debts = (
        cases.filter(_is_open())
        .join(_ledger(db.entries), CASE_ID)
        .groupBy(HOLDER_ID, "datainicioatraso")
        .agg(F.sum("amount").cast(DEBT_TYPE).alias("amount"))
    )
    limits = db.limits.groupBy(HOLDER_ID, col("limiteaplicado").alias("limite")).count()
    return (
        debts.join(_get_payers(db.payments), HOLDER_ID, "left_anti")
        .join(limits, HOLDER_ID)
        .select(
            HOLDER_ID,
            "datainicioatraso",
            "limite",
            (col("amount") * col("count")).cast(DEBT_TYPE).alias("vlr_entrada"),
            days_overdue(col("datainicioatraso"), as_of).alias("dias_atraso"),
        )
    )


def _select_cohort_columns(rows: DataFrame) -> DataFrame:
    """The 21 cohort columns. Commas leave the profession only now, so twin spellings stay separate rows."""
    without_commas = replace("profissao", lit(","), lit(" /"))
    return rows.withColumn("profissao", without_commas).select(
        *CUSTOMER_COLUMNS, *ACCOUNT_COLUMNS
    )


def defaulters(
    db: CardDatabase, as_of: date, registered_since: date, min_days: int
) -> DataFrame:
    """Customers who never paid and are more than ``min_days`` overdue. Rows that look equal are summed."""
    debts = _get_unpaid_debts(db, _filter_overdue(db.cases, as_of, min_days), as_of)
    rows = _decode_person_codes(
        _get_customers(db, registered_since).join(debts, HOLDER_ID), db.code_lists
    )
    identity = [
        name for name in CUSTOMER_COLUMNS + ACCOUNT_COLUMNS if name != "vlr_entrada"
    ]
    total = F.sum("vlr_entrada").cast(DEBT_TYPE).alias("vlr_entrada")
    return _select_cohort_columns(rows.groupBy(identity).agg(total))


def _repartition_by_registration(
    customers: DataFrame, code_lists: DataFrame, keep: Materializer
) -> DataFrame:
    """Deal the customers whose codes are known into the ranges of ``by_registration``.

    They are stored first, because choosing the ranges takes a pass of its own, which would repeat their joins.
    """
    for name in PERSON_CODES:
        customers = customers.join(
            get_code_list(code_lists, name.upper(), f"id{name}", name),
            f"id{name}",
            "left_semi",
        )
    stored = keep(customers.drop(HOLDER_ID, "idlojacadastro", "nomefantasia"))
    return stored.repartitionByRange(*_REGISTRATION_ORDER)


def good_standing(
    db: CardDatabase, registered_since: date, keep: Materializer | None = None
) -> DataFrame:
    """Customers with a credit limit who never had a collection case, whether or not they have paid.

    A caller who will order them ``by_registration`` passes a store as ``keep``. Equal rows share a range of that
    order, so one shuffle of the still undecoded rows then serves both to merge and to order them.
    """
    limits = db.limits.select(
        HOLDER_ID, col("limiteaplicado").alias("limite")
    ).distinct()
    customers = (
        _get_customers(db, registered_since)
        .join(db.cases.select(HOLDER_ID).distinct(), HOLDER_ID, "left_anti")
        .join(limits, HOLDER_ID)
    )
    if keep:
        customers = _repartition_by_registration(customers, db.code_lists, keep)
    rows = (
        _decode_person_codes(customers, db.code_lists)
        .select(*CUSTOMER_COLUMNS, "datacadastro", "limite")
        .distinct()
    )
    no_debt = {
        "vlr_entrada": DEBT_TYPE,
        "datainicioatraso": "date",
        "dias_atraso": "int",
    }
    return _select_cohort_columns(
        rows.withColumns({name: lit(None).cast(kind) for name, kind in no_debt.items()})
    )


def debtors_by_store(
    db: CardDatabase, as_of: date, registered_since: date
) -> DataFrame:
    """Customers in collection who never paid, however briefly overdue, with their store."""
    rows = _get_customers(db, registered_since).join(
        _get_unpaid_debts(db, db.cases, as_of), HOLDER_ID
    )
    return rows.select("nomefantasia", "cpf", "nome", *ACCOUNT_COLUMNS)


def collection_history(
    holders: DataFrame, cases: DataFrame, entries: DataFrame, as_of: date
) -> DataFrame:
    """Case and entry counts, open debt and longest arrears of every holder."""
    history = (
        cases.join(_ledger(entries), CASE_ID, "left")
        .groupBy(HOLDER_ID)
        .agg(
            count("*").alias("n_cases"),
            count_if(_is_open()).alias("n_open_cases"),
            F.sum("entries").alias("n_entries"),
            F.sum(when(_is_open(), col("amount"))).cast(DEBT_TYPE).alias("open_amount"),
            days_overdue(F.min(when(_is_open(), col("datainicioatraso"))), as_of).alias(
                "dias_atraso"
            ),
        )
    )
    return (
        holders.select(HOLDER_ID)
        .join(history, HOLDER_ID, "left")
        .fillna(0, ["n_cases", "n_open_cases", "n_entries"])
    )


def _flag_matching_keys(
    rows: DataFrame, keys: DataFrame, key: str, mark: str
) -> DataFrame:
    """Add a column that is true where ``key`` is among the unique ``keys``, and null elsewhere."""
    return rows.join(keys.select(key, lit(True).alias(mark)), key, "left")


def assign_cohorts(
    db: CardDatabase, as_of: date, registered_since: date, min_days: int
) -> DataFrame:
    """Every holder's cohort, or the first rule that keeps them out of both, with store and sign-up date."""
    overdue = _filter_overdue(db.cases, as_of, min_days).filter(_is_open())
    in_default = overdue.join(
        db.entries.select(CASE_ID).distinct(), CASE_ID, "left_semi"
    )

    persons = db.persons.withColumnRenamed("idpessoafisica", HOLDER_ID).withColumn(
        "is_person", lit(True)
    )
    rows = db.holders.join(persons, HOLDER_ID, "left")
    rows = _flag_matching_keys(
        rows, db.limits.select(HOLDER_ID).distinct(), HOLDER_ID, "has_limit"
    )
    rows = _flag_matching_keys(
        rows, db.cases.select(HOLDER_ID).distinct(), HOLDER_ID, "has_case"
    )
    rows = _flag_matching_keys(rows, _get_payers(db.payments), HOLDER_ID, "has_paid")
    rows = _flag_matching_keys(
        rows, in_default.select(HOLDER_ID).distinct(), HOLDER_ID, "in_default"
    )
    rows = _flag_matching_keys(rows, _get_stores(db), "idlojacadastro", "known_store")
    for name in PERSON_CODES:
        rows = _flag_matching_keys(
            rows,
            get_code_list(db.code_lists, name.upper(), f"id{name}", name),
            f"id{name}",
            name,
        )

    outcome = (
        when(isnull("is_person"), "no_person")
        .when(
            isnull("datacadastro") | (col("datacadastro") < registered_since),
            "before_cutoff",
        )
        .when(isnull("known_store"), "unknown_store")
        .when(greatest(*map(isnull, PERSON_CODES)), "unknown_code")
        .when(isnull("has_limit"), "no_limit")
        .when(isnull("has_case"), "good_standing")
        .when(col("has_paid"), "has_paid")
        .when(col("in_default"), "defaulter")
        .otherwise("not_overdue")
    )
    return rows.select(
        HOLDER_ID, outcome.alias("outcome"), "idlojacadastro", "datacadastro"
    )


def compute_default_rates(db: CardDatabase, assigned: DataFrame) -> DataFrame:
    """The share of defaulters among both cohorts' holders, per store and month of sign-up."""
    outcome = col("outcome")
    counts = (
        assigned.filter(outcome.isin("defaulter", "good_standing"))
        .groupBy("idlojacadastro", trunc("datacadastro", "month").alias("month_start"))
        .agg(
            count_if(outcome == "defaulter").alias("n_defaulters"),
            count_if(outcome == "good_standing").alias("n_good"),
        )
    )
    rate = col("n_defaulters") / (col("n_defaulters") + col("n_good"))
    return counts.join(_get_stores(db), "idlojacadastro").select(
        "idlojacadastro",
        "month_start",
        "nomefantasia",
        "n_defaulters",
        "n_good",
        rate.alias("default_rate"),
    )


def persons_by_profession(
    persons: DataFrame, code_lists: DataFrame, pattern: str
) -> DataFrame:
    """Persons whose profession matches a ``LIKE`` pattern, which is tested once per profession."""
    professions = get_code_list(code_lists, "PROFISSAO", "idprofissao", "profissao")
    # A backslash is an ordinary character here, not an escape.
    matching = professions.filter(col("profissao").like(pattern.replace("\\", "\\\\")))
    return persons.join(matching, "idprofissao").select(
        "idpessoafisica", "cpf", "nome", "profissao"
    )


def label_cohorts(
    defaulted: DataFrame, good: DataFrame, variables: DataFrame
) -> DataFrame:
    """Both cohorts with their label and the declared data of each customer's latest proposal."""
    declared = [name for name in variables.columns if name.startswith("prop_")]
    latest = (
        variables.groupBy(tax_id_key(col("cpftitular")).alias("tax_id"))
        .agg(
            F.max(struct("codigooperacao", "idresposta", "item_no", *declared)).alias(
                "proposal"
            )
        )
        .select("tax_id", "proposal.*")
    )
    customers = defaulted.withColumn(LABEL, lit(1)).unionByName(
        good.withColumn(LABEL, lit(0))
    )
    # Adaptive execution splits a tax id that many customers share only if the join doesn't sit on an aggregate.
    matched = customers.withColumn("tax_id", tax_id_key(col("cpf"))).join(
        materialize(latest), "tax_id"
    )
    return matched.select(*customers.columns, "codigooperacao", *declared)


def sort_by_registration(rows: DataFrame) -> DataFrame:
    """Order rows by sign-up date. The further keys let the sort spread one very busy day over many tasks."""
    return rows.orderBy(*_REGISTRATION_ORDER, xxhash64(*rows.columns))
