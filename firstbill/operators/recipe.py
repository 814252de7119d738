"""Default cleaning rules for the analysis table. Use ``dataclasses.replace`` to override them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

MISSING = "MISSING"

# Fill values for missing categories: the mode where missingness is uninformative, otherwise a separate level.
CATEGORY_FILL_VALUES = {
    "case_score_x_loja": "A",
    "flx_acsp_verificacao_end": "SEGUIR - A",
    "flx_anatel": "SEGUIR - A",
    "flx_boavistanet": MISSING,
    "flx_irpf": MISSING,
    "flx_principal": MISSING,
    "flx_receita_federal_pf": MISSING,
    "flx_restricao_interna": "SEGUIR - A",
    "gtwr_0001_situacao_cadastral": "REGULAR",
    "gtwr_0021_situacao_declaracao": MISSING,
    "gtwr_0021_tem_debs": MISSING,
    "gtwr_0021_tem_restituicao": MISSING,
    "gtwr_0182_existe_ndac_docs_solics": MISSING,
    "rgr_acsp_cadastro_localiz": MISSING,
    "rgr_acsp_cep_confere": MISSING,
    "rgr_acsp_cpf_tem_restricao": MISSING,
    "rgr_acsp_dt_nasc_confere": MISSING,
    "rgr_acsp_nome_mae_existe": MISSING,
    "rgr_anatel_prof_nulo": MISSING,
    "rgr_irpf_nao_declarado": MISSING,
    "rgr_irpf_renda_maior_que_piso": MISSING,
    "rgr_nat_ocup_sem_tel_prof": MISSING,
    "rgr_rfpf_nome_confere": MISSING,
    "rgr_ri_ddd_cli_igual_uf_res": MISSING,
    "rgr_thsystem_cep_confere": MISSING,
}

# Ordinal encodings for the grade, the seven check outcomes and education, from worst to best.
ORDINAL_CODES = {
    "case_score_x_loja": {
        "F": 1,
        "E": 1,
        "D-": 1.5,
        "D": 2,
        "C": 3,
        "B-": 3.5,
        "B": 4,
        "A": 5,
    },
    "flx_acsp_verificacao_end": {"SEGUIR - P": 1, "SEGUIR - A": 2, "SEGUIR-ALM": 3},
    "flx_anatel": {"SEGUIR - P": 1, "SEGUIR - A": 2},
    "flx_boavistanet": {
        MISSING: 1,
        "PARAR - R": 2,
        "SEGUIR - P": 3,
        "SEGUIR - A": 4,
        "SEGUIR-ALM": 5,
    },
    "flx_irpf": {MISSING: 1, "SEGUIR - F": 2, "SEGUIR - P": 3, "SEGUIR - A": 4},
    "flx_principal": {MISSING: 1, "R": 2, "P": 3, "M": 3, "A": 5},
    "flx_receita_federal_pf": {
        MISSING: 1,
        "PARAR - R": 2,
        "SEGUIR - F": 3,
        "SEGUIR - P": 4,
        "SEGUIR - A": 5,
    },
    "flx_restricao_interna": {"PARAR - R": 1, "SEGUIR - P": 2, "SEGUIR - A": 3},
    "escolaridade": {
        "Até 1º grau completo": 1,
        "Até 2º grau completo": 2,
        "Superior (Incompleto)": 3,
        "Outros": 3,
        "Superior (Completo)": 4,
    },
}

# Maps the flag for each type of credit bureau record to its source count column.
RECORD_FLAGS = {
    "teve_reg_cartao_credito": "gtwr_0182_qtde_scpc_cred_cartao_credito",
    "teve_reg_credito_direto": "gtwr_0182_qtde_scpc_cred_direto",
    "teve_reg_credito_pessoal": "gtwr_0182_qtde_scpc_cred_pessoal",
    "teve_reg_outros": "gtwr_0182_qtde_scpc_outros",
}


@dataclass(frozen=True)
class CleaningRecipe:
    """Cleaning settings. Only the listed columns are kept, excluding logs, IDs and columns that leak the label."""

    max_years_employed: int = 40
    years_resident_below: int = 50
    max_income: float = 10000.0
    income_band_edges: tuple[float, ...] = (1199.99, 1999.99)
    postal_area_digits: int = 4
    copied_numbers: tuple[str, ...] = (
        "tempoempregado",
        "tempomoradiaanos",
        "num_dependentes",
        "num_filhos",
        "limite",
    )
    copied_categories: tuple[str, ...] = (
        "sexo",
        "estadocivil",
        "moradia",
        "ocupacao",
        "possuiveiculo",
    )
    padded: tuple[str, ...] = ("flx_boavistanet",)
    name_matches: tuple[str, ...] = ("nome_igual_receita", "nome_igual_boavista")
    category_fills: Mapping[str, str] = field(default_factory=CATEGORY_FILL_VALUES.copy)
    ordinal_codes: Mapping[str, Mapping[str, float]] = field(
        default_factory=ORDINAL_CODES.copy
    )
    record_flags: Mapping[str, str] = field(default_factory=RECORD_FLAGS.copy)
