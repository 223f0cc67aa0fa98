"""Domain constants and rules: placeholders, statuses, PII terms and normalization rules.

Column names are in English. Category values are in Portuguese, matching source data and public usage.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

# Labels for missing values, invalid values and rows of merged small counts, respectively.
NOT_INFORMED = "Não Informado"
OTHER = "Outro"
GROUPED = "Outros (agrupados)"

# Case statuses.
SUBMITTED = "Submetido"
APPROVED = "Deferido"
DENIED = "Indeferido"
PENDING = "Pendente"
DECISIONS = (APPROVED, DENIED)

# Counts below this threshold risk re-identifying individuals.
MIN_CELL_SIZE = 5

# A column is treated as PII if its lowercased name contains one of these terms. Reports list
# the terms in this order.
PERSONAL_TERMS = (
    "conclusao",
    "cpf",
    "descricao",
    "documentos",
    "e-mail",
    "email",
    "introducao",
    "matricula",
    "nome",
    "processo_anterior_id",
    "requisitos",
    "resumo",
    "siape",
    "texto",
)

# Null markers found in roster spreadsheets and exports, and the string they are normalized to.
ROSTER_NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "null",
)
ROSTER_MISSING = "nan"

# Maps abbreviated or unaccented terms in job titles to their canonical spelling. Order matters:
# each replacement is applied to the output of the previous one.
JOB_TERMS = (
    ("Tec ", "Técnico "),
    ("Aux ", "Auxiliar "),
    ("Tecnico ", "Técnico "),
    ("Tecnologia Da Informacao", "Tecnologia da Informação"),
    ("Tec Da Informacao", "Tecnologia da Informação"),
    ("De Laboratorio", "de Laboratório"),
    ("Laboratorio", "Laboratório"),
    ("Em Administracao", "em Administração"),
    ("Em Contabilidade", "em Contabilidade"),
    ("Em Assuntos Educacionais", "em Assuntos Educacionais"),
    ("Em Enfermagem", "em Enfermagem"),
    ("Em Agropecuaria", "em Agropecuária"),
    ("Em Edificacoes", "em Edificações"),
    ("Em Eletrotecnica", "em Eletrotécnica"),
    ("Em Mecanica", "em Mecânica"),
    ("Em Quimica", "em Química"),
    ("Em Audiovisual", "em Audiovisual"),
    ("De Aluno", "de Aluno"),
    ("De Enfermagem", "de Enfermagem"),
    ("De Edificacoes", "de Edificações"),
    ("Bibliotecario-Documentalista", "Bibliotecário-Documentalista"),
    ("Pedagogo-Area", "Pedagogo"),
    ("Enfermeiro-Area", "Enfermeiro"),
    ("Engenheiro-Area", "Engenheiro"),
    ("Medico - Pcctae", "Médico"),
    ("Psicologo-Area", "Psicólogo"),
    ("Economista", "Economista"),
    ("Nutricionista-Habilitacao", "Nutricionista"),
    ("Odontologo", "Odontólogo"),
    ("Auditor", "Auditor"),
    ("Contador", "Contador"),
    ("Administrador", "Administrador"),
    ("Assistente Social", "Assistente Social"),
    ("Tradutor Interprete De Linguagem Sinais", "Tradutor e Intérprete de Libras"),
    ("Tecnologo-Formacao", "Tecnólogo"),
    ("Tecnologo Formacao", "Tecnólogo"),
    ("Tecnologo", "Tecnólogo"),
)


@dataclass(frozen=True)
class Rules:
    """Rules for normalizing free text into categories. Override fields to support another network of institutions.

    Lists of pairs are evaluated in order, and the first match takes precedence.
    """

    # Aliases that map workplace values without a slash to another unit or to a placeholder.
    unit_aliases: Sequence[tuple[str, Sequence[str]]] = (
        (OTHER, ("", "-", "NAN")),
        ("RE", ("AUDGE", "COGLEG")),
    )
    # Unit codes by unit type.
    unit_types: Sequence[tuple[str, Sequence[str]]] = (
        ("Reitoria", ("RE",)),
        ("Capital", ("CNAT", "ZN", "ZL", "CH", "CAL", "CTM")),
    )
    default_unit_type: str = "Interior"
    # Placeholder codes that do not identify a real unit.
    placeholder_units: Sequence[str] = (
        NOT_INFORMED,
        OTHER,
        "-",
        "NAN",
        "OUTRO",
        "NÃO INFORMADO",
    )

    # Career code substrings by job class.
    job_class_codes: Sequence[tuple[str, Sequence[str]]] = (
        ("Classe C", ("7014",)),
        ("Classe D", ("7012",)),
        ("Classe E", ("7010", "6470", "PCMED")),
    )
    default_job_class: str = "Classe D"
    # Patterns for career codes after a job title: "(PLAN) - 123" anywhere, then "- 123" at the end.
    job_code_patterns: Sequence[str] = (r"\s*\([^)]*\)\s*-\s*\d+", r"\s*-\s*\d+$")
    job_terms: Sequence[tuple[str, str]] = JOB_TERMS

    # Levels from lowest to highest.
    level_prefix: str = "RSC-"
    level_numerals: Sequence[str] = ("I", "II", "III", "IV", "V", "VI")
    default_level: str = "RSC-III"
    # Whether to match numerals only as whole words.
    strict_levels: bool = False

    # Default eligible headcount for sources without a roster.
    default_population: int = 1360

    @property
    def fingerprint(self) -> str:
        """Return a hash of all rules, used to detect stale stored results."""
        return hashlib.sha256(json.dumps(asdict(self)).encode()).hexdigest()

    @property
    def unit_type_names(self) -> list[str]:
        return [name for name, _ in self.unit_types] + [self.default_unit_type]

    @property
    def job_classes(self) -> list[str]:
        return [name for name, _ in self.job_class_codes]

    @property
    def levels(self) -> list[str]:
        return [self.level_prefix + numeral for numeral in self.level_numerals]


DEFAULT_RULES = Rules()
