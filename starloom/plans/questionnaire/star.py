"""Questionnaire star schema: a factless fact table, ten answer dimensions and a role-playing province dimension."""

from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from starloom.functions.answers import single_item
from starloom.functions.text import blank_to_default
from starloom.operators.dimensions import Dimension, MemberRule, items_or, trimmed_or
from starloom.operators.facts import StarSchema, role
from starloom.plans.places.cleaning import PROVINCES
from starloom.sources.layout import (
    ANSWER_COLUMNS,
    DISCRIMINATION_KINDS,
    PLACE_COLUMNS,
    RESPONSE_ID,
    RULES,
    SAW_DISCRIMINATION,
    SAW_VIOLENCE,
    TENURE,
    TRAINING,
    VIOLENCE_KINDS,
)

# Default member labels for unanswered questions.
NOT_GIVEN = "Non indicato"
NO_SELECTION_LABELS = {
    DISCRIMINATION_KINDS: "Nessuna discriminazione indicata",
    VIOLENCE_KINDS: "Nessuna violenza indicata",
}

# Labels for the placeholder members (key -1).
PLACEHOLDER = "Valore fittizio"
PLACEHOLDER_OVERRIDES = {
    TENURE: "Durata fittizia",
    DISCRIMINATION_KINDS: "Discriminazione fittizia",
    VIOLENCE_KINDS: "Violenza fittizia",
}

# Dimensions and foreign keys are named after their form column unless overridden here.
_DIMENSION_NAMES = {
    SAW_DISCRIMINATION: "vittima_o_testimone_di_discriminazione_in_azienda",
    SAW_VIOLENCE: "vittima_o_testimone_di_violenza_in_azienda",
}
_KEY_NAMES = {
    SAW_DISCRIMINATION: "vittima_o_testimone",
    SAW_VIOLENCE: "vittima_o_testimone_violenza",
    TRAINING: "presenza_formazione",
    RULES: "presenza_regolamenti",
}

OFTEN_BLANK_COLUMNS = (TENURE, RULES)


def _get_member_rule(column: str) -> MemberRule | None:
    if column in NO_SELECTION_LABELS:
        return items_or(NO_SELECTION_LABELS[column])
    return trimmed_or(NOT_GIVEN) if column in OFTEN_BLANK_COLUMNS else None


def _build_answer_dimension(column: str) -> Dimension:
    name = _DIMENSION_NAMES.get(column, column)
    return Dimension(
        f"transformation/questionnaire/dim_{name}",
        f"ids_{name}",
        column,
        members=_get_member_rule(column),
        placeholder=PLACEHOLDER_OVERRIDES.get(column, PLACEHOLDER),
    )


ANSWER_DIMENSIONS = {
    column: _build_answer_dimension(column)
    for column in ANSWER_COLUMNS
    if column not in PLACE_COLUMNS
}

ROLES = {
    column: role(
        ANSWER_DIMENSIONS.get(column, PROVINCES),
        column,
        f"ids_{_KEY_NAMES.get(column, column)}",
        clean=F.lower if column in PLACE_COLUMNS else None,
    )
    for column in ANSWER_COLUMNS
}

# Answer lookups require an exact match, so blank, whitespace-padded and multi-item answers get key -1.
RESPONSES_STAR = StarSchema(
    "warehouse/questionnaire/fact_sondaggio",
    list(ROLES.values()),
    {RESPONSE_ID: RESPONSE_ID},
    "ids_risposta",
)

# Variant of the same fact table that applies the dimensions' cleaning rules to those answers before the lookup.
_CLEANERS = {
    **{
        column: partial(blank_to_default, default=NOT_GIVEN)
        for column in OFTEN_BLANK_COLUMNS
    },
    **{
        column: partial(single_item, default=default)
        for column, default in NO_SELECTION_LABELS.items()
    },
}
CLEANED_COLUMNS = tuple(_CLEANERS)
CLEANED_RESPONSES_STAR = replace(
    RESPONSES_STAR,
    roles=[
        replace(base_role, clean=_CLEANERS.get(column, base_role.clean))
        for column, base_role in ROLES.items()
    ],
)
