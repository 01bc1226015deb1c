"""Registry configuration."""

from __future__ import annotations

from dataclasses import dataclass

from careatlas.functions.geo import LAMBERT_93, ConicProjection
from careatlas.regions import OCCITANIE, Region
from careatlas.rules import ACTIVITY_RULES, EQUIPMENT_RULES, FACILITY_RULES, RuleSet


@dataclass(frozen=True)
class Settings:
    """The region to filter on, the label grouping rules and the projection of the extract's coordinates."""

    region: Region = OCCITANIE
    facility_rules: RuleSet = FACILITY_RULES
    equipment_rules: RuleSet = EQUIPMENT_RULES
    activity_rules: RuleSet = ACTIVITY_RULES
    projection: ConicProjection = LAMBERT_93


DEFAULT_SETTINGS = Settings()
