"""Ordered keyword rules that classify free-text labels into groups.

A keyword matches as a plain substring, even inside a word, and the first matching rule wins. These rules
define the published groups, including false positives (``ime`` matches "alimentaire"), so changing them
changes the statistics. Use ``operators.labels`` to assess the impact of a change beforehand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

OTHER_GROUP = "Autres"


class RuleOverride(NamedTuple):
    """A rule that maps ``keyword`` to ``group`` and takes precedence over the rule for the ``before`` group."""

    keyword: str
    group: str
    before: str


@dataclass(frozen=True, eq=False)
class RuleSet:
    """Classification rules that derive ``group_column`` from ``label_column``.

    ``keywords`` maps each group to its keywords, in rule order. ``exceptions`` are overrides, each evaluated just
    before another group's rule. Labels are lowercased before matching; with ``fold``, accents are also stripped and
    whitespace is collapsed. Keywords are not normalized.
    """

    label_column: str
    group_column: str
    keywords: Mapping[str, Sequence[str]]
    fold: bool = False
    exceptions: tuple[RuleOverride, ...] = ()

    @property
    def ordered(self) -> list[tuple[str, Sequence[str]]]:
        """The ``(group, keywords)`` pairs in evaluation order."""
        rules = []
        for group, words in self.keywords.items():
            rules += [
                (rule.group, [rule.keyword])
                for rule in self.exceptions
                if rule.before == group
            ]
            rules.append((group, words))
        return rules

    @property
    def groups(self) -> list[str]:
        """All groups that a label can be assigned to, in rule order."""
        return [*dict.fromkeys(group for group, _ in self.ordered), OTHER_GROUP]

    def extended(
        self, extra_keywords: Mapping[str, Sequence[str]], before: str | None = None
    ) -> RuleSet:
        """Return a copy of this rule set with additional keywords.

        With ``before``, they become overrides evaluated just before that group's rule. Otherwise they are appended
        to their own group's rule, and a new group becomes the last rule.
        """
        if before is not None:
            if before not in self.keywords:
                raise ValueError(f"there is no rule for the group {before!r}")
            overrides = (
                RuleOverride(word, group, before)
                for group, words in extra_keywords.items()
                for word in words
            )
            return replace(self, exceptions=(*self.exceptions, *overrides))
        groups = dict.fromkeys([*self.keywords, *extra_keywords])
        merged = {
            group: [*self.keywords.get(group, ()), *extra_keywords.get(group, ())]
            for group in groups
        }
        return replace(self, keywords=merged)

    def renamed(self, name_map: Mapping[str, str]) -> RuleSet:
        """Return a copy of this rule set with groups renamed according to ``name_map``."""
        keywords = {
            name_map.get(group, group): words for group, words in self.keywords.items()
        }
        exceptions = (
            RuleOverride(word, *(name_map.get(g, g) for g in groups))
            for word, *groups in self.exceptions
        )
        return replace(self, keywords=keywords, exceptions=tuple(exceptions))


# Facility groups and their keywords, matched against the lowercased category label.
FACILITY_RULES = RuleSet(
    "libcategetab",
    "groupe",
    {
        "Hopitaux cliniques": [
            "hospital",
            "clinique",
            "soins",
            "dialyse",
            "ssr",
            "had",
            "cancer",
        ],
        "Médico-social handicap": [
            "handicap",
            "ime",
            "itep",
            "mas",
            "fam",
            "esat",
            "sensoriel",
            "e.s.a.t.",
            "i.m.e.",
            "i.t.e.p.",
            "m.a.s.",
            "s.a.v.s.",
            "c.a.m.s.p.",
            "foyer de vie",
            "entreprise adaptée",
            "institut d'éducation motrice",
            "service mandataire judiciaire à la protection des majeurs",
        ],
        "Personnes âgées": [
            "ehpad",
            "ehpa",
            "autonomie",
            "personnes âgées",
            "personnes agées",
            "longue durée",
        ],
        "Social / Hébergement": [
            "chrs",
            "casa",
            "c.a.d.a",
            "hébergement",
            "foyer",
            "maison relais",
        ],
        "Soins de ville": [
            "pharmacie",
            "centre de santé",
            "maison de santé",
            "laboratoire",
            "c.m.p.",
            "cabinet",
            "infirmier",
            "kinésithérapeute",
            "dentiste",
            "opticien",
            "structure dispensatrice à domicile d'oxygène à usage médical",
        ],
        "Prévention / Santé publique": [
            "prévention",
            "vaccination",
            "dépistage",
            "csapa",
            "caarud",
        ],
        "Enfance / Protection": [
            "enfance",
            "camsp",
            "aemo",
            "aed",
            "pouponnière",
            "maison d'enfants",
            "educative",
            "protection maternelle et infantile",
            "protection infantile",
            "p.m.i.",
            "pmi",
        ],
        "Coordination / Administration": ["cpts", "mdph", "coordination", "groupement"],
        "Centres d'accueil": ["accueil"],
        "Ecoles": ["ecoles"],
    },
)

# Equipment groups and their keywords, matched against the lowercased, ASCII-folded service label.
EQUIPMENT_RULES = RuleSet(
    "libde",
    "groupe_equipement",
    {
        "Personnes âgées": ["ehpad", "personnes agees", "maison de retraite"],
        "Enfance": [
            "ime",
            "itep",
            "sessad",
            "enfance",
            "enfant",
            "educatif",
            "pedagogique",
            "cmpp",
            "scolarisation",
        ],
        "Handicap": ["handicap", "adapte"],
        "Aide et soins à domicile": ["a domicile"],
        "Aide psychologique": ["psychologique", "psy", "psychiatrie"],
        "Hébergement": [
            "hebergement",
            "maison relais",
            "pension de famille",
            "accueil temporaire",
        ],
        "Social": ["social", "intervention educative", "club prevention"],
        "Réinsertion et adaptation": [
            "reinsertion",
            "adaptation",
            "rehabilitation",
            "protection des majeurs",
        ],
        "Aidants": ["aidant"],
        "Cure": ["cure"],
    },
    fold=True,
)

# Care activity groups and their keywords, matched against the lowercased activity label.
ACTIVITY_RULES = RuleSet(
    "libactivite",
    "groupe_activites",
    {
        "Greffe": ["greffe"],
        "Soins de suite": ["soins de suite"],
        "Chirurgie": ["chirurgie"],
        "Médecine d'urgence": ["médecine d'urgence"],
        "Médecine": ["médecine"],
        "Psychiatrie": ["psychiatrie"],
        "AMP DPN": ["amp dpn"],
        "Cancer": ["cancer"],
        "Gynécologie": ["gynécologie"],
        "Soins de longue durée": ["soins de longue durée"],
        "Insuffisance rénale": ["insuffisance rénale"],
        "Examen génétique": ["examen des caractéristiques génétiques"],
    },
)

# Rules used by earlier published versions, which had extra keywords or different group names.
LEGACY_EQUIPMENT_RULES = EQUIPMENT_RULES.extended(
    {
        "Enfance": ["educative", "c.m.p.p."],
        "Hébergement": ["maisons relais"],
        "Social": ["clico"],
    }
)
LEGACY_ACTIVITY_RULES = ACTIVITY_RULES.renamed(
    {"Examen génétique": "Examen des caractéristiques génétiques"}
)
