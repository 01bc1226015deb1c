"""Definitions of the regions that a registry can be built for."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Region:
    """A named set of departments, each given as ``(code, name)``."""

    name: str
    departments: tuple[tuple[str, str], ...]

    @classmethod
    def from_file(cls, path: str) -> Region:
        """Read ``{"name": "Corse", "departments": {"2A": "Corse-du-Sud", ...}}`` from a local JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(config["name"], tuple(config["departments"].items()))

    @property
    def codes(self) -> list[str]:
        return [code for code, _ in self.departments]


# Official codes and names of the 13 departments of the default region.
OCCITANIE = Region(
    "Occitanie",
    (
        ("09", "Ariège"),
        ("11", "Aude"),
        ("12", "Aveyron"),
        ("30", "Gard"),
        ("31", "Haute-Garonne"),
        ("32", "Gers"),
        ("34", "Hérault"),
        ("46", "Lot"),
        ("48", "Lozère"),
        ("65", "Hautes-Pyrénées"),
        ("66", "Pyrénées-Orientales"),
        ("81", "Tarn"),
        ("82", "Tarn-et-Garonne"),
    ),
)
