"""Spark jobs that build, publish and analyse a registry of health and social-care facilities."""

from careatlas.regions import Region
from careatlas.registry import Curation, Registry, StoredRegistry, open_registry
from careatlas.rules import RuleSet
from careatlas.session import build_session
from careatlas.settings import Settings

__all__ = [
    "Curation",
    "Region",
    "Registry",
    "RuleSet",
    "Settings",
    "StoredRegistry",
    "build_session",
    "open_registry",
]
