"""User-configurable output scope: species, country groups and burning sectors."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path

from airledger.errors import InputError
from airledger.vocabulary import BURNING_SECTORS, COUNTRY_GROUPS, SPECIES


@dataclass(frozen=True)
class Scope:
    """Output settings. ``country_groups`` maps group codes to members; unmapped fire types use their code as sector."""

    inventory_species: Sequence[str] = SPECIES
    fire_species: Sequence[str] = SPECIES
    country_groups: Mapping[str, Sequence[str]] = field(
        default_factory=COUNTRY_GROUPS.copy
    )
    burning_sectors: Mapping[str, str] = field(default_factory=BURNING_SECTORS.copy)

    def __post_init__(self) -> None:
        for species in (self.inventory_species, self.fire_species):
            if not species or len(set(species)) < len(species):
                raise InputError(
                    "each source needs at least one species, and none twice"
                )
        members = [
            member for group in self.country_groups.values() for member in set(group)
        ]
        if len(set(members)) < len(members):
            raise InputError("a country is in more than one group")

    @classmethod
    def from_file(cls, path: str) -> "Scope":
        """Load a scope from a local JSON file. Omitted fields use their defaults."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := sorted(
            config.keys() - {scope_field.name for scope_field in fields(cls)}
        ):
            raise InputError(
                f"{path} has the unknown settings {', '.join(unknown_keys)}"
            )
        return cls(**config)
